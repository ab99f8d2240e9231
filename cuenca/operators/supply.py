"""Supply and storage from census blocks: availability, storage shares, housing density."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.geometry import measures
from cuenca.operators.quantiles import discrete_quantiles


def _share(measure: str) -> F.Column:
    both = F.col(measure).isNotNull() & F.col("dwellings").isNotNull()
    num = F.sum(F.when(both, F.col(measure)))
    den = F.sum(F.when(both, F.col("dwellings")))
    return F.when(den != 0, num.cast("double") / den)


def availability_by_neighborhood(clean_blocks: DataFrame) -> DataFrame:
    """Per neighborhood: dwellings, availability = 1 - rationed share, and the three storage shares.

    Each share pools the blocks where both the count and dwellings are known, so a
    suppressed count never counts as zero. Availability is our definition: the share
    of dwellings whose supply is not rationed.
    """
    return (
        clean_blocks.filter(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(
            F.sum("dwellings").alias("dwellings"),
            (F.lit(1.0) - _share("rationed")).alias("availability"),
            _share("with_cistern").alias("cistern_share"),
            _share("with_roof_tank").alias("roof_tank_share"),
            _share("rationed_no_storage").alias("rationed_no_storage_share"),
        )
    )


def dwellings_by_neighborhood(clean_blocks: DataFrame) -> DataFrame:
    return (
        clean_blocks.filter(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(F.sum("dwellings").alias("dwellings"))
    )


def housing_concentration(clean_blocks: DataFrame, neighborhoods: DataFrame, q: float = 0.8) -> DataFrame:
    """Dwellings per km2 per neighborhood, flagged high above the city's discrete ``q`` quantile.

    The input is one row per neighborhood, so the quantile is one small aggregate
    joined back as a single broadcast row.
    """
    area = neighborhoods.select("neighborhood_id", (measures("geom")["area_m2"] / 1e6).alias("area_km2"))
    dens = (
        area.join(dwellings_by_neighborhood(clean_blocks), "neighborhood_id", "left")
        .withColumn("density", F.when(F.col("area_km2") != 0, F.col("dwellings") / F.col("area_km2")))
    )
    cut = discrete_quantiles(dens, [], "density", {"_cut": q})
    return dens.crossJoin(F.broadcast(cut)).select(
        "neighborhood_id", "dwellings", "area_km2", "density",
        F.when(F.col("density").isNotNull(), F.col("density") > F.col("_cut")).alias("high"),
    )


def storage_gap(clean_blocks: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Per neighborhood with a geometry: rationed dwellings with neither cistern nor roof tank, and how many per km2.

    Suppressed counts are unknown, not zero; a neighborhood with nothing but those has NULL.
    """
    gap = clean_blocks.groupBy("neighborhood_id").agg(F.sum("rationed_no_storage").alias("rationed_no_storage"))
    areas = neighborhoods.filter(F.col("geom").isNotNull()).select("neighborhood_id", "geom", measures("geom")["area_m2"].alias("_area"))
    return areas.join(gap, "neighborhood_id", "left").select(
        "neighborhood_id", "geom", "rationed_no_storage", F.try_divide("rationed_no_storage", F.col("_area") / 1e6).alias("per_km2")
    )


def better_nearby_places(places: DataFrame, radius: float = 3000.0, k: int = 3) -> DataFrame:
    """The ``k`` places of highest availability within ``radius`` of each place, among those better than it.

    ``places`` has neighborhood_id, availability, centroid_x and centroid_y; rows lacking
    any of them take no part. Places meet over grid cells of size ``radius``: each looks in
    its own cell and the eight around it. Ties go to the nearer place, then the lower id.
    """
    cell = lambda c: F.floor(F.col(c) / radius).cast("long")
    known = places.dropna().withColumns({"cx": cell("centroid_x"), "cy": cell("centroid_y")})
    around = known.withColumn("cx", F.explode(F.sequence(F.col("cx") - 1, F.col("cx") + 1))).withColumn("cy", F.explode(F.sequence(F.col("cy") - 1, F.col("cy") + 1)))
    other = known.select(
        "cx", "cy", F.col("neighborhood_id").alias("nearby_id"), F.col("availability").alias("nearby_availability"),
        F.col("centroid_x").alias("_x"), F.col("centroid_y").alias("_y"),
    )
    best = Window.partitionBy("neighborhood_id").orderBy(F.desc("nearby_availability"), "distance_m", "nearby_id")
    return (
        around.join(other, ["cx", "cy"])
        .filter(F.col("nearby_availability") > F.col("availability"))
        .withColumn("distance_m", F.sqrt((F.col("centroid_x") - F.col("_x")) ** 2 + (F.col("centroid_y") - F.col("_y")) ** 2))
        .filter(F.col("distance_m") <= radius)
        .withColumn("position", F.row_number().over(best))
        .filter(F.col("position") <= k)
        .select("neighborhood_id", "position", "nearby_id", "distance_m", "availability", "nearby_availability")
    )
