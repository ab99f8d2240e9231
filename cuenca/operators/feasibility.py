"""Water feasibility per neighborhood from the feasibility-zone overlay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.functions.geometry import measures
from cuenca.operators.spatial import overlay_areas


def parsed_zones(zones_parsed: DataFrame) -> DataFrame:
    return zones_parsed.filter(F.col("reason").isNull())


def overlay_neighborhood_zones(neighborhoods: DataFrame, zones_parsed: DataFrame, cell: float = 1000.0) -> DataFrame:
    """(neighborhood_id, zone_id, area_m2) for every pair overlapping with positive area (rounded to 0.001 m2)."""
    left = neighborhoods.select(F.col("neighborhood_id").alias("id"), "geom")
    right = parsed_zones(zones_parsed).select(F.col("zone_id").alias("id"), "geom")
    return overlay_areas(left, right, cell).select(
        F.col("l_id").alias("neighborhood_id"), F.col("r_id").alias("zone_id"), "area_m2"
    )


def feasibility_by_neighborhood(neighborhoods: DataFrame, zones_parsed: DataFrame, cell: float = 1000.0) -> DataFrame:
    """Dominant feasibility class by intersected area (ties to the worse class) and the share covered by any zone.

    Feasibility is our reading of the zone map: the class that covers most of the
    neighborhood. Zones without a class do not count.
    """
    classed = parsed_zones(zones_parsed).filter(F.col("feasibility").isNotNull())
    pairs = overlay_neighborhood_zones(neighborhoods, classed, cell).join(classed.select("zone_id", "feasibility"), "zone_id")
    per_class = pairs.groupBy("neighborhood_id", "feasibility").agg(F.round(F.sum("area_m2"), 3).alias("area"))
    per_nbhd = per_class.groupBy("neighborhood_id").agg(
        F.max(F.struct("area", "feasibility")).alias("_top"), F.sum("area").alias("covered")
    )
    area = neighborhoods.select("neighborhood_id", "geom", measures("geom")["area_m2"].alias("_area"))
    share = F.try_divide(F.coalesce("covered", F.lit(0.0)), F.col("_area"))
    return area.join(per_nbhd, "neighborhood_id", "left").select(
        "neighborhood_id",
        F.col("_top.feasibility").cast("int").alias("feasibility"),
        # summed areas can exceed the whole by a rounding error
        F.when(F.col("geom").isNotNull(), F.when(share > 1, 1.0).otherwise(share)).alias("covered_share"),
    )
