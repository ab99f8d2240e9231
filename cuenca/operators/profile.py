"""The water profile of a neighborhood and the comparisons built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = [
    "neighborhood_id", "name", "municipality_id", "avg_m3", "dwellings", "availability", "cistern_share",
    "roof_tank_share", "rationed_no_storage_share", "density", "high_density", "feasibility", "covered_share",
    "reports", "per_1000_dwellings", "drought_level",
]


def water_profile(
    neighborhoods: DataFrame,
    consumption: DataFrame,
    supply: DataFrame,
    density: DataFrame,
    feasibility: DataFrame,
    rates: DataFrame,
    drought: DataFrame,
) -> DataFrame:
    """Exactly one row per neighborhood with every metric; a missing metric is NULL, reports 0.

    Each metric input is already one row per neighborhood (or per municipality for
    drought), so the left joins cannot fan out whatever the raw tables hold.
    """
    p = (
        neighborhoods.select("neighborhood_id", "name", "municipality_id")
        .join(consumption.select("neighborhood_id", "avg_m3"), "neighborhood_id", "left")
        .join(supply.select("neighborhood_id", "dwellings", "availability", "cistern_share", "roof_tank_share", "rationed_no_storage_share"), "neighborhood_id", "left")
        .join(density.select("neighborhood_id", "density", F.col("high").alias("high_density")), "neighborhood_id", "left")
        .join(feasibility.select("neighborhood_id", "feasibility", "covered_share"), "neighborhood_id", "left")
        .join(rates.select("neighborhood_id", "reports", "per_1000_dwellings"), "neighborhood_id", "left")
        .join(drought.select("municipality_id", "drought_level"), "municipality_id", "left")
    )
    return p.withColumn("reports", F.coalesce("reports", F.lit(0)).cast("long")).select(*PROFILE_COLUMNS)


def compare_to_peers(values: DataFrame, metric: str = "value") -> DataFrame:
    """Descending rank, percent rank and gap to the mean within the municipality; NULL values are unranked."""
    known = F.col(metric).isNotNull()
    w = Window.partitionBy("municipality_id", known)
    ranked = values.withColumns(
        {
            "rank": F.rank().over(w.orderBy(F.col(metric).desc())),
            "_n": F.count(F.lit(1)).over(w),
            "_mean": F.avg(metric).over(w),
        }
    )
    return ranked.select(
        "neighborhood_id", "municipality_id", F.col(metric).alias("value"),
        F.when(known, F.col("rank")).cast("int").alias("rank"),
        F.when(known, F.when(F.col("_n") > 1, (F.col("rank") - 1) / (F.col("_n") - 1)).otherwise(0.0)).alias("pct_rank"),
        F.when(known, F.col(metric) - F.col("_mean")).alias("gap_to_mean"),
    )


def top_per_group(df: DataFrame, metric: str, k: int, per: str | None = None, ascending: bool = False) -> DataFrame:
    """The k highest (or lowest) non-NULL values, citywide or per group, ties to the lower neighborhood id."""
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    known = df.filter(F.col(metric).isNotNull())
    if per is None:
        top = known.orderBy(order, "neighborhood_id").limit(k)
        return top.withColumn("position", F.row_number().over(Window.orderBy(order, "neighborhood_id")).cast("int"))
    w = Window.partitionBy(per).orderBy(order, "neighborhood_id")
    return known.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)


def shortlist(profile: DataFrame, weights: dict[str, float], where, k: int = 20) -> DataFrame:
    """Places ranked by a weighted sum of min-max scaled metrics.

    Scaling uses every neighborhood with a value, before ``where`` applies, so the
    score of a place does not depend on the filter. A constant metric scales to 0;
    rows missing a weighted metric are left out.
    """
    stats = profile.agg(*[F.min(m).alias(f"_lo_{m}") for m in weights], *[F.max(m).alias(f"_hi_{m}") for m in weights])
    scored = profile.crossJoin(F.broadcast(stats))
    score = F.lit(0.0)
    for m, wgt in weights.items():
        lo, hi = F.col(f"_lo_{m}"), F.col(f"_hi_{m}")
        scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(m) - lo) / (hi - lo))
        score = score + F.lit(wgt) * scaled
    complete = F.lit(True)
    for m in weights:
        complete = complete & F.col(m).isNotNull()
    top = scored.filter(complete & where).withColumn("score", score).orderBy(F.col("score").desc(), "neighborhood_id").limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("score").desc(), "neighborhood_id")).cast("int")).select(
        "position", "neighborhood_id", "score"
    )


def correlate_metrics(profile: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson r and sample size per metric pair over rows where both values are known.

    Both sides are masked together first, so a value whose partner is NULL is not
    counted in either standard deviation. A constant side gives NULL, not an error.
    """
    aggs = []
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        mx, my = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [
            F.count(mx).alias(f"n__{x}__{y}"),
            F.covar_samp(mx, my).alias(f"c__{x}__{y}"),
            F.stddev_samp(mx).alias(f"sx__{x}__{y}"),
            F.stddev_samp(my).alias(f"sy__{x}__{y}"),
        ]
    one = profile.agg(*aggs)
    rows = [
        F.struct(
            F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), F.col(f"n__{x}__{y}").alias("n"),
            F.when(
                (F.col(f"n__{x}__{y}") >= 2) & (F.col(f"sx__{x}__{y}") > 0) & (F.col(f"sy__{x}__{y}") > 0),
                F.col(f"c__{x}__{y}") / (F.col(f"sx__{x}__{y}") * F.col(f"sy__{x}__{y}")),
            ).alias("r"),
        )
        for x, y in pairs
    ]
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def fill_from_neighbors(layer: DataFrame, metric: str, radius: float) -> DataFrame:
    """Known values kept; a missing one estimated as the 1/d^2-weighted mean of known centroids with 0 < d <= radius.

    Centroids are keyed by grid cells of size ``radius``; each target looks in its
    own and the eight surrounding cells, an equi-join, so no pair farther than two
    cells is ever formed. Estimates never feed other estimates.
    """
    pts = layer.select(
        "neighborhood_id", metric, "centroid_x", "centroid_y",
        F.floor(F.col("centroid_x") / radius).cast("long").alias("cx"), F.floor(F.col("centroid_y") / radius).cast("long").alias("cy"),
    )
    known = pts.filter(F.col(metric).isNotNull() & F.col("centroid_x").isNotNull()).select(
        F.col("neighborhood_id").alias("_src"), F.col(metric).alias("_v"), F.col("centroid_x").alias("_sx"), F.col("centroid_y").alias("_sy"), "cx", "cy"
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    targets = pts.filter(F.col(metric).isNull() & F.col("centroid_x").isNotNull()).select(
        "neighborhood_id", "centroid_x", "centroid_y", F.explode(offsets).alias("_o"), "cx", "cy"
    ).select("neighborhood_id", "centroid_x", "centroid_y", (F.col("cx") + F.col("_o.dx")).alias("cx"), (F.col("cy") + F.col("_o.dy")).alias("cy"))
    d2 = (F.col("centroid_x") - F.col("_sx")) ** 2 + (F.col("centroid_y") - F.col("_sy")) ** 2
    near = targets.join(known, ["cx", "cy"]).withColumn("_d2", d2).filter(
        (F.col("_d2") > 0) & (F.col("_d2") <= radius * radius) & (F.col("_src") != F.col("neighborhood_id"))
    )
    est = near.groupBy("neighborhood_id").agg((F.sum(F.col("_v") / F.col("_d2")) / F.sum(1 / F.col("_d2"))).alias("_est"))
    return layer.select("neighborhood_id", metric).join(est, "neighborhood_id", "left").select(
        "neighborhood_id",
        F.coalesce(F.col(metric), F.col("_est")).alias(metric),
        F.col(metric).isNull().alias("estimated"),
    )
