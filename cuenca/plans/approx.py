"""Sketch-based measures for fine-grained layers over the full history.

They trade a bounded error for constant-size, mergeable aggregation state: a
HyperLogLog sketch per group for distinct accounts and a quantile summary per
group for volume percentiles, so no group ever holds its raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.quantiles import class_of
from cuenca.plans import inputs as I

# log2 of HLL sketch buckets: 2^14 buckets give about 0.8% relative standard error
HLL_LG_K = 14
# quantile summary accuracy: rank error at most n / accuracy
QUANTILE_ACCURACY = 10_000


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts per neighborhood and bimester from HyperLogLog sketches."""
    clean = I.clean_readings(spark, root).filter(F.col("neighborhood_id").isNotNull())
    return clean.groupBy("neighborhood_id", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", HLL_LG_K)).alias("accounts_approx")
    )


def approx_consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of residential reading volumes per neighborhood."""
    clean = I.clean_readings(spark, root).filter(
        (F.col("use_type") == "residential") & F.col("volume_l").isNotNull() & F.col("neighborhood_id").isNotNull()
    )
    return clean.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume_l", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    ).select("neighborhood_id", "n", F.col("_q")[0].alias("p50_l"), F.col("_q")[1].alias("p90_l"))


def approx_account_classes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts classed into consumption quintiles against approximate citywide breaks."""
    totals = I.clean_readings(spark, root).filter(F.col("volume_l").isNotNull()).groupBy("account_id").agg(
        F.sum("volume_l").alias("total_l")
    )
    breaks = totals.agg(F.percentile_approx("total_l", [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY).alias("_b"))
    joined = totals.crossJoin(F.broadcast(breaks))
    return joined.select("account_id", "total_l", class_of(F.col("total_l"), [F.col("_b")[i] for i in range(4)]).alias("class"))
