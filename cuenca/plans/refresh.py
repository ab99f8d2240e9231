"""Incremental refresh of the stored water profile.

Only three profile metrics depend on rows that keep arriving: average residential
consumption (readings) and the report count and rate (reports). The state kept
next to the profile is what those need: the clean readings table (so a correction
can withdraw the version it replaces), residential litres per (neighborhood,
bimester), and the placed reports. A refresh upserts the new rows, recomputes the
running sums of the neighborhoods they touch, and rewrites only the municipality
partitions of the profile that hold a touched neighborhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators.consumption import residential_litres_by_bimester
from cuenca.operators.profile import PROFILE_COLUMNS
from cuenca.operators.reports import clean_reports
from cuenca.streaming.readings import read_clean, upsert_clean_readings


def _paths(state: str) -> dict[str, str]:
    return {k: f"{state}/{k}" for k in ("readings", "residential", "reports", "profile")}


def _avg_from_residential(res: DataFrame) -> DataFrame:
    return res.groupBy("neighborhood_id").agg(
        (F.sum("litres").cast("double") / (F.count(F.lit(1)) * 1000)).alias("avg_m3")
    )


def store_profile(spark: SparkSession, state: str, profile: DataFrame, readings: DataFrame, reports: DataFrame, neighborhoods: DataFrame) -> None:
    """Writes the profile (partitioned by municipality) and the running sums behind it."""
    p = _paths(state)
    upsert_clean_readings(spark, p["readings"], readings)
    residential_litres_by_bimester(read_clean(spark, p["readings"])).write.mode("overwrite").parquet(p["residential"])
    clean_reports(reports, neighborhoods).write.mode("overwrite").parquet(p["reports"])
    profile.write.mode("overwrite").partitionBy("municipality_id").parquet(p["profile"])


def read_profile(spark: SparkSession, state: str) -> DataFrame:
    prof = spark.read.parquet(_paths(state)["profile"])
    return prof.withColumn("municipality_id", F.col("municipality_id").cast("long")).select(*PROFILE_COLUMNS)


def refresh_profile(spark: SparkSession, state: str, new_readings: DataFrame, new_reports: DataFrame, neighborhoods: DataFrame) -> None:
    """Applies newly loaded readings and reports to the stored profile; applying the same rows twice changes nothing."""
    p = _paths(state)
    # readings: neighborhoods of the replaced versions and of the new ones are touched
    before = read_clean(spark, p["readings"]).select("reading_id", "neighborhood_id")
    incoming = new_readings.select("reading_id").distinct()
    old_touch = before.join(incoming, "reading_id", "left_semi").select("neighborhood_id")
    touched = old_touch.unionByName(new_readings.select("neighborhood_id")).distinct().checkpoint(eager=True)
    upsert_clean_readings(spark, p["readings"], new_readings)
    res_new = residential_litres_by_bimester(read_clean(spark, p["readings"]).join(touched, "neighborhood_id", "left_semi"))
    res_kept = spark.read.parquet(p["residential"]).join(touched, "neighborhood_id", "left_anti")
    res_kept.unionByName(res_new).checkpoint(eager=True).write.mode("overwrite").parquet(p["residential"])

    # reports: only ids never seen before count
    seen = spark.read.parquet(p["reports"])
    fresh = clean_reports(new_reports.join(seen.select("report_id"), "report_id", "left_anti"), neighborhoods)
    fresh = fresh.checkpoint(eager=True)
    seen.unionByName(fresh).checkpoint(eager=True).write.mode("overwrite").parquet(p["reports"])
    touched_all = touched.unionByName(fresh.select("neighborhood_id")).filter(F.col("neighborhood_id").isNotNull()).distinct()

    # rewrite the profile partitions (municipalities) holding a touched neighborhood
    prof = read_profile(spark, state)
    muns = prof.join(touched_all, "neighborhood_id", "left_semi").select("municipality_id").distinct()
    part = prof.join(muns, "municipality_id", "left_semi")
    avg = _avg_from_residential(spark.read.parquet(p["residential"]))
    counts = spark.read.parquet(p["reports"]).filter(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("_reports")
    )
    updated = (
        part.drop("avg_m3")
        .join(avg, "neighborhood_id", "left")
        .join(counts, "neighborhood_id", "left")
        .withColumn("reports", F.coalesce("_reports", F.lit(0)).cast("long"))
        .withColumn(
            "per_1000_dwellings",
            F.when(F.col("dwellings") != 0, F.col("reports") * 1000.0 / F.col("dwellings")),
        )
        .select(*PROFILE_COLUMNS)
        .checkpoint(eager=True)
    )
    updated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("municipality_id").parquet(p["profile"])
