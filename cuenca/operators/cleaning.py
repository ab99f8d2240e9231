"""Cleaning rules shared by every job that reads raw rows.

All of them are narrow filters followed by one keyed reduction, so each raw table
is shuffled at most once, on its own key, and the top-1-per-key window is planned
with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.dates import bimester, month_index, period
from cuenca.schemas import REPORT_CATEGORIES, USE_TYPES


def canonical_use_type(col: str = "use_type") -> Column:
    """Trimmed, lower-cased use type when it is one of the three known ones, else NULL."""
    v = F.lower(F.trim(F.col(col)))
    return F.when(v.isin(*USE_TYPES), v)


def canonical_category(col: str = "category", other: str | None = None) -> Column:
    """Trimmed, lower-cased report category when known, else ``other`` (NULL by default)."""
    v = F.lower(F.trim(F.col(col)))
    return F.when(v.isin(*REPORT_CATEGORIES), v).otherwise(F.lit(other))


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key (ties must not exist by the table's promise)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def reading_reject_reason() -> Column:
    """The first rule a raw reading breaks, or NULL."""
    return (
        F.when(F.col("volume_l") < 0, F.lit("negative_volume"))
        .when(canonical_use_type().isNull(), F.lit("unknown_use_type"))
    )


def passing_readings(readings: DataFrame) -> DataFrame:
    """Raw readings that break no rule, with the canonical use type and calendar columns."""
    ok = readings.filter((F.col("volume_l").isNull() | (F.col("volume_l") >= 0)) & canonical_use_type().isNotNull())
    d = F.col("reading_date")
    return ok.select(
        "reading_id", "account_id", "neighborhood_id", "reading_date",
        F.year(d).cast("int").alias("year"), bimester(d).alias("bimester"), period(d).alias("period"),
        canonical_use_type().alias("use_type"), "volume_l", "loaded_at",
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id: the passing row with the latest loaded_at.

    Exact repeats share (reading_id, loaded_at), so they collapse in the same step.
    NULL volumes and NULL or unknown neighborhood ids are kept as they are.
    """
    return latest_per_key(passing_readings(readings), ["reading_id"], "loaded_at")


def readings_with_reason(readings: DataFrame) -> DataFrame:
    """Every distinct raw reading row with the reason why the clean table does not keep it, NULL if it does.

    negative_volume and unknown_use_type come from the row itself; superseded marks a
    passing row that a later passing version of the same reading_id replaced. All rows
    of a reading have to meet for that, so they are dealt by reading_id from the start
    and shuffled once.
    """
    distinct = readings.repartition("reading_id").dropDuplicates(["reading_id", "loaded_at"])
    flagged = distinct.withColumn("reason", reading_reject_reason())
    latest_ok = F.max(F.when(F.col("reason").isNull(), F.col("loaded_at"))).over(Window.partitionBy("reading_id"))
    return (
        flagged.withColumn("_latest_ok", latest_ok)
        .withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("loaded_at") < F.col("_latest_ok"), F.lit("superseded")),
        )
        .drop("_latest_ok")
    )


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """The rows of ``readings_with_reason`` that the clean table does not keep."""
    return readings_with_reason(readings).filter(F.col("reason").isNotNull())


HOUSING_COUNTS = ("dwellings", "rationed", "with_cistern", "with_roof_tank", "rationed_no_storage")

def housing_reject_reason() -> Column:
    """The first consistency rule a census block breaks, or NULL."""
    return (
        F.when(F.greatest(*[F.col(c) < 0 for c in HOUSING_COUNTS]), F.lit("negative_count"))
        .when(F.col("rationed") > F.col("dwellings"), F.lit("rationed_above_dwellings"))
        .when(F.col("with_cistern") > F.col("dwellings"), F.lit("cistern_above_dwellings"))
        .when(F.col("with_roof_tank") > F.col("dwellings"), F.lit("roof_tank_above_dwellings"))
        .when(F.col("rationed_no_storage") > F.col("rationed"), F.lit("no_storage_above_rationed"))
    )


def housing_with_reason(housing: DataFrame) -> DataFrame:
    """Distinct census blocks with the first broken rule, NULL when consistent.

    A comparison with a NULL count is unknown and does not reject: suppressed counts
    are missing, not zero.
    """
    return housing.dropDuplicates(["block_id"]).withColumn("reason", housing_reject_reason())


def clean_housing(housing: DataFrame) -> DataFrame:
    """Census blocks once each, internally consistent ones only, columns unchanged."""
    return housing_with_reason(housing).filter(F.col("reason").isNull()).drop("reason")


def housing_quarantine(housing: DataFrame) -> DataFrame:
    return housing_with_reason(housing).filter(F.col("reason").isNotNull())


def clean_drought(drought: DataFrame) -> DataFrame:
    """One row per (municipality_id, observed_on): the latest published row, its level kept even if NULL."""
    latest = latest_per_key(drought, ["municipality_id", "observed_on"], "published_at")
    return latest.select(
        "municipality_id", "observed_on", month_index(F.col("observed_on")).alias("month_index"),
        "level", "published_at",
    )


def drought_superseded(drought: DataFrame) -> DataFrame:
    """Distinct drought rows that a later published one of the same municipality and month replaced."""
    month = ["municipality_id", "observed_on"]
    distinct = drought.dropDuplicates([*month, "published_at"])
    latest = F.max("published_at").over(Window.partitionBy(*month))
    return distinct.withColumn("_latest", latest).filter("published_at < _latest").drop("_latest").withColumn("reason", F.lit("superseded"))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id; repeated report rows are exact copies."""
    return reports.dropDuplicates(["report_id"])
