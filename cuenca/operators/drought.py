"""Drought monitor: extent, spells, transitions, exposure and as-of lookups.

The drought table has one row per municipality and month, so it is small and
bounded by (municipalities x months); only the as-of join meets a large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observed(clean: DataFrame) -> DataFrame:
    """Clean drought rows whose level is known."""
    return clean.filter(F.col("level").isNotNull())


def drought_extent(clean: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Per month and level: how many listed municipalities were at that level, and their share of those observed."""
    rows = observed(clean).join(municipalities.select("municipality_id"), "municipality_id", "left_semi")
    counts = rows.groupBy("observed_on", "level").agg(F.count(F.lit(1)).alias("municipalities"))
    month_total = F.sum("municipalities").over(Window.partitionBy("observed_on"))
    return counts.withColumn("share", F.col("municipalities") / month_total)


def validity_days(clean: DataFrame, max_age_days: int = 45) -> DataFrame:
    """(municipality_id, day) -> the observation in force that day.

    An observation holds from its own date until the day before the next observation
    with a known level, and for at most ``max_age_days`` days after its date. The
    result has at most (max_age_days + 1) rows per observation, so its size is
    bounded by municipalities x calendar days, whatever the size of the fact table
    it is joined to.
    """
    obs = observed(clean).select("municipality_id", "observed_on", "level")
    nxt = F.lead("observed_on").over(Window.partitionBy("municipality_id").orderBy("observed_on"))
    last_day = F.least(F.date_add("observed_on", max_age_days), F.coalesce(F.date_sub(nxt, 1), F.date_add("observed_on", max_age_days)))
    return (
        obs.withColumn("_last", last_day)
        .select("municipality_id", "observed_on", "level", F.explode(F.sequence("observed_on", "_last")).alias("day"))
    )


def drought_as_of(facts: DataFrame, clean: DataFrame, date_col: str, max_age_days: int = 45) -> DataFrame:
    """Adds drought_observed_on and drought_level: the municipality's latest known level on or before the date.

    An as-of join as an equi-join: facts match the expanded validity table on
    (municipality_id, date). Every fact row is kept; the level is NULL when nothing
    was observed within ``max_age_days``. The validity table is bounded by
    municipalities x days, so Spark may broadcast it and the facts never shuffle.
    """
    days = validity_days(clean, max_age_days).select(
        "municipality_id", F.col("day").alias(date_col),
        F.col("observed_on").alias("drought_observed_on"), F.col("level").alias("drought_level"),
    )
    return facts.join(days, ["municipality_id", date_col], "left")


def latest_level(clean: DataFrame, as_of: str | None = None, max_age_days: int | None = None) -> DataFrame:
    """Per municipality: the latest observation with a known level (on or before ``as_of`` when given)."""
    obs = observed(clean)
    if as_of is not None:
        obs = obs.filter(F.col("observed_on") <= F.lit(as_of).cast("date"))
    latest = obs.groupBy("municipality_id").agg(F.max_by(F.struct("observed_on", "level"), "observed_on").alias("_o"))
    out = latest.select("municipality_id", F.col("_o.observed_on").alias("drought_observed_on"), F.col("_o.level").alias("drought_level"))
    if as_of is not None and max_age_days is not None:
        fresh = F.datediff(F.lit(as_of).cast("date"), F.col("drought_observed_on")) <= max_age_days
        out = out.withColumn("drought_level", F.when(fresh, F.col("drought_level")))
    return out


def drought_spells(clean: DataFrame, min_level: int = 3) -> DataFrame:
    """Maximal runs of consecutive months at or above ``min_level`` per municipality.

    Months at the level minus their row number is constant within a run (gaps and
    islands); a missing month, NULL or lower level breaks the run.
    """
    hot = clean.filter(F.col("level") >= min_level)
    rn = F.row_number().over(Window.partitionBy("municipality_id").orderBy("month_index"))
    return (
        hot.withColumn("_run", F.col("month_index") - rn)
        .groupBy("municipality_id", "_run")
        .agg(
            F.min("observed_on").alias("start_on"),
            F.max("observed_on").alias("end_on"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.max("level").cast("int").alias("peak"),
        )
        .drop("_run")
    )


def drought_transitions(clean: DataFrame) -> DataFrame:
    """Counts of month-to-month level changes (both months known and consecutive), with the share per starting level."""
    obs = observed(clean)
    prev = obs.select(
        "municipality_id", (F.col("month_index") + 1).alias("month_index"), F.col("level").alias("from_level")
    )
    pairs = obs.join(prev, ["municipality_id", "month_index"]).select("from_level", F.col("level").alias("to_level"))
    counts = pairs.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_level")))


def drought_exposure(clean: DataFrame, neighborhoods: DataFrame, min_level: int = 3) -> DataFrame:
    """Per neighborhood: observed months of its municipality, months at or above ``min_level``, and their share."""
    per_mun = observed(clean).groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("months_observed"), F.count_if(F.col("level") >= min_level).alias("months_severe")
    )
    return (
        neighborhoods.select("neighborhood_id", "municipality_id")
        .join(per_mun, "municipality_id", "left")
        .select(
            "neighborhood_id", "municipality_id",
            F.coalesce("months_observed", F.lit(0)).alias("months_observed"),
            F.coalesce("months_severe", F.lit(0)).alias("months_severe"),
            F.try_divide(F.col("months_severe"), F.col("months_observed")).alias("severe_share"),
        )
    )
