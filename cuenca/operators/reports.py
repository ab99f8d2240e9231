"""Citizen water reports: cleaning, placement and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.dates import utc_date, utc_hour
from cuenca.operators.cleaning import canonical_category, distinct_reports
from cuenca.operators.quantiles import discrete_quantiles
from cuenca.operators.spatial import locate_points


def hours_between(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(3_600_000_000.0)


def clean_reports(reports: DataFrame, neighborhoods: DataFrame, cell: float = 1000.0) -> DataFrame:
    """One row per report with the canonical category, its neighborhood and resolution time.

    hours_to_close is set for closed reports closed no earlier than filed;
    received_late marks reports that reached the system over 24 hours after filing.
    """
    base = distinct_reports(reports).withColumn("category", canonical_category())
    placed = locate_points(base, neighborhoods, "neighborhood_id")
    closed_ok = (F.col("status") == "closed") & (F.col("closed_at") >= F.col("reported_at"))
    return placed.select(
        "report_id", "reported_at", "received_at", "channel", "category", "x", "y", "neighborhood_id", "status", "closed_at",
        F.when(closed_ok, hours_between("reported_at", "closed_at")).alias("hours_to_close"),
        (F.unix_micros("received_at") - F.unix_micros("reported_at") > 24 * 3_600_000_000).alias("received_late"),
    )


def report_rates(placed: DataFrame, neighborhoods: DataFrame, dwellings: DataFrame) -> DataFrame:
    """Per neighborhood: reports, counts per category, distinct report days and reports per 1,000 dwellings."""
    cat = F.lower(F.trim(F.col("category")))
    per = placed.filter(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(cat == c).alias(c) for c in ("leak", "no_supply", "low_pressure", "quality", "other")],
        F.count_distinct(utc_date(F.col("reported_at"))).alias("report_days"),
    )
    counts = ["reports", "leak", "no_supply", "low_pressure", "quality", "other", "report_days"]
    return (
        neighborhoods.select("neighborhood_id")
        .join(per, "neighborhood_id", "left")
        .join(dwellings, "neighborhood_id", "left")
        .select(
            "neighborhood_id",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
            F.when(F.col("dwellings") != 0, F.coalesce(F.col("reports"), F.lit(0)) * 1000.0 / F.col("dwellings")).alias("per_1000_dwellings"),
        )
    )


def report_daily_counts(reports: DataFrame) -> DataFrame:
    """Distinct reports per UTC filing day and category ('unknown' for a missing or invalid one)."""
    return (
        distinct_reports(reports)
        .groupBy(utc_date(F.col("reported_at")).alias("day"), canonical_category(other="unknown").alias("category"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def open_report_backlog(reports: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last filing day: filed, closed, and open at the end of the day.

    Each report that is ever open adds +1 on its filing day and -1 on its closing
    day; a running sum over the day calendar gives the backlog without pairing
    reports with days. The calendar holds one row per day, so its window is bounded
    by the time span, not by the number of reports. A report closed before it was
    filed is never open.
    """
    r = distinct_reports(reports).filter(F.col("status") != "cancelled").select(
        utc_date(F.col("reported_at")).alias("filed_on"),
        F.when(F.col("status") == "closed", utc_date(F.col("closed_at"))).alias("closed_on"),
        "status", "closed_at", "reported_at",
    )
    closes_later = (F.col("status") == "closed") & (F.col("closed_at") >= F.col("reported_at"))
    opened = r.filter((F.col("status") == "open") | closes_later).select(F.col("filed_on").alias("day"), F.lit(1).alias("delta"))
    closing = r.filter(closes_later).select(F.col("closed_on").alias("day"), F.lit(-1).alias("delta"))
    per_day = (
        opened.unionByName(closing)
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
        .join(r.groupBy(F.col("filed_on").alias("day")).agg(F.count(F.lit(1)).alias("filed")), "day", "full")
        .join(r.filter(F.col("closed_on").isNotNull()).groupBy(F.col("closed_on").alias("day")).agg(F.count(F.lit(1)).alias("closed")), "day", "full")
    )
    span = r.agg(F.min("filed_on").alias("d0"), F.max("filed_on").alias("d1"))
    days = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    running = F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # deltas dated before the first filing day cannot exist (every -1 follows its +1),
    # so summing over calendar days only loses nothing
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce("filed", F.lit(0)).alias("filed"),
            F.coalesce("closed", F.lit(0)).alias("closed"),
            running.cast("long").alias("open_at_end"),
        )
    )


def report_resolution_times(placed: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Closed reports per (municipality, category): count, discrete median and 90th percentile hours."""
    closed = placed.filter(F.col("hours_to_close").isNotNull()).join(
        neighborhoods.select("neighborhood_id", "municipality_id"), "neighborhood_id", "left"
    )
    counts = closed.groupBy("municipality_id", "category").agg(F.count(F.lit(1)).alias("closed"))
    qs = discrete_quantiles(closed, ["municipality_id", "category"], "hours_to_close", {"median_hours": 0.5, "p90_hours": 0.9})
    return counts.join(qs, [counts.municipality_id.eqNullSafe(qs.municipality_id), counts.category.eqNullSafe(qs.category)]).select(
        counts.municipality_id, counts.category, "closed", "median_hours", "p90_hours"
    )


def report_hotspot_cells(reports: DataFrame, cell: float = 500.0) -> DataFrame:
    """Reports per (UTC year, grid cell), with the no_supply count and the cell's lower-left corner."""
    r = distinct_reports(reports).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    cx, cy = F.floor(F.col("x") / cell).cast("long"), F.floor(F.col("y") / cell).cast("long")
    return (
        r.groupBy(F.year(utc_date(F.col("reported_at"))).cast("int").alias("year"), cx.alias("cell_x"), cy.alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.lower(F.trim("category")) == "no_supply").alias("no_supply"))
        .withColumns({"xmin": F.col("cell_x") * cell, "ymin": F.col("cell_y") * cell})
        .select("year", "cell_x", "cell_y", F.col("xmin").cast("double"), F.col("ymin").cast("double"), "reports", "no_supply")
    )


def hourly_counts(reports: DataFrame) -> DataFrame:
    """Distinct reports per (UTC hour of filing, category or 'unknown')."""
    return (
        distinct_reports(reports)
        .groupBy(utc_hour(F.col("reported_at")).alias("window_start"), canonical_category(other="unknown").alias("category"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def supply_outages(placed: DataFrame, quiet_hours: int = 72) -> DataFrame:
    """Outages per neighborhood: no-supply reports with no more than ``quiet_hours`` between one and the next.

    ``placed`` has neighborhood_id and reported_at. Reports of one UTC day always belong
    together, so they are merged first and a busy neighborhood sorts days, not reports.
    """
    days = placed.filter(F.col("neighborhood_id").isNotNull()).groupBy("neighborhood_id", utc_date(F.col("reported_at")).alias("_day")).agg(
        F.min("reported_at").alias("_from"), F.max("reported_at").alias("_to"), F.count(F.lit(1)).alias("_n")
    )
    order = Window.partitionBy("neighborhood_id").orderBy("_day")
    gap = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(order))
    begins = F.when(gap > quiet_hours * 3_600_000_000, 1).otherwise(0)
    return (
        days.withColumn("_begins", begins).withColumn("_outage", F.sum("_begins").over(order))
        .groupBy("neighborhood_id", "_outage")
        .agg(F.min("_from").alias("started_at"), F.max("_to").alias("last_reported_at"), F.sum("_n").alias("reports"), F.count(F.lit(1)).alias("report_days"))
        .drop("_outage")
    )


def shortages_by_drought_level(placed: DataFrame, neighborhoods: DataFrame, drought: DataFrame) -> DataFrame:
    """No-supply reports per municipality and drought level, in all months at that level and per month.

    ``placed`` holds the no-supply reports with their neighborhood, ``drought`` clean
    observations of the municipalities wanted. A month without a known level has no row to join.
    """
    day = utc_date(F.col("reported_at"))
    counted = placed.groupBy("neighborhood_id", (F.year(day) * 12 + F.month(day) - 1).alias("month_index")).agg(F.count(F.lit(1)).alias("_n"))
    per_month = counted.join(neighborhoods.select("neighborhood_id", "municipality_id"), "neighborhood_id").groupBy("municipality_id", "month_index").agg(F.sum("_n").alias("_n"))
    levels = drought.filter(F.col("level").isNotNull()).groupBy("municipality_id", "month_index").agg(F.max_by("level", "observed_on").alias("level"))
    return (
        levels.join(per_month, ["municipality_id", "month_index"], "left")
        .groupBy("municipality_id", "level")
        .agg(F.count(F.lit(1)).alias("months"), F.coalesce(F.sum("_n"), F.lit(0)).alias("no_supply"))
        .withColumn("per_month", F.col("no_supply") / F.col("months"))
    )
