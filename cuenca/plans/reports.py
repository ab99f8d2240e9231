"""Citizen report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.geometry import project_to_lonlat
from cuenca.functions.names import name_key, strip_leading_token
from cuenca.operators import reports as R
from cuenca.operators.cleaning import canonical_category, distinct_reports
from cuenca.operators.spatial import locate_points
from cuenca.plans import inputs as I
from cuenca.plans.inputs import CITY_ORIGIN_LONLAT, CITY_ORIGIN_XY



def locate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct report with the neighborhood containing its location, or NULL."""
    reps = distinct_reports(I.raw(spark, root, "reports")).select("report_id", "x", "y")
    return locate_points(reps, I.neighborhoods(spark, root), "neighborhood_id").select("report_id", "x", "y", "neighborhood_id")


def ingest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Clean reports placed in their neighborhoods, written partitioned by year of filing."""
    from cuenca.functions.dates import utc_date
    from cuenca.session import work_dir
    from cuenca.sources.sinks import publish_table

    clean = I.placed_reports(spark, root)
    path = f"{work_dir(spark, 'ingest_reports')}/reports"
    publish_table(clean.withColumn("year", F.year(utc_date(F.col("reported_at")))), path, ["year"])
    return spark.read.parquet(path).drop("year").select(*clean.columns)


def report_rates(spark: SparkSession, root: str) -> DataFrame:
    """Reports per neighborhood, by category, distinct days and per 1,000 dwellings."""
    return I.rates(spark, root)


def report_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per filing day and category."""
    return R.report_daily_counts(I.raw(spark, root, "reports"))


def open_report_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Daily filed, closed and open-at-end counts."""
    return R.open_report_backlog(I.raw(spark, root, "reports"))


def report_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Closing time per municipality and category: count, median and 90th percentile hours."""
    return R.report_resolution_times(I.placed_reports(spark, root), I.neighborhoods(spark, root))


def report_hotspot_cells(spark: SparkSession, root: str) -> DataFrame:
    """Reports per year on a 500 m grid."""
    return R.report_hotspot_cells(I.raw(spark, root, "reports"), 500.0)


def reports_by_feasibility_class(spark: SparkSession, root: str) -> DataFrame:
    """Reports counted by the feasibility class of the zone containing them."""
    z = I.zones(spark, root).filter(F.col("reason").isNull() & F.col("feasibility").isNotNull())
    reps = distinct_reports(I.raw(spark, root, "reports")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    placed = locate_points(reps.select("report_id", "x", "y", "category"), z.select("zone_id", "geom"), "zone_id")
    return (
        placed.join(z.select("zone_id", "feasibility"), "zone_id", "left")
        .groupBy("feasibility")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.lower(F.trim("category")) == "no_supply").alias("no_supply"))
    )


def project_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Report locations as longitude and latitude by a local equirectangular projection."""
    reps = distinct_reports(I.raw(spark, root, "reports")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    lon, lat = project_to_lonlat(F.col("x"), F.col("y"), *CITY_ORIGIN_XY, *CITY_ORIGIN_LONLAT)
    return reps.select("report_id", lon.alias("lon"), lat.alias("lat"))


def report_location_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the neighborhood a citizen typed matches the one the coordinates fall in."""
    reps = distinct_reports(I.raw(spark, root, "reports")).filter(F.col("neighborhood_text").isNotNull())
    nb = I.neighborhoods(spark, root)
    placed = locate_points(reps.select("report_id", "x", "y", "neighborhood_text"), nb, "neighborhood_id").filter(
        F.col("neighborhood_id").isNotNull()
    )
    keys = nb.select("neighborhood_id", name_key("name").alias("_nk"))
    typed = strip_leading_token(name_key("neighborhood_text"), "col")
    return placed.join(keys, "neighborhood_id", "left").select(
        "report_id", "neighborhood_id", typed.alias("typed_key"),
        F.coalesce(typed == F.col("_nk"), F.lit(False)).alias("agrees"),
    )


def hourly_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per UTC hour of filing and category, in one batch."""
    return R.hourly_counts(I.raw(spark, root, "reports"))


def near_duplicate_reports(spark: SparkSession, root: str, max_m: float = 50.0, max_hours: float = 6.0) -> DataFrame:
    """Incidents: reports of one category linked within 50 m and 6 hours, chained transitively."""
    from cuenca.operators.incidents import incidents

    reps = distinct_reports(I.raw(spark, root, "reports")).withColumn("category", canonical_category()).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("category").isNotNull()
    )
    return incidents(reps, max_m, max_hours)


def _placed_no_supply(spark: SparkSession, root: str) -> DataFrame:
    """No-supply reports of any status with their neighborhood; others are dropped before the spatial join."""
    found = distinct_reports(I.raw(spark, root, "reports")).filter(canonical_category() == "no_supply")
    return locate_points(found.select("report_id", "reported_at", "x", "y"), I.neighborhoods(spark, root), "neighborhood_id")


def supply_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of each neighborhood, from runs of no-supply reports at most 72 hours apart."""
    return R.supply_outages(_placed_no_supply(spark, root), 72)


def shortages_by_drought_level(spark: SparkSession, root: str) -> DataFrame:
    """How often residents of each municipality report missing water at each drought level."""
    city = I.clean_drought(spark, root).join(I.municipalities(spark, root).select("municipality_id"), "municipality_id", "left_semi")
    return R.shortages_by_drought_level(_placed_no_supply(spark, root), I.neighborhoods(spark, root), city)
