"""Clean inputs shared by the jobs, built from the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators import cleaning
from cuenca.operators.consumption import avg_bimonthly_residential, consumption_by_bimester
from cuenca.operators.drought import latest_level
from cuenca.operators.feasibility import feasibility_by_neighborhood
from cuenca.operators.reports import clean_reports, report_rates
from cuenca.operators.supply import availability_by_neighborhood, dwellings_by_neighborhood, housing_concentration
from cuenca.sources.geojson import parse_features
from cuenca.sources.tables import load_table

PROFILE_AS_OF = "2024-12-31"
DROUGHT_MAX_AGE_DAYS = 45
#: Local projection of the city grid: this grid point sits at this longitude and latitude.
CITY_ORIGIN_XY, CITY_ORIGIN_LONLAT = (500000.0, 2140000.0), (-99.0, 19.5)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "neighborhoods")


def municipalities(spark: SparkSession, root: str) -> DataFrame:
    return raw(spark, root, "municipalities")


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_readings(raw(spark, root, "readings"))


def clean_housing(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_housing(raw(spark, root, "housing"))


def clean_drought(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_drought(raw(spark, root, "drought"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones with parsed geometry and a rejection reason (NULL for good rows)."""
    return parse_features(raw(spark, root, "zones"))


def placed_reports(spark: SparkSession, root: str) -> DataFrame:
    return clean_reports(raw(spark, root, "reports"), neighborhoods(spark, root))


def series(spark: SparkSession, root: str) -> DataFrame:
    """total_m3 per (neighborhood, period) over clean readings."""
    return consumption_by_bimester(clean_readings(spark, root))


def avg_residential(spark: SparkSession, root: str) -> DataFrame:
    return avg_bimonthly_residential(clean_readings(spark, root))


def supply(spark: SparkSession, root: str) -> DataFrame:
    return availability_by_neighborhood(clean_housing(spark, root))


def density(spark: SparkSession, root: str) -> DataFrame:
    return housing_concentration(clean_housing(spark, root), neighborhoods(spark, root))


def feasibility(spark: SparkSession, root: str) -> DataFrame:
    return feasibility_by_neighborhood(neighborhoods(spark, root), zones(spark, root))


def rates(spark: SparkSession, root: str) -> DataFrame:
    return report_rates(placed_reports(spark, root), neighborhoods(spark, root), dwellings_by_neighborhood(clean_housing(spark, root)))


def current_drought(spark: SparkSession, root: str) -> DataFrame:
    return latest_level(clean_drought(spark, root), PROFILE_AS_OF, DROUGHT_MAX_AGE_DAYS)


def peer_values(spark: SparkSession, root: str) -> DataFrame:
    """Every neighborhood with its average residential m3 (NULL when it has none)."""
    return neighborhoods(spark, root).select("neighborhood_id", "municipality_id").join(
        avg_residential(spark, root).select("neighborhood_id", F.col("avg_m3").alias("value")), "neighborhood_id", "left"
    )
