"""Load jobs: check raw tables, set bad rows apart and publish the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators import cleaning
from cuenca.schemas import CLEAN_READINGS
from cuenca.sources.sinks import publish_table
from cuenca.sources.tables import load_table, validate_table_schemas as _validate

CLEAN_READING_COLUMNS = [f.name for f in CLEAN_READINGS.fields]


def validate_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every missing, mistyped or extra column of the seven raw tables; any of them stops the load with an error."""
    return _validate(spark, root, fail=True)


def publish_clean_readings(clean: DataFrame, path: str) -> None:
    """Writes clean readings partitioned by year; a rerun replaces only the years it holds."""
    publish_table(clean, path, ["year"])


def read_clean_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("year", F.col("year").cast("int")).select(*CLEAN_READING_COLUMNS)


def run_ingest_readings(spark: SparkSession, root: str, out: str) -> None:
    """Validates the readings schema, writes the quarantine and the clean table under ``out``."""
    raw = load_table(spark, root, "readings", allow_extra=False)
    # each row is judged once, for both outputs
    judged = cleaning.readings_with_reason(raw).checkpoint()
    publish_table(judged.filter("reason is not null"), f"{out}/readings_quarantine")
    publish_clean_readings(cleaning.passing_readings(judged.filter("reason is null")), f"{out}/readings")


def ingest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Runs the readings load into a fresh work folder and returns the published clean table."""
    from cuenca.session import work_dir

    out = work_dir(spark, "ingest_readings")
    run_ingest_readings(spark, root, out)
    return read_clean_readings(spark, f"{out}/readings")


def ingest_housing(spark: SparkSession, root: str) -> DataFrame:
    """Writes rejected blocks with the broken rule and the clean housing table; returns the latter."""
    from cuenca.session import work_dir

    raw = load_table(spark, root, "housing", allow_extra=False)
    out = work_dir(spark, "ingest_housing")
    publish_table(cleaning.housing_quarantine(raw), f"{out}/housing_quarantine")
    publish_table(cleaning.clean_housing(raw), f"{out}/housing")
    return spark.read.parquet(f"{out}/housing")
