"""Drought monitor jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuenca.operators import drought as D
from cuenca.plans import inputs as I


def ingest_drought(spark: SparkSession, root: str) -> DataFrame:
    """One current level per municipality and month, corrections applied; written as the clean drought table."""
    from cuenca.session import work_dir
    from cuenca.sources.sinks import publish_table

    path = f"{work_dir(spark, 'ingest_drought')}/drought"
    publish_table(I.clean_drought(spark, root), path)
    return spark.read.parquet(path).select("municipality_id", "observed_on", "month_index", "level", "published_at")


def drought_extent(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities per month and level, with their share of those observed."""
    return D.drought_extent(I.clean_drought(spark, root), I.municipalities(spark, root))


def drought_spells(spark: SparkSession, root: str, min_level: int = 3) -> DataFrame:
    """Runs of consecutive months at level 3 or worse."""
    return D.drought_spells(I.clean_drought(spark, root), min_level)


def drought_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month level transitions with the share per starting level."""
    return D.drought_transitions(I.clean_drought(spark, root))


def drought_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Share of observed months each neighborhood's municipality spent at level 3 or worse."""
    return D.drought_exposure(I.clean_drought(spark, root), I.neighborhoods(spark, root))
