"""Publish the whole clean dataset as one release with a manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.dates import utc_date
from cuenca.operators import cleaning
from cuenca.plans import inputs as I
from cuenca.session import published_dir
from cuenca.sources.releases import finish_release, read_released, start_release
from cuenca.sources.sinks import publish_table

#: Tables in the order of the manifest, with the table and column that their rows belong to.
OWNERS = {
    "municipalities": None, "neighborhoods": ("municipalities", "municipality_id"), "zones": None,
    "housing": ("neighborhoods", "neighborhood_id"), "drought": ("municipalities", "municipality_id"),
    "readings": ("neighborhoods", "neighborhood_id"), "reports": ("neighborhoods", "neighborhood_id"),
}
PARTITIONS = {"readings": ["year"], "reports": ["year"]}


def clean_and_rejected(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Per table its clean rows and, where it has rules or versions, the distinct rows left out with their reason."""
    readings = cleaning.readings_with_reason(I.raw(spark, root, "readings")).checkpoint()
    housing = cleaning.housing_with_reason(I.raw(spark, root, "housing"))
    zones = I.zones(spark, root)
    kept, dropped = F.col("reason").isNull(), F.col("reason").isNotNull()
    return {
        "municipalities": (I.municipalities(spark, root), None),
        "neighborhoods": (I.neighborhoods(spark, root), None),
        "zones": (zones.filter(kept).select("zone_id", "feasibility", "geom", "polygon_count"), zones.filter(dropped).select("zone_id", "reason")),
        "housing": (housing.filter(kept).drop("reason"), housing.filter(dropped)),
        "drought": (I.clean_drought(spark, root), cleaning.drought_superseded(I.raw(spark, root, "drought"))),
        "readings": (cleaning.passing_readings(readings.filter(kept)), readings.filter(dropped)),
        "reports": (I.placed_reports(spark, root).withColumn("year", F.year(utc_date(F.col("reported_at")))), None),
    }


def manifest_row(raw: DataFrame, clean: DataFrame, rejected: DataFrame | None, name: str, owners: DataFrame | None, key: str | None) -> DataFrame:
    """What became of a table's rows: repeated, rejected, superseded by a later version, or kept; and kept rows without an owner."""
    if rejected is None:
        rejected = clean.select(F.lit("").alias("reason")).limit(0)
    left_out = rejected.agg(F.count_if(F.col("reason") != "superseded").alias("rejected"), F.count_if(F.col("reason") == "superseded").alias("superseded"))
    counts = raw.agg(F.count("*").alias("rows_in")).crossJoin(left_out).crossJoin(clean.agg(F.count("*").alias("rows_out")))
    if owners is None:
        counts = counts.withColumn("orphans", F.lit(None).cast("long"))
    else:
        counts = counts.crossJoin(clean.join(owners.select(key), key, "left_anti").agg(F.count("*").alias("orphans")))
    repeated = F.expr("rows_in - rejected - superseded - rows_out").alias("repeated")
    return counts.select(F.lit(name).alias("table_name"), "rows_in", repeated, "rejected", "superseded", "rows_out", "orphans")


def publish_clean_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Releases all clean tables of ``root`` together under ``target`` and returns the manifest.

    The release holds each clean table, its rejected rows under ``rejected/`` and the
    manifest. Readers keep the former release until this one is complete. Without
    ``target`` it goes to the session's shared folder, to one place per ``root``.
    """
    target = target or published_dir(spark, "dataset", root)
    folder = start_release(target)
    rows = []
    for name, (clean, rejected) in clean_and_rejected(spark, root).items():
        publish_table(clean, f"{folder}/{name}", PARTITIONS.get(name))
        if rejected is not None:
            publish_table(rejected, f"{folder}/rejected/{name}")
            rejected = spark.read.parquet(f"{folder}/rejected/{name}")
        owner, key = OWNERS[name] or (None, None)
        rows.append(manifest_row(I.raw(spark, root, name), spark.read.parquet(f"{folder}/{name}"), rejected, name, owner and spark.read.parquet(f"{folder}/{owner}"), key))
    publish_table(reduce(DataFrame.unionAll, rows).coalesce(1), f"{folder}/manifest")
    finish_release(spark, target, folder)
    return read_released(spark, target, "manifest")
