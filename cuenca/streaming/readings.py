"""Clean readings and consumption totals maintained from a stream of raw readings.

Raw readings arrive as append-only files in load order. Each micro-batch is
reduced to its newest passing version per reading_id and appended to the clean
table, where the newest version of a reading counts; rule-breaking rows go to the
quarantine table. Every batch has its own folder, so a replayed one replaces its
own output. Progress lives in the stream checkpoint, which belongs to the tables:
a stopped job resumes with nothing lost or applied twice.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.operators import cleaning
from cuenca.operators.consumption import consumption_by_bimester
from cuenca.schemas import CLEAN_READINGS, RAW
from cuenca.streaming.upsert import read_newest, write_batch

CLEAN_COLUMNS = [f.name for f in CLEAN_READINGS.fields]
TOTAL_KEYS = ["neighborhood_id", "year", "bimester"]


def batch_updates(batch: DataFrame) -> DataFrame:
    """The newest passing version per reading_id within one batch."""
    return cleaning.clean_readings(batch).select(*CLEAN_COLUMNS)


def write_rejects(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the distinct rows that break a rule; copies break the same one, so only these rows need comparing."""
    rejects = batch.withColumn("reason", cleaning.reading_reject_reason()).filter(F.col("reason").isNotNull())
    write_batch(rejects.dropDuplicates(["reading_id", "loaded_at"]), path, batch_id)


def upsert_clean_readings(spark: SparkSession, table: str, raw_batch: DataFrame) -> None:
    """Merge raw readings into the clean table at ``table``: rules applied, newest version per reading_id winning."""
    write_batch(batch_updates(raw_batch), table, f"load-{uuid.uuid4().hex[:12]}")


def read_clean(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, ["reading_id"], "loaded_at").select(*CLEAN_COLUMNS)


def refresh_totals(spark: SparkSession, clean_table: str, totals_table: str, batch_id: int) -> None:
    """Recompute the bimester totals that a batch of the clean table touches.

    Those are the totals of every stored version of the batch's readings, so a
    correction moves its litres from the old total to the new one, also when the
    batch is replayed. A total left without readings is stored as gone. Both joins
    drop keys with NULLs; dropping them before lets Spark find the keys once for both.
    """
    versions = spark.read.parquet(clean_table)
    batch = versions.filter(F.col("batch").cast("string") == str(batch_id)).select("reading_id")
    known = reduce(and_, (F.col(k).isNotNull() for k in TOTAL_KEYS))
    keys = versions.join(batch, "reading_id", "left_semi").filter(known).select(*TOTAL_KEYS).distinct()
    totals = consumption_by_bimester(read_clean(spark, clean_table).join(keys, TOTAL_KEYS, "left_semi"))
    write_batch(keys.join(totals.withColumn("gone", F.lit(False)), TOTAL_KEYS, "left").fillna(True, ["gone"]), totals_table, batch_id)


def read_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    return read_newest(spark, totals_table, TOTAL_KEYS, "batch").filter(~F.col("gone")).drop("gone")


def run_clean_readings_stream(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, totals: str | None = None, files_per_batch: int = 1000
) -> None:
    """Consume every file now in ``source`` and stop; call again later to resume from ``checkpoint``.

    With ``totals`` the consumption totals per neighborhood and bimester are kept current too.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_rejects(batch, quarantine, batch_id)
        write_batch(batch_updates(batch), table, batch_id)
        if totals:
            refresh_totals(spark, table, totals, batch_id)

    stream = spark.readStream.schema(RAW["readings"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
