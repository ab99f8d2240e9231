"""Clean reports and hourly counts maintained from a stream of raw reports.

Reports arrive in received order, some days late and some repeated. The stream
keeps the report ids it has seen in its state store (checkpointed with the
progress), so a repeat adds nothing however late it comes, and no watermark ever
drops a late report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.functions.dates import utc_date, utc_hour
from cuenca.operators.cleaning import canonical_category
from cuenca.operators.reports import clean_reports
from cuenca.schemas import RAW
from cuenca.streaming.upsert import read_newest, write_batch


def _new_reports(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    stream = spark.readStream.schema(RAW["reports"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return stream.dropDuplicates(["report_id"])


def run_clean_reports_stream(spark: SparkSession, source: str, neighborhoods: DataFrame, table: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Append each batch's first-seen reports, cleaned and placed, to the clean table; stop when caught up.

    Output is partitioned by (year, batch): a replayed batch overwrites exactly the
    folder it wrote before, so a restart never writes a report twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        clean = clean_reports(batch, neighborhoods)
        out = clean.withColumns({"year": F.year(utc_date(F.col("reported_at"))), "batch": F.lit(batch_id)})
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "batch").parquet(table)

    query = (
        _new_reports(spark, source, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_clean_reports(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table).select(*columns)


def run_hourly_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Hourly distinct-report counts per category, updated in the sink whenever late reports change an hour.

    The aggregation runs in update mode with no watermark: its state is one count
    per (hour, category), small and bounded by time, and every changed count is
    appended to the sink, where the newest one counts.
    """
    counts = (
        _new_reports(spark, source, files_per_batch)
        .groupBy(utc_hour(F.col("reported_at")).alias("window_start"), canonical_category(other="unknown").alias("category"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_newest(spark, table, ["window_start", "category"], "batch").select("window_start", "category", "reports")
