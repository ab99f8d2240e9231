"""Tables kept as appended batches, in which the newest version of each key counts.

Every batch is written to a folder of its own and touches no other. So a batch
costs its own size however large the table is, a replayed batch replaces only
itself, and a write that breaks off loses nothing stored before. Readers keep the
newest version of each key; ``compact`` starts a new table from those versions
once old ones have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuenca.operators.cleaning import latest_per_key

#: Name of the batch that a compacted table starts with; it sorts before all others.
FIRST = -1


def write_batch(rows: DataFrame, path: str, batch: int | str) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_newest(spark: SparkSession, path: str, key: list[str], order: str) -> DataFrame:
    """Per key the row with the largest ``order``, which may be the column ``batch`` itself."""
    return latest_per_key(spark.read.parquet(path), key, order).drop("batch")


def compact(spark: SparkSession, path: str, key: list[str], order: str, into: str) -> None:
    """Write the newest versions as the first batch of a new table; the old table stays as it is."""
    write_batch(read_newest(spark, path, key, order), into, FIRST)
