"""Writers for clean tables and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes a clean table as Parquet. With partitions, a rerun replaces only the partitions it writes."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def export_layer(features: DataFrame, path: str, column: str = "feature") -> None:
    """Writes one GeoJSON Feature per line, the form map clients and tiling tools stream."""
    features.select(column).write.mode("overwrite").text(path)
