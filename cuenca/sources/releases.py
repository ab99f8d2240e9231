"""Publish tables as whole releases, of which readers see the latest complete one.

Every release has a folder of its own. When all its tables are written, one
row that names it is appended to the list of releases; only then do readers see it. A
run that breaks off before leaves the former release as it was, and no release ever
overwrites or deletes another.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _list(target: str) -> str:
    return f"{target}/releases"


def latest(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """(number, folder) of the current release under ``target``, None before the first."""
    try:
        found = spark.read.schema("number long, folder string").parquet(_list(target))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = found.orderBy("number", "folder", ascending=False).first()
    return None if row is None else (row["number"], row["folder"])


def start_release(target: str) -> str:
    """The folder of a new release. Tables written below it stay out of readers' sight."""
    return f"{target}/{uuid.uuid4().hex}"


def finish_release(spark: SparkSession, target: str, folder: str) -> None:
    """Make the release in ``folder`` the current one."""
    before = latest(spark, target)
    row = spark.createDataFrame([(before[0] + 1 if before else 1, folder)], "number long, folder string")
    row.coalesce(1).write.mode("append").parquet(_list(target))


def read_released(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table of the current release."""
    current = latest(spark, target)
    if current is None:
        raise FileNotFoundError(f"nothing has been released under {target}")
    return spark.read.parquet(f"{current[1]}/{table}")
