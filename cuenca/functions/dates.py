"""Bimesters: the two-month billing periods consumption is reported in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bimester(date_col: Column) -> Column:
    """1 for Jan-Feb up to 6 for Nov-Dec: floor((month + 1) / 2)."""
    return F.floor((F.month(date_col) + 1) / 2).cast("int")


def period(date_col: Column) -> Column:
    """year * 6 + bimester - 1: consecutive bimesters get consecutive integers across years."""
    return (F.year(date_col) * 6 + bimester(date_col) - 1).cast("int")


def bimester_start(date_col: Column) -> Column:
    return F.make_date(F.year(date_col), bimester(date_col) * 2 - 1, F.lit(1))


def add_bimester(df: DataFrame, date_col: str = "reading_date") -> DataFrame:
    """Adds year, bimester, period and bimester_start for a date column."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "bimester": bimester(d),
            "period": period(d),
            "bimester_start": bimester_start(d),
        }
    )


def month_index(date_col: Column) -> Column:
    """year * 12 + month - 1: consecutive months get consecutive integers."""
    return (F.year(date_col) * 12 + F.month(date_col) - 1).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(date_col: Column) -> Column:
    """The instant a date starts in UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86_400)


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3_600_000_000)
