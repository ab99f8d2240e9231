"""Exact discrete quantiles and quantile classes.

The p quantile is the smallest value v with at least a share p of the values <= v.
Values are first counted per distinct value (a map-side combine), then a running
count over each group ordered by value finds the first value reaching the share.
The window buffers spill to disk, so a very large group is slow but never runs out
of memory. Shares compare as exact fractions, never as floating products.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fraction(p: float) -> tuple[int, int]:
    f = Fraction(str(p)).limit_denominator(10**6)
    return f.numerator, f.denominator


def discrete_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys + one column per entry of ``probs`` holding that discrete quantile of ``value``.

    NULL values are ignored; a group with none has no row. ``keys`` may be empty
    for one quantile over the whole input, which is meant for inputs of bounded
    size such as one row per neighborhood.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ranked = counted.withColumns(
        {
            "_cum": F.sum("_n").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.sum("_n").over(w),
        }
    )
    aggs = []
    for name, p in probs.items():
        num, den = _fraction(p)
        aggs.append(F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value))).alias(name))
    if keys:
        return ranked.groupBy(*keys).agg(*aggs)
    return ranked.agg(*aggs)


def class_of(value: Column, breaks: list[Column]) -> Column:
    """1 + the number of breaks strictly below the value; NULL for a NULL value."""
    n = sum((F.when(b < value, 1).otherwise(0) for b in breaks), F.lit(0))
    return F.when(value.isNotNull(), (F.lit(1) + n).cast("int"))


def quantile_classes(df: DataFrame, value: str, classes: int = 5, out: str = "class") -> DataFrame:
    """Adds ``out``: the quantile class of ``value`` against citywide discrete breaks.

    The breaks are the 1/classes .. (classes-1)/classes quantiles of the non-NULL
    values: one row, joined to every row as a broadcast. Equal values always share
    a class, which ``ntile`` would not guarantee.
    """
    probs = {f"_b{i}": i / classes for i in range(1, classes)}
    breaks = discrete_quantiles(df, [], value, probs)
    joined = df.crossJoin(F.broadcast(breaks))
    return joined.withColumn(out, class_of(F.col(value), [F.col(c) for c in probs])).drop(*probs)
