"""Incidents: reports of one problem filed close together in space and time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.operators.graph import connected_components
from cuenca.session import shared_dir

#: Runs are looked up by blocks of so many cells a side, and by so many time limits at once.
BLOCK_CELLS, BLOCK_LIMITS = 8, 4


def _near_runs(runs: DataFrame, reach: int, max_m: float, limit_us: int) -> DataFrame:
    """(src, dst, sure): pairs of runs whose extents lie within both limits; ``sure`` if that proves that they link."""
    block = lambda cell: F.floor(cell / F.lit(BLOCK_CELLS))
    span = lambda t: F.floor(t / F.lit(BLOCK_LIMITS * limit_us))
    side = lambda end: [F.col("run").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("x0", "x1", "y0", "y1", "t0", "t1"))]
    # the run that starts first waits wherever another one could start that links with it
    first = (
        runs.select("category", "cy", F.explode(F.sequence(block(F.col("cx") - reach), block(F.col("cx") + reach))).alias("bx"), *side("src"))
        .withColumn("by", F.explode(F.sequence(block(F.col("cy") - reach), block(F.col("cy") + reach)))).drop("cy")
        .withColumn("bt", F.explode(F.sequence(span(F.col("t0_src")), span(F.col("t1_src") + limit_us))))
    )
    later = runs.select("category", block(F.col("cx")).alias("bx"), block(F.col("cy")).alias("by"), span(F.col("t0")).alias("bt"), *side("dst"))
    apart = lambda c: F.greatest(F.col(f"{c}0_src") - F.col(f"{c}1_dst"), F.col(f"{c}0_dst") - F.col(f"{c}1_src"), F.lit(0.0))
    across = lambda c: F.greatest(F.col(f"{c}1_src") - F.col(f"{c}0_dst"), F.col(f"{c}1_dst") - F.col(f"{c}0_src"))
    # the optimizer takes the repeated rows for as few as there are runs, and would broadcast them
    return first.hint("merge").join(later, ["category", "bx", "by", "bt"]).filter(
        (F.struct("t0_src", "src") < F.struct("t0_dst", "dst"))
        & (F.col("t0_dst") - F.col("t1_src") <= limit_us)
        & (apart("x") ** 2 + apart("y") ** 2 <= max_m * max_m)
    ).select("src", "dst", (across("x") ** 2 + across("y") ** 2 <= max_m * max_m).alias("sure"))


def _linked_by_members(pairs: DataFrame, members: DataFrame, max_m: float, limit_us: int) -> DataFrame:
    """The pairs (src, dst) of runs of which two reports are within both limits."""
    side = lambda end: members.select(
        F.col("run").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("x", "y", "t")), F.floor(F.col("t") / F.lit(limit_us)).alias("bt")
    ).join(pairs.select(end).distinct(), end, "left_semi").distinct()
    src = pairs.join(side("src"), "src").withColumn("bt", F.explode(F.array(F.col("bt") - 1, F.col("bt"), F.col("bt") + 1)))
    return src.join(side("dst"), ["dst", "bt"]).filter(
        ((F.col("x_src") - F.col("x_dst")) ** 2 + (F.col("y_src") - F.col("y_dst")) ** 2 <= max_m * max_m)
        & (F.abs(F.col("t_src") - F.col("t_dst")) <= limit_us)
    ).select("src", "dst").distinct()


def incidents(reports: DataFrame, max_m: float = 50.0, max_hours: float = 6.0) -> DataFrame:
    """(report_id, incident_id, incident_size) for reports in an incident of two or more.

    Two reports link when their categories are equal, they lie at most ``max_m``
    apart and were filed at most ``max_hours`` apart; incidents are the connected
    components of these links.

    Space is cut into cells of side ``max_m / sqrt(2)``, so any two reports of one
    cell are close enough. Inside a cell the reports split into runs whose
    consecutive filing times are within the limit (gaps and islands over time
    order); each run is connected, and no pair inside a cell is ever formed, however
    many reports a hot spot holds. From then on runs stand for their reports. Since a
    cell has one run at a time, a run has few others near it. Most of those pairs are
    settled by the runs' extents: a run leaves no gap in time, so two runs that are
    close all over link when their times come within the limit. Only the reports of the
    other pairs are compared one by one.
    """
    shared_dir(reports.sparkSession)
    side = max_m / math.sqrt(2)
    limit_us = int(max_hours * 3_600_000_000)
    base = reports.select(
        "report_id", "category", "x", "y", F.unix_micros("reported_at").alias("t"),
        F.floor(F.col("x") / side).cast("long").alias("cx"),
        F.floor(F.col("y") / side).cast("long").alias("cy"),
    )
    cell = ["category", "cx", "cy"]
    w = Window.partitionBy(*cell).orderBy("t", "report_id")
    gap = F.when(F.lag("t").over(w).isNull() | (F.col("t") - F.lag("t").over(w) > limit_us), 1).otherwise(0)
    members = base.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    members = members.withColumn("run", F.min("report_id").over(Window.partitionBy(*cell, "_run"))).drop("_gap", "_run").checkpoint()
    extent = [f(c).alias(f"{c}{i}") for c in ("x", "y", "t") for i, f in enumerate((F.min, F.max))]
    runs = members.groupBy(*cell, "run").agg(*extent)
    near = _near_runs(runs, math.ceil(max_m / side), max_m, limit_us).distinct().checkpoint()
    links = near.filter("sure").select("src", "dst").unionAll(_linked_by_members(near.filter("not sure").select("src", "dst"), members, max_m, limit_us))
    comp = connected_components(runs.select(F.col("run").alias("id")).distinct(), links)
    per_report = members.select("report_id", "run").join(comp.withColumnRenamed("id", "run"), "run")
    sizes = per_report.groupBy("component").agg(F.count(F.lit(1)).alias("incident_size"))
    return (
        per_report.join(sizes, "component")
        .filter(F.col("incident_size") >= 2)
        .select("report_id", F.col("component").alias("incident_id"), "incident_size")
    )
