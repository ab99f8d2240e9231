"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cuenca.plans import approx, consumption
from cuenca.plans import inputs as I

from .conftest import data_dir


def test_approx_active_accounts_error(spark):
    root = os.path.join(data_dir(), "sf0.1")
    exact = consumption.active_accounts_by_bimester(spark, root)
    est = approx.approx_active_accounts(spark, root)
    j = exact.join(est, ["neighborhood_id", "period"], "full")
    assert j.filter(F.col("accounts").isNull() | F.col("accounts_approx").isNull()).count() == 0
    err = F.abs(F.col("accounts_approx") - F.col("accounts")) / F.col("accounts")
    assert j.filter((F.col("accounts") < 100) & (F.col("accounts_approx") != F.col("accounts"))).count() == 0
    assert j.filter(err > 0.10).count() == 0
    assert j.filter(err > 0.05).count() <= 0.01 * j.count()


def test_approx_quantiles_rank_bounds(spark):
    root = os.path.join(data_dir(), "sf0.1")
    est = approx.approx_consumption_quantiles(spark, root)
    vols = I.clean_readings(spark, root).filter(
        (F.col("use_type") == "residential") & F.col("volume_l").isNotNull() & F.col("neighborhood_id").isNotNull()
    )
    w = Window.partitionBy("neighborhood_id").orderBy("volume_l")
    ranks = vols.select("neighborhood_id", "volume_l", F.row_number().over(w).alias("pos"), F.count(F.lit(1)).over(Window.partitionBy("neighborhood_id")).alias("n"))
    span = ranks.groupBy("neighborhood_id", "volume_l", "n").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"))
    for col, p in (("p50_l", 0.5), ("p90_l", 0.9)):
        hit = est.join(span.withColumnRenamed("volume_l", col).drop("n"), ["neighborhood_id", col], "left")
        tol = 0.01 * F.col("n") + 1
        target = F.col("n") * p
        # some position the value occupies lies within the tolerance of the target rank
        ok = (F.col("lo") <= target + tol) & (F.col("hi") >= target - tol)
        assert hit.filter(F.col("lo").isNull() | ~ok).count() == 0, col
    assert est.filter(F.col("p50_l") > F.col("p90_l")).count() == 0
