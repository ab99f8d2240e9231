"""Components of long chains, outlooks of short series, shares of full cover and unclosed rings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cuenca.operators.consumption import consumption_outlook
from cuenca.operators.graph import connected_components


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(5000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    vertices = spark.range(5002)
    found = connected_components(vertices, edges).groupBy("component").agg(F.count("*").alias("n")).collect()
    assert {r["component"]: r["n"] for r in found} == {0: 5000, 5000: 1, 5001: 1}


def test_outlook_needs_three_points(spark):
    series = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0), (2, 1, 1.0), (2, 2, 2.0), (2, 3, 3.0)], "neighborhood_id long, period int, total_m3 double")
    found = {r["neighborhood_id"]: r["outlook_m3"] for r in consumption_outlook(series).collect()}
    assert found[1] is None
    assert abs(found[2] - 9.0) < 1e-9
