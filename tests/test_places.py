"""Storage gaps, better places nearby, outages and shortages on small tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cuenca.operators.reports import shortages_by_drought_level, supply_outages
from cuenca.operators.supply import better_nearby_places, storage_gap

from .test_operators import SQUARE, polys


def test_storage_gap_leaves_unknown_counts_unknown(spark):
    nb = polys(spark, [(1, [[SQUARE]]), (2, [[SQUARE]]), (3, None), (4, [[SQUARE]])]).withColumnRenamed("id", "neighborhood_id")
    blocks = spark.createDataFrame([(1, 2), (1, None), (1, 1), (2, None), (3, 5), (None, 7)], "neighborhood_id long, rationed_no_storage long")
    got = {r["neighborhood_id"]: (r["rationed_no_storage"], r["per_km2"]) for r in storage_gap(blocks, nb).collect()}
    # the square measures 100 m2
    assert got == {1: (3, pytest.approx(30000.0)), 2: (None, None), 4: (None, None)}


def test_better_places_by_availability_then_distance_then_id(spark):
    rows = [(1, 0.5, 0.0, 0.0), (2, 0.9, 3000.0, 0.0), (3, 0.9, -100.0, 0.0), (4, 0.9, 100.0, 0.0), (5, 0.8, 0.0, 1.0), (6, 1.0, 3000.1, 0.0), (7, 0.5, 1.0, 1.0), (8, None, 0.0, 0.0)]
    places = spark.createDataFrame(rows, "neighborhood_id long, availability double, centroid_x double, centroid_y double")
    got = [(r["position"], r["nearby_id"], r["distance_m"]) for r in better_nearby_places(places).orderBy("neighborhood_id", "position").collect() if r["neighborhood_id"] == 1]
    assert got == [(1, 3, 100.0), (2, 4, 100.0), (3, 2, 3000.0)]


def test_outages_end_after_72_quiet_hours(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    hours = [0, 0, 2, 74, 147, 300]
    rows = [(1, start + dt.timedelta(hours=h)) for h in hours] + [(2, start), (None, start)]
    placed = spark.createDataFrame(rows, "neighborhood_id long, reported_at timestamp")
    got = sorted((r["neighborhood_id"], r["started_at"], r["last_reported_at"], r["reports"], r["report_days"]) for r in supply_outages(placed).collect())
    at = lambda h: start + dt.timedelta(hours=h)
    # 2 to 74 is exactly 72 hours, 74 to 147 one more
    assert got == [(1, at(0), at(74), 4, 3), (1, at(147), at(147), 1, 1), (1, at(300), at(300), 1, 1), (2, start, start, 1, 1)]


def test_shortages_count_quiet_months_too(spark):
    nb = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "neighborhood_id long, municipality_id long")
    jan, feb, mar = (2024 * 12 + m for m in range(3))
    levels = [(1, dt.date(2024, 1, 31), jan, 3), (1, dt.date(2024, 2, 29), feb, 3), (1, dt.date(2024, 3, 15), mar, 3), (1, dt.date(2024, 3, 31), mar, 1), (2, dt.date(2024, 1, 31), jan, None)]
    drought = spark.createDataFrame(levels, "municipality_id long, observed_on date, month_index int, level int")
    when = [(10, dt.datetime(2024, 1, 5)), (11, dt.datetime(2024, 1, 31, 23)), (20, dt.datetime(2024, 1, 5)), (10, dt.datetime(2024, 4, 1)), (None, dt.datetime(2024, 1, 5))]
    placed = spark.createDataFrame(when, "neighborhood_id long, reported_at timestamp")
    assert sorted(tuple(r) for r in shortages_by_drought_level(placed, nb, drought).collect()) == [(1, 1, 1, 0, 0.0), (1, 3, 2, 2, 1.0)]
