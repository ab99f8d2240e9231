"""Searches, shortlists, rates and estimates on small tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cuenca.operators.profile import fill_from_neighbors, shortlist
from cuenca.operators.reports import report_rates, report_resolution_times
from cuenca.operators.search import find_neighborhood, match_colonia_text
from cuenca.operators.supply import housing_concentration
from cuenca.plans import ingest
from cuenca.sources.tables import SchemaMismatch, load_table

from .test_operators import SQUARE, polys

NAMES = [(1, "Lomas de Sol", 1), (2, "LOMAS  DÉ", 1), (3, "Las Lomas de Luz", 2), (4, "Lomaz de", 2), (5, "Centro", 2), (6, "Lomas de", 2)]


@pytest.fixture(scope="module")
def places(spark):
    nb = spark.createDataFrame(NAMES, "neighborhood_id long, name string, municipality_id long")
    return nb, spark.createDataFrame([(1, "Álamo"), (2, "Benito")], "municipality_id long, name string")


def test_find_neighborhood_by_tier_then_edits_then_id(places):
    found = find_neighborhood(*places, "  LOMAS de ").orderBy("position").collect()
    assert [(r["neighborhood_id"], r["tier"], r["edits"]) for r in found] == [(2, 1, 0), (6, 1, 0), (1, 2, 4), (3, 3, 8), (4, 4, 1)]
    assert found[0]["municipality_name"] == "Álamo"
    assert find_neighborhood(*places, "  ").count() == find_neighborhood(*places, None).count() == 0
    assert find_neighborhood(*places, "lomas de", k=2).count() == 2


def test_typed_names_resolve_only_when_unique(spark, places):
    rows = [(None, "COL. CENTRO", "benito"), (None, "COL.  CENTRO", "benito"), (99, "COL. CENTRO", "alamo"), (5, "COL. CENTRO", "benito"), (None, None, "benito")]
    readings = spark.createDataFrame(rows, "neighborhood_id long, colonia string, alcaldia string")
    got = {(r["colonia"], r["alcaldia"]): (r["candidates"], r["neighborhood_id"], r["readings"]) for r in match_colonia_text(readings, *places).collect()}
    assert got == {("COL. CENTRO", "benito"): (1, 5, 1), ("COL.  CENTRO", "benito"): (1, 5, 1), ("COL. CENTRO", "alamo"): (0, None, 1), (None, "benito"): (0, None, 1)}


def test_shortlist_scales_before_it_filters(spark):
    profile = spark.createDataFrame([(1, 0.0, 5.0, 4), (2, 0.5, 5.0, 1), (3, 1.0, 5.0, 2), (4, None, 5.0, 1), (5, 0.5, 5.0, 2)], "neighborhood_id long, a double, b double, feasibility int")
    got = [tuple(r) for r in shortlist(profile, {"a": 2.0, "b": -1.0}, profile["feasibility"].isin(1, 2), 3).orderBy("position").collect()]
    assert got == [(1, 3, 2.0), (2, 2, 1.0), (3, 5, 1.0)]


def test_fill_from_neighbors_weighs_by_squared_distance(spark):
    rows = [(1, None, 0.0, 0.0), (2, 0.8, 100.0, 0.0), (3, 0.3, 0.0, -200.0), (4, 0.1, 0.0, 2000.1), (5, None, 9000.0, 0.0)]
    layer = spark.createDataFrame(rows, "neighborhood_id long, availability double, centroid_x double, centroid_y double")
    got = {r["neighborhood_id"]: (r["availability"], r["estimated"]) for r in fill_from_neighbors(layer, "availability", 2000.0).collect()}
    assert got == {1: (pytest.approx(0.7), True), 2: (0.8, False), 3: (0.3, False), 4: (0.1, False), 5: (None, True)}


def test_report_rates_and_resolution_times(spark, places):
    at = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    rows = [(1, "leak", at(0), 1.0), (1, "leak", at(5), 2.0), (1, "no_supply", at(30), None), (None, "leak", at(0), 4.0), (2, "leak", at(0), 9.0)]
    placed = spark.createDataFrame(rows, "neighborhood_id long, category string, reported_at timestamp, hours_to_close double")
    dwellings = spark.createDataFrame([(1, 500), (3, 0)], "neighborhood_id long, dwellings long")
    got = {r["neighborhood_id"]: (r["reports"], r["leak"], r["report_days"], r["per_1000_dwellings"]) for r in report_rates(placed, places[0], dwellings).collect()}
    assert got[1] == (3, 2, 2, 6.0) and got[2] == (1, 1, 1, None) and got[3] == (0, 0, 0, None) and len(got) == len(NAMES)
    times = {tuple(r) for r in report_resolution_times(placed, places[0]).collect()}
    assert times == {(1, "leak", 3, 2.0, 9.0), (None, "leak", 1, 4.0, 4.0)}


def test_housing_is_dense_above_the_quantile(spark):
    nb = polys(spark, [(i, [[SQUARE]]) for i in range(1, 6)] + [(6, None)]).withColumnRenamed("id", "neighborhood_id")
    blocks = spark.createDataFrame([(i, i) for i in range(1, 7)], "neighborhood_id long, dwellings long")
    got = {r["neighborhood_id"]: (r["density"], r["high"]) for r in housing_concentration(blocks, nb).collect()}
    assert got == {**{i: (pytest.approx(i * 10000.0), i == 5) for i in range(1, 6)}, 6: (None, None)}


def test_a_load_refuses_a_drifted_table(spark, sf_small, tmp_path):
    housing = load_table(spark, sf_small, "housing")
    housing.withColumn("note", housing["block_id"]).write.parquet(f"{tmp_path}/housing.parquet")
    assert load_table(spark, str(tmp_path), "housing").columns == housing.columns
    with pytest.raises(SchemaMismatch, match="note extra"):
        ingest.ingest_housing(spark, str(tmp_path))
    housing.drop("dwellings").write.parquet(f"{tmp_path}/short/housing.parquet")
    with pytest.raises(SchemaMismatch, match="dwellings missing"):
        load_table(spark, f"{tmp_path}/short", "housing")
