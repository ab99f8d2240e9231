"""Hand-built cases for the operators, including awkward rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from cuenca.functions.dates import add_bimester
from cuenca.functions.geometry import measures
from cuenca.functions.names import name_key, normalize_python
from cuenca.operators import cleaning
from cuenca.operators.consumption import avg_bimonthly_residential
from cuenca.operators.drought import drought_as_of, drought_spells
from cuenca.operators.feasibility import feasibility_by_neighborhood
from cuenca.operators.profile import correlate_metrics
from cuenca.operators.spatial import locate_points, overlay_areas, shared_borders
from cuenca.schemas import GEOM, RAW
from cuenca.sources.geojson import parse_features


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE = ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))
HOLE = ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))
L_SHAPE = ring((0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4), (0, 0))
GEOM_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("geom", GEOM)])


def polys(spark, rows):
    return spark.createDataFrame(rows, GEOM_SCHEMA)


def test_name_key_folds_accents_case_and_spacing(spark):
    composed = "  Peñón de los BAÑOS "
    decomposed = "  Peñón de los BAÑOS "
    df = spark.createDataFrame([(composed,), (decomposed,), ("Sta. María",), (" - ",), (None,)], "name string")
    got = [r[0] for r in df.select(name_key("name")).collect()]
    assert got == ["penon de los banos", "penon de los banos", "sta maria", None, None]
    assert normalize_python(composed) == "penon de los banos"


def test_name_key_is_idempotent(spark):
    df = spark.createDataFrame([("Álamos  Ñ-1",), ("São Paulo",)], "name string")
    once = df.select(name_key("name").alias("k"))
    twice = once.select(name_key("k").alias("k2"), "k")
    assert all(r["k"] == r["k2"] for r in twice.collect())


def test_bimesters(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),), (dt.date(2024, 12, 31),), (dt.date(2025, 1, 1),)], "reading_date date")
    rows = add_bimester(df, "reading_date").orderBy("reading_date").collect()
    assert [r["bimester"] for r in rows] == [1, 2, 6, 1]
    assert rows[3]["period"] - rows[2]["period"] == 1
    assert rows[1]["bimester_start"] == dt.date(2024, 3, 1)


@pytest.mark.parametrize("reverse", [False, True])
def test_measure_holed_square_either_winding(spark, reverse):
    shell, hole = (SQUARE[::-1], HOLE) if reverse else (SQUARE, HOLE[::-1])
    df = polys(spark, [(1, [[shell, hole]]), (2, [[L_SHAPE]]), (3, None), (4, [])])
    rows = {r["id"]: r for r in df.select("id", *[c.alias(n) for n, c in measures("geom").items()]).collect()}
    assert rows[1]["area_m2"] == pytest.approx(96) and rows[1]["centroid_x"] == pytest.approx(5) and rows[1]["centroid_y"] == pytest.approx(5)
    assert rows[2]["area_m2"] == pytest.approx(12) and rows[2]["centroid_x"] == pytest.approx(5 / 3)
    assert rows[3]["area_m2"] is None and rows[4]["area_m2"] is None and rows[4]["xmin"] is None


def test_locate_points_even_odd_and_borders(spark):
    polygons = polys(spark, [(7, [[SQUARE, HOLE]])]).withColumnRenamed("id", "pid")
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 0.0, 5.0), (4, 10.0, 5.0), (5, 5.0, 0.0), (6, 5.0, 10.0), (7, None, None)],
        "pt long, x double, y double",
    )
    for cell in (1.0, 3.0, 100.0):
        got = {r["pt"]: r["pid"] for r in locate_points(pts, polygons, "pid", cell=cell).collect()}
        assert got == {1: 7, 2: None, 3: 7, 4: None, 5: 7, 6: None, 7: None}


def test_locate_points_lowest_id_on_overlap(spark):
    polygons = polys(spark, [(9, [[SQUARE]]), (3, [[SQUARE]])]).withColumnRenamed("id", "pid")
    pts = spark.createDataFrame([(1, 2.0, 2.0)], "pt long, x double, y double")
    assert locate_points(pts, polygons, "pid").first()["pid"] == 3


def test_overlay_concave_and_touching(spark):
    left = polys(spark, [(1, [[L_SHAPE]]), (2, [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]])])
    right = polys(spark, [(10, [[ring((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))]]), (11, [[ring((1, 0), (2, 0), (2, 1), (1, 1), (1, 0))[::-1]]])])
    for cell in (0.5, 2.0, 50.0):
        got = {(r["l_id"], r["r_id"]): r["area_m2"] for r in overlay_areas(left, right, cell).collect()}
        # the L and the 2x2 square share 3 m2; the unit squares only touch along an edge
        assert got == {(1, 10): pytest.approx(3.0), (1, 11): pytest.approx(1.0)}
    swapped = {(r["r_id"], r["l_id"]): r["area_m2"] for r in overlay_areas(right, left, 1.0).collect()}
    assert swapped == {(1, 10): pytest.approx(3.0), (1, 11): pytest.approx(1.0)}


def test_overlay_subtracts_holes(spark):
    left = polys(spark, [(1, [[SQUARE, HOLE]])])
    right = polys(spark, [(2, [[ring((3, 3), (7, 3), (7, 7), (3, 7), (3, 3))]])])
    assert overlay_areas(left, right).first()["area_m2"] == pytest.approx(12.0)


def test_feasibility_tie_goes_to_worse_class(spark):
    nb = polys(spark, [(1, [[SQUARE]])]).withColumnRenamed("id", "neighborhood_id")
    zones = spark.createDataFrame(
        [
            (10, 1, [[ring((0, 0), (5, 0), (5, 10), (0, 10), (0, 0))]], None),
            (11, 3, [[ring((5, 0), (10, 0), (10, 10), (5, 10), (5, 0))]], None),
            (12, None, [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))]], None),
        ],
        T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("feasibility", T.IntegerType()), T.StructField("geom", GEOM), T.StructField("reason", T.StringType())]),
    )
    row = feasibility_by_neighborhood(nb, zones, cell=4.0).first()
    assert row["feasibility"] == 3 and row["covered_share"] == pytest.approx(1.0)


def test_shared_borders_island_fills_hole(spark):
    outer = [[SQUARE, HOLE]]
    island = [[HOLE[::-1]]]
    right_of = [[ring((10, 0), (20, 0), (20, 10), (10, 10), (10, 5), (10, 0))]]
    corner = [[ring((10, 10), (20, 10), (20, 20), (10, 20), (10, 10))]]
    got = {(r["a_id"], r["b_id"]): r["shared_m"] for r in shared_borders(polys(spark, [(1, outer), (2, island), (3, right_of), (4, corner)]), cell=3.0).collect()}
    # the island borders its hole all round; the corner square meets the outer one at a point only
    assert got == {(1, 2): pytest.approx(8.0), (1, 3): pytest.approx(10.0), (3, 4): pytest.approx(10.0)}


def test_avg_bimonthly_example(spark):
    rows = [
        (1, 1, 5, dt.date(2023, 1, 10), "residential", 10000, dt.datetime(2023, 2, 1)),
        (2, 1, 5, dt.date(2023, 2, 10), "residential", 20000, dt.datetime(2023, 3, 1)),
        (3, 1, 5, dt.date(2023, 5, 10), "residential", 60000, dt.datetime(2023, 6, 1)),
        (4, 1, 5, dt.date(2023, 7, 10), "residential", None, dt.datetime(2023, 8, 1)),
    ]
    clean = spark.createDataFrame(rows, "reading_id long, account_id long, neighborhood_id long, reading_date date, use_type string, volume_l long, loaded_at timestamp")
    clean = add_bimester(clean, "reading_date")
    r = avg_bimonthly_residential(clean).first()
    assert (r["avg_m3"], r["bimesters"]) == (45.0, 2)


def test_clean_readings_keeps_newest_and_rejects(spark):
    # made-up raw rows: two versions of one reading, a repeat, a negative and an unknown use type
    rows = [
        (1, 9, 5, "COL. X", "Y", dt.date(2023, 1, 1), " Residential ", 100, dt.datetime(2023, 1, 2)),
        (1, 9, 5, "COL. X", "Y", dt.date(2023, 1, 1), "residential", 150, dt.datetime(2023, 3, 2)),
        (1, 9, 5, "COL. X", "Y", dt.date(2023, 1, 1), "residential", 150, dt.datetime(2023, 3, 2)),
        (2, 9, 5, None, None, dt.date(2023, 1, 1), "mixed", -5, dt.datetime(2023, 1, 2)),
        (3, 9, None, None, None, dt.date(2023, 1, 1), "unknown", 5, dt.datetime(2023, 1, 2)),
    ]
    raw = spark.createDataFrame(rows, RAW["readings"])
    clean = cleaning.clean_readings(raw).collect()
    assert [(r["reading_id"], r["volume_l"], r["use_type"]) for r in clean] == [(1, 150, "residential")]
    q = {(r["reading_id"], r["reason"]) for r in cleaning.readings_quarantine(raw).collect()}
    assert q == {(1, "superseded"), (2, "negative_volume"), (3, "unknown_use_type")}


def test_drought_spells_and_as_of(spark):
    rows = [(1, dt.date(2024, 1, 31), 3, dt.datetime(2024, 2, 1)), (1, dt.date(2024, 2, 29), 4, dt.datetime(2024, 3, 1)), (1, dt.date(2024, 4, 30), 3, dt.datetime(2024, 5, 1))]
    clean = cleaning.clean_drought(spark.createDataFrame(rows, RAW["drought"]))
    spells = sorted((r["start_on"], r["months"], r["peak"]) for r in drought_spells(clean, 3).collect())
    assert spells == [(dt.date(2024, 1, 31), 2, 4), (dt.date(2024, 4, 30), 1, 3)]
    facts = spark.createDataFrame([(1, dt.date(2023, 12, 1)), (1, dt.date(2024, 3, 10)), (1, dt.date(2024, 6, 30))], "municipality_id long, d date")
    got = {r["d"]: r["drought_level"] for r in drought_as_of(facts, clean, "d", 45).collect()}
    assert got == {dt.date(2023, 12, 1): None, dt.date(2024, 3, 10): 4, dt.date(2024, 6, 30): None}


def test_correlation_masks_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (90.0, None), (5.0, 5.0)][:4], "a double, b double")
    r = correlate_metrics(df, [("a", "b")]).first()
    assert r["n"] == 3 and r["r"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "a double, b double")
    assert correlate_metrics(const, [("a", "b")]).first()["r"] is None


def test_parse_features(spark):
    # made-up features: a polygon, a multipolygon, a null geometry, a point and truncated text
    texts = [
        (1, '{"type":"Feature","properties":{},"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}'),
        (2, '{"type":"Feature","properties":{},"geometry":{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}}'),
        (3, '{"type":"Feature","properties":{},"geometry":null}'),
        (4, '{"type":"Feature","properties":{},"geometry":{"type":"Point","coordinates":[1,2]}}'),
        (5, '{"type":"Feature","properties":{},"geometry":{"type":"Poly'),
    ]
    got = {r["id"]: (r["reason"], r["polygon_count"]) for r in parse_features(spark.createDataFrame(texts, "id long, feature string")).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: ("no_geometry", None), 4: ("unsupported_type", None), 5: ("unparseable", None)}


def test_csv_reader_latin1_and_rejects(spark, tmp_path):
    from cuenca.sources.csv import ingest_csv

    path = tmp_path / "readings.csv"
    # made-up export: accents in Latin-1, a quoted comma, a non-numeric volume, an empty string and a NULL
    lines = [
        "reading_id,account_id,neighborhood_id,colonia,alcaldia,reading_date,use_type,volume_l,loaded_at",
        '1,2,3,"Peñón, Norte","Álvaro",2023-01-05,residential,100,2023-01-06T00:00:00.123456Z',
        '2,2,3,"X","",2023-01-05,residential,abc,2023-01-06T00:00:00.000000Z',
        "3,2,,,,2023-01-05,mixed,,2023-01-06T00:00:00.000001Z",
    ]
    path.write_bytes(("\n".join(lines) + "\n").encode("iso-8859-1"))
    good, bad = ingest_csv(spark, str(path), RAW["readings"])
    rows = {r["reading_id"]: r for r in good.collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["colonia"] == "Peñón, Norte" and rows[1]["alcaldia"] == "Álvaro"
    assert rows[1]["loaded_at"] == dt.datetime(2023, 1, 6, 0, 0, 0, 123456)
    assert rows[3]["colonia"] is None and rows[3]["volume_l"] is None
    assert bad.count() == 1


def test_schema_check_reports_problems(spark, tmp_path):
    from cuenca.sources.tables import schema_problems

    declared = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    found = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("c", T.StringType())])
    got = sorted(schema_problems("t", found, declared))
    assert got == [("t", "a", "mistyped", "bigint", "int"), ("t", "b", "missing", "string", None), ("t", "c", "extra", None, "string")]




def test_incidents_match_brute_force(spark):
    import random

    from cuenca.operators.incidents import incidents

    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    # made-up reports: a hot spot at one address, a loose cluster and scattered ones
    rows = []
    for i in range(60):
        rows.append((i, "leak", 1000.0 + rnd.uniform(0, 3), 2000.0 + rnd.uniform(0, 3), base + dt.timedelta(hours=rnd.uniform(0, 30))))
    for i in range(60, 120):
        rows.append((i, rnd.choice(["leak", "quality"]), 1000.0 + rnd.uniform(-120, 120), 2000.0 + rnd.uniform(-120, 120), base + dt.timedelta(hours=rnd.uniform(0, 48))))
    df = spark.createDataFrame(rows, "report_id long, category string, x double, y double, reported_at timestamp")
    got = {r["report_id"]: (r["incident_id"], r["incident_size"]) for r in incidents(df).collect()}
    parent = list(range(len(rows)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 2500 and abs((a[4] - b[4]).total_seconds()) <= 6 * 3600:
                parent[find(a[0])] = find(b[0])
    groups: dict[int, list[int]] = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    want = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    assert got == want


def test_search_for_incidents_sends_no_repeated_reports_to_every_task(spark):
    from cuenca.operators.incidents import incidents

    # made-up reports: one every 100 m, all filed at once, and a second one at every hundredth place
    places = spark.range(20_200).selectExpr("id as report_id", "'leak' as category", "if(id < 20000, id, (id - 20000) * 100) as place")
    reports = places.selectExpr("report_id", "category", "100.0D * (place % 150) as x", "100.0D * (place div 150) as y", "timestamp'2024-03-01' as reported_at")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "32m")
    try:
        found = incidents(reports).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert len(found) == 400 and {r["incident_size"] for r in found} == {2}


def test_readings_are_judged_in_one_shuffle(spark):
    day, loads = dt.date(2020, 3, 1), [dt.datetime(2020, m, 1) for m in (4, 5, 6)]
    # made-up versions of two readings: one replaced, one repeated, one with a negative volume and one without texts
    rows = [
        (1, 1, 7, "Roma", "Centro", day, "mixed", 5, loads[0]), (1, 1, 7, "Roma", "Centro", day, "mixed", 6, loads[1]),
        (1, 1, 7, "Roma", "Centro", day, "mixed", 6, loads[1]), (1, 1, 7, "Roma", "Centro", day, "mixed", -6, loads[2]),
        (2, 1, None, None, None, day, None, None, loads[0]),
    ]
    judged = cleaning.readings_with_reason(spark.createDataFrame(rows, RAW["readings"]))
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = sorted((r["reading_id"], r["loaded_at"].month, r["reason"]) for r in judged.collect())
    assert found == [(1, 4, "superseded"), (1, 5, None), (1, 6, "negative_volume"), (2, 4, "unknown_use_type")]
