"""Merged outlines, map tiles and boundary files, on hand-built polygons and against brute force."""

from __future__ import annotations

import json
import math
import random

import pytest

from cuenca.functions import rings
from cuenca.functions.geometry import measures, project_geom, project_to_lonlat
from cuenca.operators.outlines import merge_polygons
from cuenca.operators.tiles import cut_tiles
from cuenca.plans import geometry
from cuenca.plans.inputs import CITY_ORIGIN_LONLAT, CITY_ORIGIN_XY
from cuenca.session import work_dir
from cuenca.sources.geojson import read_boundaries

POLYS = "region string, geom array<array<array<struct<x:double,y:double>>>>"


def box(x0, y0, x1, y1, turned=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if turned else ring


def merged(spark, rows):
    table = spark.createDataFrame([(r, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in p] for p in g] if g else None) for r, g in rows], POLYS)
    out = merge_polygons(table, cell=7.0).withColumn("area", measures("geom")["area_m2"]).collect()
    return {r["region"]: (round(r["area"], 6), round(r["boundary_m"], 6), sorted(len(p) for p in r["geom"])) for r in out}


def test_merged_outlines_of_hand_built_regions(spark):
    found = merged(spark, [
        ("side by side", [[box(0, 0, 10, 10)]]), ("side by side", [[box(10, 0, 20, 10, True)]]),
        # the long side of one meets two short sides of others
        ("corner on a side", [[box(0, 0, 10, 20)]]), ("corner on a side", [[box(10, 0, 20, 8)]]), ("corner on a side", [[box(10, 8, 20, 20)]]),
        ("overlap", [[box(0, 0, 10, 10)]]), ("overlap", [[box(5, 5, 15, 15)]]),
        ("one inside the other", [[box(0, 0, 10, 10)]]), ("one inside the other", [[box(2, 2, 4, 4)]]),
        ("same twice", [[box(0, 0, 10, 10)]]), ("same twice", [[box(0, 0, 10, 10, True)]]),
        ("hole filled", [[box(0, 0, 10, 10), box(2, 2, 4, 4)]]), ("hole filled", [[box(2, 2, 4, 4)]]),
        ("hole stays", [[box(0, 0, 10, 10), box(2, 2, 4, 4), box(6, 6, 8, 8)]]), ("hole stays", [[box(6, 6, 8, 8)]]),
        ("hole half filled", [[box(0, 0, 10, 10), box(2, 2, 6, 6)]]), ("hole half filled", [[box(2, 2, 4, 6)]]),
        ("corners touch", [[box(0, 0, 10, 10)]]), ("corners touch", [[box(10, 10, 20, 20)]]),
        ("ring of four", [[box(0, 0, 30, 10)]]), ("ring of four", [[box(0, 20, 30, 30)]]), ("ring of four", [[box(0, 10, 10, 20)]]), ("ring of four", [[box(20, 10, 30, 20)]]),
        ("apart", [[box(0, 0, 10, 10)], [box(40, 0, 50, 10)]]), ("nothing", None),
    ])
    assert found == {
        "side by side": (200, 60, [1]), "corner on a side": (400, 80, [1]), "overlap": (175, 60, [1]), "one inside the other": (100, 40, [1]),
        "same twice": (100, 40, [1]), "hole filled": (100, 40, [1]), "hole stays": (96, 48, [2]), "hole half filled": (92, 52, [2]),
        "corners touch": (200, 80, [1, 1]), "ring of four": (800, 160, [2]), "apart": (200, 80, [1, 1]),
    }


def test_merged_triangles_cover_what_any_of_them_covers(spark):
    pick = random.Random(9)
    triangles = []
    for _ in range(12):
        x, y = pick.uniform(0, 20), pick.uniform(0, 20)
        points = [(x + pick.uniform(-9, 9), y + pick.uniform(-9, 9)) for _ in range(3)]
        triangles.append([*points, points[0]])
    table = spark.createDataFrame([("r", [[[{"x": x, "y": y} for x, y in t]]]) for t in triangles], POLYS)
    geom = merge_polygons(table, cell=5.0).first()["geom"]
    whole = [[(v["x"], v["y"]) for v in ring] for polygon in geom for ring in polygon]
    for _ in range(4000):
        x, y = pick.uniform(-10, 30), pick.uniform(-10, 30)
        assert any(rings.contains(t, x, y) for t in triangles) == (sum(rings.contains(r, x, y) for r in whole) % 2 == 1)


def test_tiles_hold_exactly_their_part(spark):
    pick = random.Random(10)
    star = [((5 + 4 * (i % 2)) * math.cos(i * math.pi / 9), (5 + 4 * (i % 2)) * math.sin(i * math.pi / 9)) for i in range(18)]
    polygon = [[*star, star[0]], box(-2, -2, 2, 2)]  # the hole's sides lie on tile borders
    table = spark.createDataFrame([(1, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in polygon]]), (2, None)], POLYS.replace("region string", "id long"))
    tiles = cut_tiles(table, (-10.0, -10.0), 8.0, 4).withColumn("again", measures("geom")["area_m2"]).collect()
    area = (sum(rings.twice_area(r) for r in polygon[:1]) - 32) / 2
    for zoom in range(4):
        part, side = [t for t in tiles if t["zoom"] == zoom], 8 / 2**zoom
        assert sum(t["area_m2"] for t in part) == pytest.approx(area, abs=1e-9)
        at = {(t["tile_x"], t["tile_y"]): [[(v["x"], v["y"]) for v in r] for p in t["geom"] for r in p] for t in part}
        for _ in range(2000):
            x, y = pick.uniform(-10, 10), pick.uniform(-10, 10)
            here = at.get((math.floor((x + 10) / side), math.floor((y + 10) / side)), [])
            assert sum(rings.contains(r, x, y) for r in here) % 2 == sum(rings.contains(r, x, y) for r in polygon) % 2
    assert all(t["again"] == pytest.approx(t["area_m2"], abs=1e-9) for t in tiles)


def test_one_tile_is_read_alone(spark, sf_small):
    tiles = geometry.map_tiles(spark, sf_small)
    one = tiles.filter("zoom = 3").orderBy("tile_x", "tile_y").first()
    path = tiles.inputFiles()[0].split("/zoom=")[0]
    alone = geometry.read_tile(spark, path, 3, one["tile_x"], one["tile_y"])
    assert all(f"zoom=3/tile_x={one['tile_x']}/tile_y={one['tile_y']}/" in f for f in alone.inputFiles())
    assert alone.count() == tiles.filter(f"zoom = 3 and tile_x = {one['tile_x']} and tile_y = {one['tile_y']}").count()


def test_municipalities_add_up_to_their_neighborhoods(spark, sf_small):
    areas = geometry.measure_polygons(spark, sf_small).join(geometry.I.neighborhoods(spark, sf_small), "neighborhood_id")
    want = {r[0]: r[1] for r in areas.groupBy("municipality_id").sum("area_m2").collect()}
    found = geometry.municipality_boundaries(spark, sf_small).collect()
    assert len(found) == 16 and all(r["area_m2"] == pytest.approx(want[r["municipality_id"]], rel=1e-12) for r in found)


@pytest.mark.parametrize("form", ["lines", "collection", "indented collection"])
def test_boundary_files_of_every_form_give_the_same_rows(spark, form):
    square = [[[0, 0], [1, 0], [1, 1], [0, 0]]]
    made = [(1, "Á \"b\"", "Polygon", square), (2, None, "MultiPolygon", [square, square]), (3, "c", "Point", [0, 0]), (4, "d", None, None)]
    features = [{"type": "Feature", "properties": {"id": i, "name": n}, "geometry": t and {"type": t, "coordinates": c}} for i, n, t, c in made]
    collection = {"type": "FeatureCollection", "features": features}
    text = "\n".join(map(json.dumps, features)) if form == "lines" else json.dumps(collection, indent=1 if "indented" in form else None)
    path = work_dir(spark, "boundary_file")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    found = read_boundaries(spark, path, "id long, name string").orderBy("id").collect()
    assert [(r["id"], r["name"], r["polygon_count"], r["reason"]) for r in found] == [(1, "Á \"b\"", 1, None), (2, None, 2, None), (3, "c", None, "unsupported_type"), (4, "d", None, "no_geometry")]


def test_boundaries_in_degrees_come_back_in_metres(spark, sf_small):
    table = geometry.I.neighborhoods(spark, sf_small).filter("geom is not null")
    degrees = table.withColumn("geom", project_geom("geom", project_to_lonlat, *CITY_ORIGIN_XY, *CITY_ORIGIN_LONLAT))
    path = work_dir(spark, "boundary_file")
    geometry.write_map(degrees, path)
    found = {r["neighborhood_id"]: r for r in geometry.import_boundaries(spark, f"{path}/layer.geojsonl").collect()}
    assert len(found) == table.count()
    for r in table.collect():
        back = found[r["neighborhood_id"]]
        assert back["name"] == r["name"]
        for a, b in zip(r["geom"], back["geom"], strict=True):
            for ring, same in zip(a, b, strict=True):
                assert all(abs(v["x"] - w["x"]) < 1e-6 and abs(v["y"] - w["y"]) < 1e-6 for v, w in zip(ring, same, strict=True))
