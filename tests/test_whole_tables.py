"""Whole-table checks: brute-force point location, one row per key, and laws between jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuenca.operators.spatial import locate_points
from cuenca.plans import consumption, geometry, profile, reports
from cuenca.plans import inputs as I

from .conftest import data_dir

SCALES = ["sf0.01", "odd"]


def brute_force_locate(points: np.ndarray, polygons: list[tuple[int, list]]) -> list:
    """Even-odd test of every point against every polygon, with numpy, lowest id winning."""
    found = [None] * len(points)
    px, py = points[:, 0], points[:, 1]
    for pid, geom in sorted(polygons, key=lambda p: p[0]):
        inside = np.zeros(len(points), dtype=bool)
        for poly in geom:
            for ring in poly:
                xs = np.array([v["x"] for v in ring])
                ys = np.array([v["y"] for v in ring])
                n = len(xs)
                for i in range(n):
                    ax, ay, bx, by = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
                    if ay > by:
                        ax, ay, bx, by = bx, by, ax, ay
                    cond = (ay <= py) & (py < by)
                    cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay) > 0
                    inside ^= cond & cross
        for k in np.nonzero(inside)[0]:
            if found[k] is None:
                found[k] = pid
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_locate_reports_matches_brute_force(spark, scale):
    root = os.path.join(data_dir(), scale)
    got = {r["report_id"]: r["neighborhood_id"] for r in reports.locate_reports(spark, root).collect()}
    pts = spark.read.parquet(f"{root}/reports.parquet").dropDuplicates(["report_id"]).select("report_id", "x", "y").collect()
    polys = [(r["neighborhood_id"], r["geom"]) for r in spark.read.parquet(f"{root}/neighborhoods.parquet").filter("geom IS NOT NULL").collect()]
    located = [p for p in pts if p["x"] is not None and p["y"] is not None]
    arr = np.array([(p["x"], p["y"]) for p in located])
    want = dict(zip([p["report_id"] for p in located], brute_force_locate(arr, polys)))
    want.update({p["report_id"]: None for p in pts if p["x"] is None or p["y"] is None})
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_locate_does_not_depend_on_cell(spark, scale):
    root = os.path.join(data_dir(), scale)
    reps = spark.read.parquet(f"{root}/reports.parquet").dropDuplicates(["report_id"]).select("report_id", "x", "y")
    nb = I.neighborhoods(spark, root)
    a = {r[0]: r[1] for r in locate_points(reps, nb, "neighborhood_id", cell=250.0).select("report_id", "neighborhood_id").collect()}
    b = {r[0]: r[1] for r in locate_points(reps, nb, "neighborhood_id", cell=5000.0).select("report_id", "neighborhood_id").collect()}
    assert a == b


@pytest.mark.parametrize("scale", SCALES)
def test_profile_has_one_row_per_neighborhood(spark, scale):
    root = os.path.join(data_dir(), scale)
    prof = profile.profile(spark, root)
    n = spark.read.parquet(f"{root}/neighborhoods.parquet").count()
    assert prof.count() == n == prof.select("neighborhood_id").distinct().count()
    assert prof.filter(F.col("reports").isNull()).count() == 0


def test_overlay_areas_bounded_by_neighborhood_area(spark):
    root = os.path.join(data_dir(), "sf0.01")
    areas = geometry.measure_polygons(spark, root).select("neighborhood_id", "area_m2")
    overlay = geometry.overlay_neighborhood_zones(spark, root).groupBy("neighborhood_id").agg(F.sum("area_m2").alias("covered"))
    bad = overlay.join(areas, "neighborhood_id").filter(F.col("covered") > F.col("area_m2") + 0.01)
    assert bad.count() == 0
    shares = geometry.feasibility_by_neighborhood(spark, root).filter((F.col("covered_share") < 0) | (F.col("covered_share") > 1))
    assert shares.count() == 0


def test_zones_form_a_partition(spark):
    root = os.path.join(data_dir(), "sf0.01")
    assert geometry.zone_overlap_check(spark, root).count() == 0


def test_adjacency_is_symmetric_in_input_order(spark):
    root = os.path.join(data_dir(), "sf0.01")
    adj = geometry.neighborhood_adjacency(spark, root)
    assert adj.filter(F.col("neighborhood_a") >= F.col("neighborhood_b")).count() == 0
    assert adj.count() == adj.select("neighborhood_a", "neighborhood_b").distinct().count()


def test_rollup_levels_add_up(spark):
    root = os.path.join(data_dir(), "sf0.01")
    r = consumption.consumption_rollup(spark, root)
    nb = r.filter("level = 'neighborhood'").groupBy("year", "municipality_id").agg(F.sum("total_m3").alias("s"))
    mun = r.filter("level = 'municipality'").select("year", "municipality_id", "total_m3")
    assert nb.join(mun, ["year", "municipality_id"]).filter(F.abs(F.col("s") - F.col("total_m3")) > 1e-6).count() == 0


def test_quarantine_and_clean_cover_every_raw_row(spark):
    root = os.path.join(data_dir(), "odd")
    raw = spark.read.parquet(f"{root}/readings.parquet").select("reading_id", "loaded_at").distinct()
    clean = I.clean_readings(spark, root).select("reading_id", "loaded_at")
    quarantine = consumption.readings_quarantine(spark, root).select("reading_id", "loaded_at")
    both = clean.unionByName(quarantine)
    assert both.count() == raw.count() == both.distinct().count()
    assert raw.join(both, ["reading_id", "loaded_at"], "left_anti").count() == 0
