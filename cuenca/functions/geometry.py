"""Planar polygon geometry as Spark higher-order functions.

A ``geom`` is ``array<array<array<struct<x, y>>>>``: polygons, each a list of
rings (the first the shell, later ones holes), each ring a list of vertices.
Winding may be either way per ring. Everything here stays inside the JVM as
``transform`` / ``aggregate`` / ``filter`` over the arrays, with no Python worker.
Spark interprets these functions rather than generating code for them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def _ring_moments_inline(ring: str) -> str:
    """struct(c, sx, sy, ox, oy) of one ring: twice its signed area and its first-moment sums.

    Vertices are shifted to the ring's first vertex (ox, oy) before the shoelace sums,
    so city-grid coordinates (millions of metres) do not cancel away the precision.
    Edges wrap around, so an unclosed ring is measured as if closed.
    """
    n = f"size({ring})"
    ox, oy = f"{ring}[0].x", f"{ring}[0].y"
    edges = (
        f"transform(sequence(0, {n} - 1), _i -> named_struct("
        f"'x0', {ring}[_i].x - {ox}, 'y0', {ring}[_i].y - {oy}, "
        f"'x1', {ring}[(_i + 1) % {n}].x - {ox}, 'y1', {ring}[(_i + 1) % {n}].y - {oy}))"
    )
    cross = "(_e.x0 * _e.y1 - _e.x1 * _e.y0)"
    return (
        f"CASE WHEN {ring} IS NULL OR {n} < 3 THEN named_struct('c', 0D, 'sx', 0D, 'sy', 0D, 'ox', 0D, 'oy', 0D) ELSE "
        f"aggregate({edges}, named_struct('c', 0D, 'sx', 0D, 'sy', 0D, 'ox', {ox}, 'oy', {oy}), (_s, _e) -> named_struct("
        f"'c', _s.c + {cross}, 'sx', _s.sx + (_e.x0 + _e.x1) * {cross}, 'sy', _s.sy + (_e.y0 + _e.y1) * {cross}, "
        f"'ox', _s.ox, 'oy', _s.oy)) END"
    )


def region_moments(geom: str = "geom") -> Column:
    """struct(area, mx, my) of the region: shells add, holes subtract, either winding.

    Each ring's |area| is taken; its moments get the sign of its own orientation so
    that a clockwise shell and a counter-clockwise one give the same numbers.
    """
    ring = _ring_moments_inline("_r")
    per_ring = (
        f"transform({geom}, _p -> transform(_p, (_r, _j) -> named_struct("
        f"'w', CASE WHEN _j = 0 THEN 1D ELSE -1D END, 'm', {ring})))"
    )
    total = (
        f"aggregate(flatten({per_ring}), named_struct('area', 0D, 'mx', 0D, 'my', 0D), (_t, _q) -> named_struct("
        f"'area', _t.area + _q.w * abs(_q.m.c) / 2, "
        f"'mx', _t.mx + _q.w * signum(_q.m.c) * (_q.m.sx / 6 + _q.m.ox * _q.m.c / 2), "
        f"'my', _t.my + _q.w * signum(_q.m.c) * (_q.m.sy / 6 + _q.m.oy * _q.m.c / 2)))"
    )
    return F.expr(f"CASE WHEN {geom} IS NULL OR size({geom}) = 0 THEN NULL ELSE {total} END")


def vertices(geom: str = "geom") -> Column:
    """All vertices of all rings of all polygons, flattened."""
    return F.flatten(F.flatten(F.col(geom)))


def bounding_box(geom: str = "geom") -> dict[str, Column]:
    """xmin, ymin, xmax, ymax over every vertex; NULL for a NULL or empty geom."""
    v = vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys), "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def measures(geom: str = "geom") -> dict[str, Column]:
    """area_m2, centroid_x, centroid_y and the bounding box of a geom column."""
    m = region_moments(geom)
    out = {
        "area_m2": m["area"],
        "centroid_x": F.try_divide(m["mx"], m["area"]),
        "centroid_y": F.try_divide(m["my"], m["area"]),
    }
    out.update(bounding_box(geom))
    return out


def contains_point_sql(geom: str, px: str, py: str) -> str:
    """Even-odd containment of (px, py) in geom.

    A ray toward increasing x is cast; edge (a, b) of any ring of any polygon counts
    when exactly one of a.y, b.y exceeds py and the crossing lies right of px. Each
    edge is first put in a canonical order (lower end first), so two polygons that
    share an edge decide a point on it identically, and the test uses the sign of
    a cross product rather than a division. Left and bottom borders are inside.
    """
    n = "size(_r)"
    lo = f"CASE WHEN _r[_i].y < _r[(_i + 1) % {n}].y THEN _r[_i] ELSE _r[(_i + 1) % {n}] END"
    hi = f"CASE WHEN _r[_i].y < _r[(_i + 1) % {n}].y THEN _r[(_i + 1) % {n}] ELSE _r[_i] END"
    edge = f"named_struct('lo', {lo}, 'hi', {hi})"
    crosses = (
        f"_g.lo.y <= {py} AND {py} < _g.hi.y AND "
        f"(_g.hi.x - _g.lo.x) * ({py} - _g.lo.y) - ({px} - _g.lo.x) * (_g.hi.y - _g.lo.y) > 0"
    )
    count = (
        f"aggregate(flatten({geom}), 0, (_c, _r) -> _c + CASE WHEN _r IS NULL OR {n} < 2 THEN 0 ELSE "
        f"size(filter(transform(sequence(0, {n} - 1), _i -> {edge}), _g -> {crosses})) END)"
    )
    return f"CASE WHEN {geom} IS NULL OR {px} IS NULL OR {py} IS NULL THEN false ELSE {count} % 2 = 1 END"


def oriented_rings_sql(geom: str) -> str:
    """SQL for the rings of all polygons, flattened, with shells counter-clockwise and holes clockwise.

    With that orientation the signed areas of the rings add up to the region's area,
    which is what an overlay needs.
    """
    ring = _ring_moments_inline("_r")
    return (
        f"flatten(transform({geom}, _p -> transform(_p, (_r, _j) -> "
        f"CASE WHEN ({ring}).c * CASE WHEN _j = 0 THEN 1 ELSE -1 END < 0 THEN reverse(_r) ELSE _r END)))"
    )


def project_to_lonlat(x: Column, y: Column, x0: float, y0: float, lon0: float, lat0: float) -> tuple[Column, Column]:
    """Local equirectangular projection: city metres to degrees around (x0, y0) -> (lon0, lat0)."""
    k = EARTH_RADIUS_M * math.cos(math.radians(lat0))
    lon = F.lit(lon0) + F.degrees((x - F.lit(x0)) / F.lit(k))
    lat = F.lit(lat0) + F.degrees((y - F.lit(y0)) / F.lit(EARTH_RADIUS_M))
    return lon, lat


def project_to_metres(lon: Column, lat: Column, x0: float, y0: float, lon0: float, lat0: float) -> tuple[Column, Column]:
    """Inverse of ``project_to_lonlat``."""
    k = EARTH_RADIUS_M * math.cos(math.radians(lat0))
    x = F.lit(x0) + F.lit(k) * F.radians(lon - F.lit(lon0))
    y = F.lit(y0) + F.lit(EARTH_RADIUS_M) * F.radians(lat - F.lit(lat0))
    return x, y


def project_geom(geom: str, project: Callable[..., tuple[Column, Column]], x0: float, y0: float, lon0: float, lat0: float) -> Column:
    """Every vertex of a geom moved by ``project_to_lonlat`` or ``project_to_metres``; x is the longitude, y the latitude."""

    def moved(vertex: Column) -> Column:
        x, y = project(vertex["x"], vertex["y"], x0, y0, lon0, lat0)
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(geom, lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, moved)))
