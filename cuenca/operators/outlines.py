"""Merge the polygons of a region into one outline.

Polygons are taken as directed edges with the polygon on their left. An edge that
another polygon of the region has the other way round lies inside the region and goes.
The rest is cut wherever edges meet, so that each piece is on the outline as a whole or
not at all: a piece stays if no polygon of the region covers the ground to its right. Pairs of edges
and pairs of piece and polygon meet through an equi-join on grid cells. Only what
stays, the region's own outline, comes together to be chained into rings.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from cuenca.functions.geometry import bounding_box, contains_point_sql, oriented_rings_sql
from cuenca.functions.rings import assemble
from cuenca.operators.spatial import cell_of, explode_cells
from cuenca.schemas import GEOM

ENDS = ["ax", "ay", "bx", "by"]
#: A vertex this near to an edge, in metres, lies on it.
TOUCH = 1e-6


def directed_edges(polys: DataFrame) -> DataFrame:
    """(region, ax, ay, bx, by) for every distinct edge of the polygons (region, geom), with the polygon on its left."""
    rings = polys.filter("geom is not null").select("region", F.explode(F.expr(oriented_rings_sql("geom"))).alias("r")).filter("size(r) >= 3")
    pairs = F.expr("transform(sequence(0, size(r) - 1), i -> struct(r[i] as a, r[(i + 1) % size(r)] as b))")
    edges = rings.select("region", F.explode(pairs).alias("e")).select(
        "region", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by")
    )
    return edges.filter("ax <> bx or ay <> by").distinct()


def without_inner(edges: DataFrame) -> DataFrame:
    """The edges that don't occur the other way round as well."""
    turned = edges.select("region", F.col("bx").alias("ax"), F.col("by").alias("ay"), F.col("ax").alias("bx"), F.col("ay").alias("by"))
    return edges.join(turned, ["region", *ENDS], "left_anti")


def cut_where_they_meet(edges: DataFrame, cell: float) -> DataFrame:
    """The edges in pieces, between all points where they cross or touch another edge of the region."""
    boxed = edges.withColumns({"xmin": F.least("ax", "bx"), "xmax": F.greatest("ax", "bx"), "ymin": F.least("ay", "by"), "ymax": F.greatest("ay", "by")})
    cells = explode_cells(boxed, cell)
    side = lambda p: cells.select("region", "cx", "cy", *(F.col(c).alias(f"{p}{c}") for c in boxed.columns if c != "region"))
    # each pair once, in the cell with the lower left corner of what their boxes share
    pairs = side("p").join(side("q"), ["region", "cx", "cy"]).filter(
        (F.struct(*(f"p{c}" for c in ENDS)) < F.struct(*(f"q{c}" for c in ENDS)))
        & F.expr("pxmin <= qxmax and qxmin <= pxmax and pymin <= qymax and qymin <= pymax")
        & (cell_of(F.greatest("pxmin", "qxmin"), cell) == F.col("cx")) & (cell_of(F.greatest("pymin", "qymin"), cell) == F.col("cy"))
    )

    def off(line: str, x: str, y: str) -> str:
        """Distance of (x, y) from the line through an edge, positive on its left."""
        dx, dy = f"({line}bx - {line}ax)", f"({line}by - {line}ay)"
        return f"({dx} * ({y} - {line}ay) - {dy} * ({x} - {line}ax)) / sqrt({dx} * {dx} + {dy} * {dy})"

    offs = {f"{o}{end}": F.expr(off(line, f"{o}{end}x", f"{o}{end}y")) for line, o in (("p", "q"), ("q", "p")) for end in "ab"}
    pairs = pairs.withColumns(offs)
    crossing = f"abs(pa) > {TOUCH} and abs(pb) > {TOUCH} and abs(qa) > {TOUCH} and abs(qb) > {TOUCH} and pa * pb < 0 and qa * qb < 0"
    meets = [f"case when {crossing} then named_struct('on', '{on}', 'x', pax + (pbx - pax) * (pa / (pa - pb)), 'y', pay + (pby - pay) * (pa / (pa - pb))) end" for on in "pq"]
    meets += [f"case when abs({o}{end}) <= {TOUCH} then named_struct('on', '{on}', 'x', {o}{end}x, 'y', {o}{end}y) end" for on, o in (("p", "q"), ("q", "p")) for end in "ab"]
    points = pairs.select("*", F.explode(F.expr(f"array_compact(array({', '.join(meets)}))")).alias("m")).select(
        "region", *(F.when(F.col("m.on") == "p", F.col(f"p{c}")).otherwise(F.col(f"q{c}")).alias(c) for c in ENDS), "m.x", "m.y"
    )
    # how far along the edge a point lies, from 0 to 1
    along = F.expr("((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / ((bx - ax) * (bx - ax) + (by - ay) * (by - ay))")
    inner = points.withColumn("t", along).filter("t > 0 and t < 1 and (x <> ax or y <> ay) and (x <> bx or y <> by)")
    cuts = inner.groupBy("region", *ENDS).agg(F.sort_array(F.collect_set(F.struct("t", "x", "y"))).alias("cuts"))
    stops = F.expr("concat(array(struct(ax as x, ay as y)), coalesce(transform(cuts, c -> struct(c.x as x, c.y as y)), array()), array(struct(bx as x, by as y)))")
    pieces = edges.join(cuts, ["region", *ENDS], "left").select("region", stops.alias("s"))
    pieces = pieces.select("region", F.explode(F.expr("transform(sequence(0, size(s) - 2), i -> struct(s[i] as a, s[i + 1] as b))")).alias("e"))
    return pieces.select("region", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by")).filter("ax <> bx or ay <> by").distinct()


def uncovered(pieces: DataFrame, polys: DataFrame, cell: float) -> DataFrame:
    """The pieces with no polygon of their region right beside them on the right."""
    step = "(least(1e-3D, length / 1e3) / length)"
    points = pieces.withColumn("length", F.expr("sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))")).withColumns(
        {"px": F.expr(f"(ax + bx) / 2 + (by - ay) * {step}"), "py": F.expr(f"(ay + by) / 2 - (bx - ax) * {step}")}
    ).withColumns({"cx": cell_of(F.col("px"), cell), "cy": cell_of(F.col("py"), cell)})
    cover = explode_cells(polys.filter("geom is not null").select(F.col("region").alias("of"), "geom").withColumns(bounding_box("geom")), cell)
    cover = cover.withColumnsRenamed({"cx": "gx", "cy": "gy"})
    near = F.expr("region = of and cx = gx and cy = gy and px between xmin and xmax and py between ymin and ymax")
    return points.join(cover, near & F.expr(contains_point_sql("geom", "px", "py")), "left_anti").select("region", *ENDS, "length")


def merge_polygons(polys: DataFrame, cell: float = 1000.0) -> DataFrame:
    """(region, geom, boundary_m): the ground that the polygons (region, geom) of each region cover together.

    Borders between polygons vanish, and so do holes that other polygons fill; polygons may
    overlap. ``boundary_m`` is the length of the whole outline, holes included. A region
    without any geometry has no row.
    """
    edges = without_inner(directed_edges(polys))
    pieces = uncovered(without_inner(cut_where_they_meet(edges, cell)), polys, cell)
    out = StructType([pieces.schema["region"], StructField("geom", GEOM), StructField("boundary_m", DoubleType())])
    target = to_arrow_schema(out)

    def chain(rows: pa.Table) -> pa.Table:
        edges = sorted(zip(*(rows[c].to_pylist() for c in ENDS), strict=True))
        geom = [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in assemble(edges)]
        row = {"region": rows["region"][0].as_py(), "geom": geom, "boundary_m": sum(sorted(rows["length"].to_pylist()))}
        return pa.Table.from_pylist([row], schema=target)

    return pieces.groupBy("region").applyInArrow(chain, out)
