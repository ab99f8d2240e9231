"""Spatial joins on a uniform grid: point location, polygon overlay, shared borders.

Spark has no spatial index, and a bare spatial condition would plan as a nested
loop. Every join here is an equi-join on a grid cell key instead, with the exact
geometric test applied to the few candidates of each cell. A candidate pair that
meets in several cells is kept only in the cell holding the lower-left corner of
its bounding boxes' intersection, so no distinct over geometry is ever needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.functions.geometry import bounding_box, contains_point_sql, oriented_rings_sql


def cell_of(v: F.Column, cell: float) -> F.Column:
    return F.floor(v / F.lit(cell)).cast("long")


def with_bbox(polys: DataFrame, geom: str = "geom") -> DataFrame:
    return polys.withColumns(bounding_box(geom))


def explode_cells(boxed: DataFrame, cell: float) -> DataFrame:
    """One row per (polygon, grid cell its bounding box touches)."""
    return boxed.withColumn("cx", F.explode(F.sequence(cell_of(F.col("xmin"), cell), cell_of(F.col("xmax"), cell)))).withColumn(
        "cy", F.explode(F.sequence(cell_of(F.col("ymin"), cell), cell_of(F.col("ymax"), cell)))
    )


def locate_points(points: DataFrame, polygons: DataFrame, id_col: str, x: str = "x", y: str = "y", cell: float = 1000.0, out: str | None = None) -> DataFrame:
    """Adds the id of the polygon containing each point (even-odd rule), or NULL.

    Polygons are grouped per grid cell into one sorted candidate array; each point
    meets only its own cell's row, so the point side keeps exactly its rows and is
    never duplicated or regrouped. When several polygons contain a point the lowest
    id wins. Whether the candidate table is broadcast is left to Spark, which knows
    its size when the query runs and splits a cell that holds a hot spot of points.
    """
    out = out or id_col
    polys = with_bbox(polygons.select(F.col(id_col).alias("_pid"), "geom").filter(F.col("geom").isNotNull()))
    cells = (
        explode_cells(polys, cell)
        .groupBy(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"))
        .agg(F.array_sort(F.collect_list(F.struct("_pid", "xmin", "ymin", "xmax", "ymax", "geom"))).alias("_cands"))
    )
    keyed = points.withColumns({"_cx": cell_of(F.col(x), cell), "_cy": cell_of(F.col(y), cell)})
    joined = keyed.join(cells, ["_cx", "_cy"], "left")
    inside = contains_point_sql("_k.geom", x, y)
    hit = F.filter(
        "_cands",
        lambda k: (k["xmin"] <= F.col(x)) & (F.col(x) <= k["xmax"]) & (k["ymin"] <= F.col(y)) & (F.col(y) <= k["ymax"]),
    )
    # the exact ray test runs only on the bounding-box survivors
    located = joined.withColumn("_hit", hit).withColumn(
        out, F.expr(f"array_min(transform(filter(_hit, _k -> {inside}), _k -> _k._pid))")
    )
    return located.drop("_cx", "_cy", "_cands", "_hit")


def candidate_pairs(left: DataFrame, right: DataFrame, cell: float, strict: bool = True) -> DataFrame:
    """Pairs (l_id, r_id) of polygons whose bounding boxes overlap (with positive area when ``strict``).

    Inputs hold ``id``, ``geom`` and whatever else the pair should carry. Each pair is
    emitted once, in the cell holding the lower-left corner of the boxes' intersection.
    """
    def side(df: DataFrame, p: str) -> DataFrame:
        boxed = with_bbox(df.filter(F.col("geom").isNotNull()))
        return explode_cells(boxed, cell).select(*[F.col(c).alias(f"{p}_{c}") for c in boxed.columns], "cx", "cy")

    a, b = side(left, "l"), side(right, "r")
    lt = (lambda u, v: u < v) if strict else (lambda u, v: u <= v)
    overlap = (
        lt(F.col("l_xmin"), F.col("r_xmax")) & lt(F.col("r_xmin"), F.col("l_xmax"))
        & lt(F.col("l_ymin"), F.col("r_ymax")) & lt(F.col("r_ymin"), F.col("l_ymax"))
    )
    corner = (cell_of(F.greatest("l_xmin", "r_xmin"), cell) == F.col("cx")) & (
        cell_of(F.greatest("l_ymin", "r_ymin"), cell) == F.col("cy")
    )
    return a.join(b, ["cx", "cy"]).filter(overlap & corner).drop("cx", "cy")


def _slanted_edges(geom: str) -> F.Column:
    """Every edge of a region that isn't vertical: its x range, the height at x0, the slope, and 1 if the region lies below it, else -1."""
    a, b = "_r[_i]", "_r[(_i + 1) % size(_r)]"
    edge = f"""CASE WHEN {a}.x > {b}.x
        THEN named_struct('x0', {b}.x, 'x1', {a}.x, 'y0', {b}.y, 'slope', ({a}.y - {b}.y) / ({a}.x - {b}.x), 'side', 1)
        WHEN {a}.x < {b}.x
        THEN named_struct('x0', {a}.x, 'x1', {b}.x, 'y0', {a}.y, 'slope', ({b}.y - {a}.y) / ({b}.x - {a}.x), 'side', -1) END"""
    rings = oriented_rings_sql(geom)
    return F.expr(f"array_compact(flatten(transform(filter({rings}, _r -> size(_r) >= 3), _r -> transform(sequence(0, size(_r) - 1), _i -> {edge}))))")


def overlay_areas(left: DataFrame, right: DataFrame, cell: float = 1000.0, digits: int = 3) -> DataFrame:
    """(l_id, r_id, area_m2): intersection area of every pair of regions overlapping with positive area.

    Pairs come from the grid join. A region is the sum of the strips below its upper
    edges less those below its lower ones, down to a common base line. So the area two
    regions share is a sum over pairs of edges, one of each: the area below both of them
    over the x range they have in common, with the product of their signs. Areas are
    rounded to ``digits`` decimals before zero-area pairs (shared edges, touching
    corners) are dropped.
    """
    with_edges = lambda polys: polys.select("id", "geom", _slanted_edges("geom").alias("edges"))
    pairs = candidate_pairs(with_edges(left), with_edges(right), cell).select(
        "l_id", "r_id", "l_edges", "r_edges", F.least("l_ymin", "r_ymin").alias("base")
    )
    # a small boundary table arrives as one partition; dealt by pair, the sums need no further shuffle
    spread = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism, "l_id", "r_id")
    both = (
        spread.select("l_id", "r_id", "base", "r_edges", F.explode("l_edges").alias("e"))
        .select("l_id", "r_id", "base", "e", F.explode("r_edges").alias("f"))
        .withColumns({"x0": F.greatest("e.x0", "f.x0"), "x1": F.least("e.x1", "f.x1")})
        .filter("x0 < x1")
    )
    height = lambda edge, x: F.expr(f"{edge}.y0 - base + {edge}.slope * ({x} - {edge}.x0)")
    both = both.withColumns({"e0": height("e", "x0"), "e1": height("e", "x1"), "f0": height("f", "x0"), "f1": height("f", "x1")})
    # the lower of two lines is half their sum less half their distance, which may pass through zero
    apart = """CASE WHEN (e0 - f0) * (e1 - f1) >= 0 THEN abs(e0 - f0 + e1 - f1)
        ELSE ((e0 - f0) * (e0 - f0) + (e1 - f1) * (e1 - f1)) / (abs(e0 - f0) + abs(e1 - f1)) END"""
    shared = F.expr(f"e.side * f.side * (x1 - x0) * (e0 + e1 + f0 + f1 - {apart}) / 4")
    areas = both.groupBy("l_id", "r_id").agg(F.round(F.sum(shared), digits).alias("area_m2"))
    return areas.filter(F.col("area_m2") > 0)


def edges(polys: DataFrame) -> DataFrame:
    """One row per non-degenerate edge of every ring: id, ring, (ax, ay) -> (bx, by), wrap-around included."""
    rings = polys.filter(F.col("geom").isNotNull()).select("id", F.posexplode(F.flatten("geom")).alias("ring", "r"))
    seg = rings.filter(F.size("r") >= 2).select(
        "id", "ring", F.explode(F.expr("transform(sequence(0, size(r) - 1), _i -> struct(r[_i] AS a, r[(_i + 1) % size(r)] AS b))")).alias("e")
    )
    return seg.select("id", "ring", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"), F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by")).filter(
        (F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by"))
    )


def shared_borders(polys: DataFrame, cell: float = 1000.0, digits: int = 3) -> DataFrame:
    """(a, b, shared_m) for pairs a < b whose boundaries overlap along a positive length.

    Edges are put in a canonical direction and keyed by their supporting line (angle
    and offset, rounded); collinear edges of two polygons meet in an equi-join on
    (line, cell) and their overlap is an interval intersection along the line. Each
    overlapping pair of edges is counted in the cell holding the lower-left corner of
    the overlap, so long straight borders do not pair every edge with every other.
    """
    e = edges(polys)
    swap = (F.col("ax") > F.col("bx")) | ((F.col("ax") == F.col("bx")) & (F.col("ay") > F.col("by")))
    canon = e.select(
        "id",
        F.when(swap, F.col("bx")).otherwise(F.col("ax")).alias("x0"),
        F.when(swap, F.col("by")).otherwise(F.col("ay")).alias("y0"),
        F.when(swap, F.col("ax")).otherwise(F.col("bx")).alias("x1"),
        F.when(swap, F.col("ay")).otherwise(F.col("by")).alias("y1"),
    )
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    length = F.sqrt(dx * dx + dy * dy)
    keyed = canon.withColumns({"ux": dx / length, "uy": dy / length}).withColumns(
        {
            "ang": F.round(F.atan2(F.col("uy"), F.col("ux")), 9),
            "off": F.round(F.col("ux") * F.col("y0") - F.col("uy") * F.col("x0"), 3),
            "t0": F.col("ux") * F.col("x0") + F.col("uy") * F.col("y0"),
            "t1": F.col("ux") * F.col("x1") + F.col("uy") * F.col("y1"),
            "xmin": F.least("x0", "x1"), "xmax": F.greatest("x0", "x1"),
            "ymin": F.least("y0", "y1"), "ymax": F.greatest("y0", "y1"),
        }
    )
    cells = explode_cells(keyed, cell).select("id", "ang", "off", "t0", "t1", "xmin", "ymin", "cx", "cy")
    a = cells.select(*[F.col(c).alias(f"a_{c}") if c not in ("ang", "off", "cx", "cy") else F.col(c) for c in cells.columns])
    b = cells.select(*[F.col(c).alias(f"b_{c}") if c not in ("ang", "off", "cx", "cy") else F.col(c) for c in cells.columns])
    corner = (cell_of(F.greatest("a_xmin", "b_xmin"), cell) == F.col("cx")) & (cell_of(F.greatest("a_ymin", "b_ymin"), cell) == F.col("cy"))
    overlap = F.least("a_t1", "b_t1") - F.greatest("a_t0", "b_t0")
    pairs = a.join(b, ["ang", "off", "cx", "cy"]).filter((F.col("a_id") < F.col("b_id")) & corner).select(
        "a_id", "b_id", overlap.alias("len")
    ).filter(F.col("len") > 0)
    return (
        pairs.groupBy("a_id", "b_id")
        .agg(F.round(F.sum("len"), digits).alias("shared_m"))
        .filter(F.col("shared_m") > 0)
    )


def in_viewport(layer: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Features whose bounding box overlaps the view with positive area; touching the edge is out."""
    return layer.filter(
        (F.col("xmin") < xmax) & (F.col("xmax") > xmin) & (F.col("ymin") < ymax) & (F.col("ymax") > ymin)
    )
