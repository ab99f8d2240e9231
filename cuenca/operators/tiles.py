"""Cut polygons into the square tiles of a zoomable map."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cuenca.functions.rings import Edge, assemble, halves, outline, twice_area
from cuenca.schemas import GEOM


def strips(edges: list[Edge], axis: int, origin: float, side: float) -> Iterator[tuple[int, list[Edge]]]:
    """(number, part) of an outline for every strip of width ``side`` it reaches into, along one axis."""
    if not edges:
        return
    ends = [e[axis] for e in edges] + [e[axis + 2] for e in edges]
    last = floor((max(ends) - origin) / side)
    for number in range(floor((min(ends) - origin) / side), last):
        part, edges = halves(edges, axis, origin + (number + 1) * side)
        yield number, part
    yield last, edges


def squares(edges: list[Edge], origin: tuple[float, float], side: float) -> Iterator[tuple[int, int, list[Edge]]]:
    """(x, y, part) of an outline for every square it reaches into."""
    for x, column in strips(edges, 0, origin[0], side):
        for y, part in strips(column, 1, origin[1], side):
            yield x, y, part


def cut_tiles(polys: DataFrame, origin: tuple[float, float], side: float, zooms: int, digits: int = 3) -> DataFrame:
    """(zoom, tile_x, tile_y, id, area_m2, geom) for every tile that shares ground with a polygon (id, geom).

    At zoom 0 tiles are squares of ``side`` metres counted from ``origin``; each further zoom halves
    the side. Every part is cut from the tile above it, so the parts of a tile's quarters add up to the
    tile's own. Areas that round to 0 at ``digits`` decimals are left out, but still cut further.
    """
    rows = polys.select("id", "geom").filter("geom is not null")
    numbers = [StructField(c, IntegerType()) for c in ("zoom", "tile_x", "tile_y")]
    out = StructType([*numbers, rows.schema["id"], StructField("area_m2", DoubleType()), StructField("geom", GEOM)])
    target = to_arrow_schema(out)

    def tiles(edges: list[Edge]) -> Iterator[tuple]:
        above = [edges]
        for zoom in range(zooms):
            parts = [square for part in above for square in squares(part, origin, side / 2**zoom)]
            above = [part for *_, part in parts]
            for x, y, part in parts:
                geom = assemble(part)
                area = sum(twice_area(ring) for polygon in geom for ring in polygon) / 2
                if round(area, digits) > 0:
                    yield zoom, x, y, area, [[[{"x": vx, "y": vy} for vx, vy in ring] for ring in polygon] for polygon in geom]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edges = outline([[[(v["x"], v["y"]) for v in ring] for ring in polygon] for polygon in row["geom"]])
                found = [dict(zip(target.names, (z, x, y, row["id"], area, geom))) for z, x, y, area, geom in tiles(edges)]
                yield pa.RecordBatch.from_pylist(found, schema=target)

    return rows.mapInArrow(run, out)
