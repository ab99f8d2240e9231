"""Connected components of an edge list, by alternating star operations.

A large-star step links every vertex's greater neighbours to the least vertex in
its neighbourhood; a small-star step does the same for the lesser neighbours.
Alternating them turns every component into a star around its least vertex, in a
number of rounds that grows with the logarithm of the component's size, so there
is no limit on rounds. A vertex's neighbours are only ever reduced to a minimum
or joined row by row, never gathered. Each round ends in a reliable checkpoint,
so lineage stays one round long and a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.session import shared_dir

#: One more task shares a round for every so many edges, since a task writes files for each of its shuffles.
TASK_EDGES = 1 << 17


def _mirrored(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    both = _mirrored(edges).coalesce(tasks)
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).coalesce(tasks).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """``edges`` run from the greater to the lesser vertex."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").filter("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionAll(least.select("src", F.col("low").alias("dst"))).coalesce(tasks).distinct().coalesce(tasks)


def component_stars(edges: DataFrame) -> DataFrame:
    """(id, component) of every vertex that has an edge, save the least of each component.

    ``edges`` holds ``src`` and ``dst`` in either order; repeated edges, loops and nulls are harmless.
    """
    shared_dir(edges.sparkSession)
    stars = edges.filter("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == seen or not now[0]:
            return stars.select(F.col("src").alias("id"), F.col("dst").alias("component"))
        seen = now
        tasks = now[0] // TASK_EDGES + 1
        stars = _small_star(_large_star(stars, tasks), tasks).checkpoint()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest vertex id of each vertex's component.

    ``vertices`` holds ``id``; ``edges`` holds ``src`` and ``dst`` between listed
    vertices. Isolated vertices form their own component.
    """
    stars = component_stars(edges)
    return vertices.select("id").join(stars, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
