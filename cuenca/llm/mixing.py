"""Mix the sources of a corpus to target weights by balanced sampling.

A source's target is its share of all words by weight, but never more than a set
number of times its own size; what it can't take goes to the others. Every document
is then taken a whole number of times: the whole part of target / size for all of a
source's documents alike, and once more for a sample of them.

The sample comes from the cube method. Each document starts with the fractional part
as its chance. Three documents at a time, chances move along the line that changes
neither the expected words nor the expected number of documents, in a random
direction, until one of them reaches 0 or 1. Two open documents are left in the end.
Together with a few held back, they form the landing problem: the choice that comes
nearest to the expected words.

A large source is cut into blocks by hash; what each block leaves open is moved on in
further passes. So no task sees more than about ``BLOCK``
documents. Random directions follow from the documents themselves, so reruns agree.
"""

from __future__ import annotations

import random
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.llm.batches import WORD
from cuenca.session import shared_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How many times a document may be taken.
MOST_COPIES = 3
BLOCK = 50_000
#: Documents of a block held back for the landing, next to the two that stay open, and how many of
#: them are its largest: those would otherwise decide how near a small source can come.
HELD, LARGEST = 12, 4
#: A chance this near to 0 or 1 has got there.
TINY = 1e-9


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target``, in words, to one row per source (``source``, ``source_size``).

    Shares rise together, each at its weight, until they hold all words; a share stops
    at ``most`` times its source's size. A source without a name comes last.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)).checkpoint()
    limit, level, full = most * F.col("source_size"), 0.0, -1
    while True:
        stopped = limit <= F.lit(level) * F.col("weight")
        now = ranked.agg(
            F.count_if(stopped).alias("full"), F.sum("source_size").alias("total"),
            F.sum(F.when(stopped, limit)).alias("taken"), F.sum(F.when(~stopped, F.col("weight"))).alias("weight"),
        ).first()
        if now["full"] == full or not now["weight"]:
            return ranked.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight"))).drop("weight")
        full, level = now["full"], (now["total"] - (now["taken"] or 0)) / now["weight"]


def flight(sizes: list[int], chances: list[float], pick: random.Random) -> list[int]:
    """Moves ``chances`` in place until at most two are neither 0 nor 1, and returns the places of those.

    The sums of chances and of sizes times chances stay what they are.
    """
    still: list[int] = []
    for i in range(len(sizes)):
        if TINY < chances[i] < 1 - TINY:
            still.append(i)
        if len(still) < 3:
            continue
        a, b, c = (sizes[j] for j in still)
        move = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
        room = [((1 - chances[j]) / m, chances[j] / m) if m > 0 else (chances[j] / -m, (1 - chances[j]) / -m) for j, m in zip(still, move) if m]
        ahead, back = min(r[0] for r in room), min(r[1] for r in room)
        step = ahead if pick.random() * (ahead + back) < back else -back
        for j, m in zip(still, move):
            chances[j] += step * m
            if not TINY < chances[j] < 1 - TINY:
                chances[j] = float(round(chances[j]))
        still = [j for j in still if 0 < chances[j] < 1]
    return still


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """0 or 1 for each of a few documents: as near to the expected words as the expected number of documents allows."""
    chosen = np.arange(1 << len(sizes))[:, None] >> np.arange(len(sizes)) & 1
    words = np.abs(chosen @ sizes - sizes @ chances)
    return chosen[np.argmin(np.where(np.abs(chosen.sum(1) - chances.sum()) < 1, words, np.inf))]


def _settle(rows: pa.Table, last: bool) -> pa.Table:
    """One block's rows, all but ``HELD`` + 2 of them settled; with ``last`` these as well."""
    rows = rows.sort_by([("size", "descending"), ("mark", "ascending")])
    rows = pa.concat_tables([rows[:LARGEST], rows[LARGEST:].sort_by([("mark", "ascending"), ("size", "ascending")])])
    sizes, chances = rows["size"].to_pylist(), rows["chance"].to_pylist()
    pick = random.Random(rows["mark"][0].as_py())
    held = min(HELD, len(sizes))
    moved = chances[held:]
    still = [held + i for i in flight(sizes[held:], moved, pick)]
    chances[held:] = moved
    if last:
        final = [*range(held), *still]
        for i, taken in zip(final, land(np.array([sizes[i] for i in final], float), np.array([chances[i] for i in final]))):
            chances[i] = float(taken)
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, block: int = BLOCK) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    size counts the text's words (null: 0), target is what the document's source should
    give in words, copies how often the mix takes the document, taken the words this gives.
    A document without words is never part of the sample. Rows that repeat an
    id are separate documents. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("mark")
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources, weights, most)
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("copies", F.floor(times).cast("long")).withColumn("chance", F.when(F.col("size") > 0, times - F.floor(times)).otherwise(0.0))
    )
    settled, done = f"chance <= {TINY} or chance >= {1 - TINY}", []
    largest = targets.agg(F.max("n")).first()[0] or 0
    while largest > block:
        parts = F.ceil(F.col("n") / block)
        moved = (
            rows.groupBy("source", F.pmod("mark", parts).alias("part")).applyInArrow(lambda t: _settle(t, last=False), rows.schema)
            .withColumn("n", ((HELD + 2) * parts).cast("long")).checkpoint()
        )
        done.append(moved.filter(settled))
        rows, largest = moved.filter(f"not ({settled})"), (HELD + 2) * ceil(largest / block)
    done.append(rows.groupBy("source").applyInArrow(lambda t: _settle(t, last=True), rows.schema))
    every = done[0]
    for more in done[1:]:
        every = every.unionAll(more)
    copies = F.col("copies") + F.round("chance").cast("long")
    return every.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
