"""Deal documents into shards that are balanced in bytes, tokens and rows at once.

Equal texts form a group. Small groups are gathered by hash into a fixed number
of cells; a group heavier than a cell's fair share is numbered in several parts, so
that no task has to number it alone. Cells and parts are vectors of bytes, tokens
and rows. Groups of several parts are placed first, then the rest, from the heaviest
down, each on the shard whose residual capacity gives the highest dot product with
its vector. The parts of a group stay together unless no shard could take them all.

Only the units' sums reach the driver. Their number is bounded by the number of
cells, whatever the corpus holds: a heavy unit takes at least half a cell's share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuenca.llm.batches import WORD

CELLS = 4096
#: By how much of its fair share a shard may be overfilled to keep a group whole.
SLACK = 0.01


def pack(loads: np.ndarray, n_shards: int, groups: np.ndarray | None = None) -> np.ndarray:
    """A shard for each row of ``loads`` (units by dimensions), by the highest dot product with what is left.

    Units with the same number in ``groups`` share a shard, unless together they are too heavy for any.
    """
    share = loads / np.maximum(loads.sum(0), 1)
    left = np.full((n_shards, loads.shape[1]), 1 / n_shards)
    shards = np.zeros(len(loads), int)

    def place(units: np.ndarray, load: np.ndarray) -> None:
        # a shard that the load would overfill comes after all those where it fits
        fits = (left - load).min(1) >= 0
        shard = int(np.argmax(np.where(fits | ~fits.any(), left @ load, -np.inf)))
        shards[units] = shard
        left[shard] -= load

    _, group, size = np.unique(np.arange(len(loads)) if groups is None else groups, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(group, kind="stable"), np.cumsum(size)[:-1])
    whole = np.zeros((len(size), loads.shape[1]))
    np.add.at(whole, group, share)
    for g in np.lexsort((-whole.max(1), size == 1)):
        if size[g] > 1 and (left - whole[g]).min(1).max() < -SLACK / n_shards:
            for i in members[g]:
                place(i, share[i])
        else:
            place(members[g], whole[g])
    return shards


def pack_shards(docs: DataFrame, n_shards: int = 8, cells: int = CELLS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, n_tokens) for every document.

    size is the text's UTF-8 bytes plus 1 (null: 1), slot the document's place in
    its shard, gapless from 0. Copies of a text share a shard unless no shard can
    take them all; then they are spread by id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"),
        F.xxhash64(text).alias("group"),
    )
    sums = [F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")]
    groups = rows.groupBy("group").agg(*sums)
    total = rows.agg(*sums).first()
    # how many cells' fair shares a group weighs, in its largest dimension
    weight = F.greatest(*(F.col(c) * cells / max(total[c] or 1, 1) for c in ("size", "n_tokens", "n_rows")))
    heavy = groups.select("group", F.ceil(weight).alias("parts"), weight.alias("weight")).filter("weight > 0.5").drop("weight")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts")).otherwise(0)
    # units of heavy groups have the group's hash and part; others the cell's number and part -1
    placed = rows.join(heavy, "group", "left").select(
        "doc_id", "size", "text_crc32", "n_tokens",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(cells))).otherwise(F.col("group")).alias("unit"),
        F.when(F.col("parts").isNull(), -1).otherwise(part).alias("part"),
    )
    units = placed.groupBy("unit", "part").agg(*sums).orderBy("unit", "part").toPandas()
    group = units.groupby(["unit", units["part"] < 0]).ngroup().to_numpy()
    units["shard"] = pack(units[["size", "n_tokens", "n_rows"]].to_numpy(float), n_shards, group)
    units["start"] = units.groupby("shard")["n_rows"].cumsum() - units["n_rows"]
    plan = spark.createDataFrame(units[["unit", "part", "shard", "start"]], "unit long, part long, shard int, start long")
    place = Window.partitionBy("unit", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(place))
        .join(F.broadcast(plan), ["unit", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "n_tokens")
    )
