"""Copies of a text stay in one shard as long as one can take them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from cuenca.llm import shards


def test_copies_share_a_shard(spark):
    rows = [(i, f"text number {i // 2 if i < 200 else i}") for i in range(600)] + [(1000 + i, "a large group") for i in range(50)]
    found, sizes = defaultdict(set), defaultdict(int)
    for r in shards.pack_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect():
        found[r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += 1
    assert all(len(s) == 1 for s in found.values())
    assert max(sizes.values()) <= 1.05 * min(sizes.values())


def test_a_group_too_heavy_for_a_shard_is_spread():
    placed = shards.pack(np.ones((100, 3)), 4, np.maximum(np.arange(100), 60))
    assert np.bincount(placed).tolist() == [25] * 4
