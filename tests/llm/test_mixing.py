"""The mix against targets worked out one by one, and the laws of balanced sampling."""

from __future__ import annotations

import random

import pytest

from cuenca.llm import mixing


def test_flight_keeps_words_and_documents():
    pick = random.Random(7)
    sizes, chances = [pick.choice([3, 3, 50, 2000, pick.randrange(1, 900)]) for _ in range(500)], [pick.random() for _ in range(500)]
    words, documents = sum(s * c for s, c in zip(sizes, chances)), sum(chances)
    still = mixing.flight(sizes, chances, pick)
    assert len(still) <= 2 and all(c in (0, 1) for i, c in enumerate(chances) if i not in still)
    assert sum(s * c for s, c in zip(sizes, chances)) == pytest.approx(words) and sum(chances) == pytest.approx(documents)


def test_flight_keeps_every_chance_on_average():
    taken, runs = [0.0] * 12, 4000
    for seed in range(runs):
        chances = [0.3] * 12
        mixing.flight([5, 9, 2, 7, 7, 1, 30, 4, 4, 4, 12, 6], chances, random.Random(seed))
        taken = [t + c for t, c in zip(taken, chances)]
    assert all(t / runs == pytest.approx(0.3, abs=0.04) for t in taken)


def docs_of(spark):
    pick = random.Random(8)
    rows = [(i, "word " * pick.randrange(1, 400), source, "x") for i, source in enumerate(["a"] * 900 + ["b"] * 60 + ["c"] * 500 + [None] * 40)]
    rows += [(None, None, "a", "x"), (5, "", "c", "x"), (None, "twice over", "b", "x"), (None, "twice over", "b", "x"), (7, None, "empty source", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_meets_its_targets_whatever_the_blocks(spark):
    docs = docs_of(spark)
    whole = mixing.mix_sources(docs).toPandas()
    assert len(whole) == docs.count() and (whole["taken"] <= 3 * whole["size"]).all()
    sizes = whole.groupby("source", dropna=False)["size"].sum()
    total, weight = sizes.sum(), {"a": 5, "b": 2, "c": 1, "empty source": 5}
    targets, free = {}, list(sizes.index)
    while free:  # the excess of full sources goes to the others
        left = total - sum(targets.values())
        share = {s: left * weight.get(s, 2) / sum(weight.get(f, 2) for f in free) for s in free}
        full = [s for s in free if share[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in full} if full else share
        free = [s for s in free if full and s not in full]
    for blocks in (whole, mixing.mix_sources(docs, block=100).toPandas()):
        for source, rows in blocks.groupby("source", dropna=False):
            want = next(t for s, t in targets.items() if s == source or (s != s and source != source))
            assert rows["target"].iloc[0] == pytest.approx(want) and rows["taken"].sum() == pytest.approx(want, rel=0.005, abs=1)


def test_mix_agrees_between_runs_and_partitions(spark):
    docs = docs_of(spark)
    first, second = (sorted(map(str, mixing.mix_sources(d, block=200).collect())) for d in (docs, docs.repartition(13)))
    assert first == second
    assert mixing.mix_sources(docs.filter("doc_id < 0")).count() == 0
