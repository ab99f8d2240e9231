"""Similarity groups at other limits than the default, and rows without ids of their own."""

from __future__ import annotations

import random

import numpy as np

from cuenca.llm import similarity


def test_groups_of_longer_shingles_equal_brute_force(spark):
    pick = random.Random(5)
    base, rows = [f"w{pick.randrange(900)}" for _ in range(100)], []
    for i in range(40):
        text = list(base)
        for _ in range(pick.randint(0, 6)):
            text[pick.randrange(100)] = f"new{pick.randrange(4)}"
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(96)} for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    assert any(not similarity._similar(rows[a][1], rows[b][1], 3, 90) for a, b in linked)
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    kept = similarity.drop_similar(spark.createDataFrame(rows, "doc_id long, text string"), size=5, percent=80)
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_missing_and_repeated_ids_lose_no_text(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (3, text("c") + " more"), (7, text("d")), (None, text("d"))]
    kept = similarity.drop_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(None, text("a")), (None, text("b")), (3, text("c") + " more"), (7, text("d"))]


def test_sketches_of_long_texts_keep_similar_pairs_and_drop_others(spark):
    pick = random.Random(13)
    rows = []
    for n in (900, 1024, 1025, 1200, 2047, 2100, 9000):
        members = np.array([pick.getrandbits(64) for _ in range(n)], np.uint64)
        fresh = np.array([pick.getrandbits(64) for _ in range(n)], np.uint64)
        # a tenth replaced by as many others, an eighth more members, and a set without any in common
        for other, similar in ((np.concatenate([members[n // 10 :], fresh[: n // 10]]), True), (np.concatenate([members, fresh[: n // 8]]), True), (fresh, False)):
            rows.append((n, len(other), similarity.parity_sketch(members).tolist(), similarity.parity_sketch(other).tolist(), similar))
    table = spark.createDataFrame(rows, "n_src long, n_dst long, sketch_src array<long>, sketch_dst array<long>, similar boolean")
    assert all(r[0] == r[1] for r in table.selectExpr(similarity._near(80), "similar").collect())


def test_texts_without_ids_or_with_shared_ones_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    text = lambda *changed: " ".join(f"new{i}" if i in changed else w for i, w in enumerate(words))
    # 98 shingles: one changed word is similar to none changed, two are not
    rows = [(4, text(10)), (None, text()), (9, text(50)), (1, "another text of few words"), (1, text(90))]
    found = similarity.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 1), (1, 1), (1, 1), (4, 1), (9, 1)]


def test_unrelated_sets_share_no_keys_and_similar_ones_always_do():
    pick = np.random.default_rng(17)
    fresh = lambda n: pick.integers(0, 1 << 63, n, np.uint64) << np.uint64(1)
    for percent in (80, 90):
        for n in (5, 9, 10, 11, 19, 20, 40, 250, 1000):
            for _ in range(30):
                members = np.unique(fresh(n))
                # as many differences as similar sets may have, by replaced and by added members
                swapped = similarity.most_different(2 * n, percent) // 2
                added = 100 * n // percent - n
                for other in (np.concatenate([members[swapped:], fresh(swapped)]), np.concatenate([members, fresh(added)])):
                    keys = [similarity.keys_of(np.sort(s), percent) for s in (members, other)]
                    assert len(np.intersect1d(*keys)) or np.array_equal(members, np.sort(other))
        found = np.concatenate([similarity.keys_of(np.unique(fresh(250)), percent) for _ in range(200)])
        assert len(np.unique(found)) == len(found)


def test_pairs_are_written_once_however_many_keys_they_share(spark):
    # sets 1 and 2 share forty keys, 3 shares only its greatest key with them
    keys = {1: range(40), 2: range(40), 3: [*range(-40, 0), 39]}
    sketch = [0] * (similarity.SKETCH_BITS // 64)
    rows = [(k, sorted(of)[: similarity.LEAST_KEYS], node, node, 100, sketch) for node, of in keys.items() for k in of]
    rest = spark.createDataFrame(rows, "key long, least array<long>, node long, component long, n long, sketch array<long>")
    assert sorted(map(tuple, similarity._unlinked(rest, 90).collect())) == [(1, 2), (1, 3), (2, 3)]
