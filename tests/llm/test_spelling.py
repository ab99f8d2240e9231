"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from cuenca.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def test_forms_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "RARE", 3)
    pick = random.Random(6)
    stems = ["".join(pick.choice("abé") for _ in range(pick.randint(5, 13))) for _ in range(150)]
    words = set(stems)
    for w in stems:  # letters inserted, deleted and replaced, twice over so that chains arise
        for _ in range(4):
            i = pick.randrange(len(w))
            w = pick.choice([w[:i] + w[i + 1 :], w[:i] + pick.choice("abé") + w[i:], w[:i] + pick.choice("abé") + w[i + 1 :]])
            words |= {w} if len(w) >= 5 else set()
    counts = {w: pick.choice([5, 6, 30, 150, 151, 900]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    grams = spelling.frequent_grams(table)
    assert {len(g) for w in words for g in spelling.grams_of(w, len(w), grams)} >= {2, 3, 4}
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(table).collect()}
    assert found == expected(counts)
    assert any(root != form for form, root, *_ in found.values() if form)


def test_words_of_texts(spark):
    text = "Straßen-Straßen ÉTUDIER étudier X " + "étudier " * 5 + "Etudier\n" * 30
    rows = [(1, text, "a"), (1, text, "a"), (2, None, "b"), (None, "", None), (3, "short words only", "c"), (4, "longest" * 30_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    # É keeps its case, since only A to Z are lowered
    assert found == {"étudier": ("etudier", "etudier", 12, 1, 60), "etudier": (None, "etudier", 60, 1, None)}
    assert spelling.spelling_variants(docs.filter("doc_id > 9")).count() == 0
