"""Short benchmark items are found where they stand unchanged."""

from __future__ import annotations

from cuenca.llm import benchmark_leaks


def test_short_items_are_found_at_word_boundaries(spark):
    # made-up questions
    benchmark = spark.createDataFrame([(1, "Who won it?"), (2, "7 x 8 = ?"), (3, "天気は?"), (4, "?!"), (5, None)], "item_id long, text string")
    docs = [(1, "They asked: “who won it” and left"), (2, "who won items"), (3, "17 x 8"), (4, "so 7 X 8"), (5, "今日の天気はどう"), (6, None), (7, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in benchmark_leaks.find_leaks(table, benchmark).collect()} == {(1, 1, 0), (4, 2, 0), (5, 3, 0)}
    assert {r["doc_id"] for r in benchmark_leaks.drop_leaks(table, benchmark).collect()} == {2, 3, 6, 7}
