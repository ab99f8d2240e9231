"""Group spelling variants: words of a corpus that differ by one letter from a far more frequent word.

Words are compared through an index of grams of variable length. A gram that many
words share is extended by the next letter, until it is rare or a third of a word long; this
needs a dictionary of the frequent grams only, whose size is bounded. From each place in
a word one gram starts, and it is settled by its own letters, so only edits of these affect
it. Of three grams without common letters, a single edit affects one at most. The other two
stand unchanged, at known places, in every word that is one edit away, so words are indexed
by pairs of grams, which few words share. Of all such triples the one with the rarest
grams is looked up, and what is found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cuenca.llm.batches import schema_of, small
from cuenca.session import shared_dir

#: A run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LONGEST = 2, 8
#: Frequent grams of one length that the dictionary can hold at most.
FREQUENT = 50_000
#: A gram in so many places or fewer is rare in any case.
RARE = 20
#: Marks the end of a word; no word contains it.
STOP = "\x00"


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in a text, A to Z in lower case; a null text has none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(runs: DataFrame, letters: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for the words of ``letters`` letters or more that occur ``least`` times or more."""
    return runs.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def frequent_grams(words: DataFrame, most: int = FREQUENT) -> dict[str, int]:
    """Grams of ``SHORTEST`` to ``LONGEST`` letters that many words share, with the number of their places.

    "Many" is more than ``RARE`` and than the share of all places that ``most`` grams of one length could each have.
    """
    marked = F.concat("word", F.lit(STOP))
    grams = F.flatten(F.array(*(F.transform(F.sequence(F.lit(1), F.length("word") + 2 - k), lambda i, k=k: F.substring(marked, i, F.lit(k))) for k in range(SHORTEST, LONGEST + 1))))
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    often = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).filter(F.col("n") > max(places // most, RARE))
    return {r["gram"]: r["n"] for r in often.toLocalIterator()}


def grams_of(word: str, length: int, frequent: dict[str, int]) -> list[str]:
    """The gram that starts at each letter of ``word``, in the index of words of ``length`` letters."""
    marked, out = word + STOP, []
    longest = min((length + 1) // 3, LONGEST)
    for start in range(len(word)):
        end = start + SHORTEST
        while end - start < longest and end < len(marked) and marked[start:end] in frequent:
            end += 1
        out.append(marked[start:end])
    return out


def lookups(grams: list[str], frequent: dict[str, int]) -> tuple[int, int, int]:
    """Places of the three rarest grams without common letters."""
    cost = [frequent.get(g, 0) for g in grams]
    n = len(grams)
    ends = [i + len(g) for i, g in enumerate(grams)]
    return min((cost[a] + cost[b] + cost[c], a, b, c) for a in range(n) for b in range(ends[a], n) for c in range(ends[b], n))[1:]


def index_rows(word: str, frequent: dict[str, int]) -> list[tuple[str, str, bool]]:
    """(word, key, asks): the keys under which a word stands, and those under which it asks for words near it.

    It asks for words as long, which have two of three grams at the same places, and for words one letter
    longer, in which the grams behind the new letter stand one place further. Shorter ones ask for it.
    """
    n = len(word)
    own = grams_of(word, n, frequent)
    rows = [(word, f"{own[a]}{a}{own[b]}{b}/{n}", False) for a in range(n) for b in range(a + len(own[a]), n)]
    for length in (n, n + 1):
        grams, more = (own, 0) if length == n else (grams_of(word, length, frequent), 1)
        a, b, c = lookups(grams, frequent)
        # the edit lies behind the second gram, between the first and the third, or before the second
        pairs = ((a, a, b, b), (a, a, c, c + more), (b, b + more, c, c + more))
        rows += [(word, f"{grams[i]}{at}{grams[j]}{to}/{length}", True) for i, at, j, to in pairs]
    return rows


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of ``words`` that differ by one inserted, deleted or replaced letter, both ways round.

    Words are distinct and have five letters or more.
    """
    spark = words.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_grams(words))
    schema = schema_of("word string, key string, asks boolean")
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = [row for word in batch.column(0).to_pylist() for row in index_rows(word, frequent.value)]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    lists = words.select("word").mapInArrow(run, schema).checkpoint()
    asked, held = lists.filter("asks").select("word", "key"), lists.filter("not asks").select(F.col("word").alias("near"), "key")
    # words of one length ask for each other, so one way round is enough
    once = F.expr("length(near) > length(word) or word < near")
    found = asked.join(held, "key").filter(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return found.unionAll(found.select("near", "word"))


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), which are distinct.

    A word's form is the most frequent word near it, the first in code-point order among equals, if
    it is at least ``ratio`` times as frequent; otherwise null. Root is where following the
    forms ends, the word itself if it has none. n_near counts the words near it.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    rows = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    # every step multiplies the count, so chains are short; each round doubles the steps taken
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``spelling_forms`` of all words of six letters or more that occur five times or more in the texts."""
    return spelling_forms(count_words(word_runs(docs)))
