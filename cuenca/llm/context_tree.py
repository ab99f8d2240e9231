"""Score texts by context-tree weighting over their bytes.

A byte is eight binary decisions, each with its own tree of contexts: the bytes
before it, none up to ``DEPTH`` of them. Every node estimates its decisions by the
Krichevsky-Trofimov rule, whose probability of a whole sequence depends on the two
counts alone. So the trees can be weighted over a corpus in any order: counts of
byte grams are summed, and each depth mixes a node's own estimate evenly with the
product of its children's. The mixture then predicts each next byte, and the
logarithm of those predictions is the score.

The model is never sent whole to a task. Documents read from one part of the input
form a block, or several if the part is large; a block lists the grams and words it holds and gets back the values
of just those. Counts and model grow with the corpus and stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import log, log10, pi

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.session import shared_dir, work_dir

#: Bytes of context; a gram of one more byte fits a long.
DEPTH = 5
#: Contexts longer than this are weighted together with all that end in the same bytes.
CUT = 3
#: Documents with crc32(id) mod FOLDS = HELD_OUT are scored but not learned from.
FOLDS, HELD_OUT = 5, 1
#: Blocks for tables that don't come straight from files.
HASHED_BLOCKS = 1024
#: A part of a file is dealt into blocks of about so many of its bytes.
BLOCK_BYTES = 3 << 23
#: Counts that a task gathers over its blocks before it hands them back.
HELD_COUNTS = 1 << 23
#: Grams that are weighted together, at most on average: each takes some hundred bytes then.
GROUP_GRAMS = 1 << 18
#: Rows of counts that a task hands back at a time.
SENT_ROWS = 1 << 16
#: The token that closes every text; no word contains white space.
END = b"\n"
_WORD_BIT = 1 << 63


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def byte_grams(text: bytes) -> np.ndarray:
    """For each byte and for the zero byte that ends a text: it and the ``DEPTH`` bytes before, newest lowest."""
    data = np.frombuffer(bytes(DEPTH) + text.lower() + b"\0", np.uint8).astype(np.int64)
    out = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        out |= data[DEPTH - back : len(data) - back] << (8 * back)
    return out


def word_keys(text: bytes) -> np.ndarray:
    """Negative 64-bit hashes of a text's tokens, so that they share a table with the grams."""
    return np.array([xxhash.xxh3_64_intdigest(w) | _WORD_BIT for w in tokens(text)], np.uint64).view(np.int64)


def grams_and_words(text: bytes) -> np.ndarray:
    return np.concatenate([byte_grams(text), word_keys(text)])


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in order, each with the sum of its counts."""
    keys, n = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    if not len(keys):
        return keys, n
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n, first)


def count_keys(texts: Iterable[bytes], keys_of: Callable[[bytes], np.ndarray], most: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the texts and their counts.

    About ``most`` keys (or those of one longer text) are held before they are counted, and
    counts are merged whenever as many have gathered as are distinct so far.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    plain, held = [], 0
    for text in texts:
        plain.append(keys_of(text))
        held += len(plain[-1])
        if held >= most:
            found.append(np.unique(np.concatenate(plain), return_counts=True))
            plain, held = [], 0
            if sum(len(k) for k, _ in found[1:]) >= max(most, len(found[0][0])):
                found = [merge_counts(found)]
    if plain:
        found.append(np.unique(np.concatenate(plain), return_counts=True))
    return merge_counts(found)


def _with_blocks(docs: DataFrame) -> DataFrame:
    file, start = F.input_file_name(), F.input_file_block_start()
    share = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.ceil(F.input_file_block_length() / F.lit(BLOCK_BYTES)), F.lit(1)))
    block = F.when(file != "", F.xxhash64(file, start, share)).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(HASHED_BLOCKS)))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), held_out.alias("held_out"), block.alias("block"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams and words of each block with their counts in texts to learn from (0: only in others)."""
    found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        blocks, held = batch.column(3).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for block in np.unique(blocks):
            of = lambda h: (t.as_py() for t in batch.column(1).filter(pa.array((blocks == block) & (held == h))))
            learned, (other, _) = (count_keys(of(h), grams_and_words) for h in (False, True))
            found[block] = merge_counts([*filter(None, [found.get(block)]), learned, (other, np.zeros(len(other), np.int64))])
        if sum(len(keys) for keys, _ in found.values()) >= HELD_COUNTS:
            yield from _sent(found)
            found = {}
    yield from _sent(found)


def _sent(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for block, (key, n) in found.items():
        for i in range(0, len(key), SENT_ROWS):
            part = key[i : i + SENT_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), pa.array(part), pa.array(n[i : i + SENT_ROWS])], ["block", "key", "n"])


def _log_gamma(x, ln):
    """ln Gamma(x), x > 0, for an array or a column: Stirling's series eight further on, and back."""
    z, back = x + 8, x
    for i in range(1, 8):
        back = back * (x + i)
    return (z - 0.5) * ln(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z) - ln(back)


def kt(n0, n1, ln=np.log):
    """ln of the Krichevsky-Trofimov probability of any sequence with n0 zeros and n1 ones."""
    return _log_gamma(n0 + 0.5, ln) + _log_gamma(n1 + 0.5, ln) - _log_gamma(n0 + n1 + 1.0, ln) - log(pi)


def next_one(n0, n1):
    return (n1 + 0.5) / (n0 + n1 + 1.0)


class Subtrees:
    """The trees below the contexts of ``CUT`` bytes, for all grams that end in some of those contexts.

    A node is known by its context and the bits of the next byte so far, in one integer.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        byte, level = keys & 255, np.arange(8)[:, None]
        self.bit = (byte >> (7 - level)) & 1
        nodes, at = np.unique((keys >> 8 << 8) | (1 << level) | (byte >> (8 - level)), return_inverse=True)
        self.at = at.reshape(8, -1)
        ones = np.bincount(self.at.ravel(), (self.bit * n).ravel(), len(nodes))
        zeros = np.bincount(self.at.ravel(), ((1 - self.bit) * n).ravel(), len(nodes))
        #: From the deepest up: (nodes, zeros, ones, weighted ln probability, place of each node's parent).
        self.depths = [[nodes, zeros, ones, kt(zeros, ones), None]]
        for depth in reversed(range(CUT, DEPTH)):
            nodes, zeros, ones, weighted, _ = self.depths[-1]
            above, parent = np.unique(nodes & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
            self.depths[-1][4] = parent
            zeros, ones, below = (np.bincount(parent, x, len(above)) for x in (zeros, ones, weighted))
            self.depths.append([above, zeros, ones, np.logaddexp(kt(zeros, ones), below) - log(2), None])

    def values(self, one: np.ndarray, left: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte, given what nodes of depth ``CUT`` and above say."""
        for _, zeros, ones, weighted, parent in self.depths[-2::-1]:
            deepest = weighted is self.depths[0][3]
            share = 1.0 if deepest else np.exp(kt(zeros, ones) - weighted - log(2))
            one, left = one[parent] + left[parent] * share * next_one(zeros, ones), left[parent] * (1 - share)
        said = one[self.at]
        return np.log10(np.where(self.bit == 1, said, 1 - said)).sum(0)


def _tops(grams: pd.DataFrame) -> pd.DataFrame:
    nodes, zeros, ones, weighted, _ = Subtrees(grams["key"].to_numpy(), grams["n"].to_numpy()).depths[-1]
    return pd.DataFrame({"node": nodes, "n0": zeros, "n1": ones, "weighted": weighted})


def _values(grams: pd.DataFrame, said: pd.DataFrame) -> pd.DataFrame:
    said = said.sort_values("node")
    value = Subtrees(grams["key"].to_numpy(), grams["n"].to_numpy()).values(said["one"].to_numpy(), said["left"].to_numpy())
    return pd.DataFrame({"key": grams["key"], "value": value})


def gram_scores(grams: DataFrame) -> DataFrame:
    """(key, value): log10 of the probability that the weighted trees give a gram's last byte after the others.

    ``grams`` holds distinct keys with counts n; grams to be scored but not learned have n = 0,
    which gives them nodes that change nothing. Contexts that share their last ``CUT`` bytes are
    weighted together, the few above them by grouping; there are more groups the more grams there
    are, at least as many as shuffle partitions, and one context of ``CUT`` bytes has 2^24 grams at most.
    """
    groups = max(int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")), grams.count() // GROUP_GRAMS + 1)
    suffix = lambda column, above: F.pmod(F.xxhash64(F.shiftright(column, 8).bitwiseAND(F.lit((1 << 8 * above) - 1))), F.lit(groups))
    grams = grams.withColumn("part", suffix("key", CUT))
    depths = [grams.groupBy("part").applyInPandas(_tops, "node long, n0 double, n1 double, weighted double").checkpoint()]
    for depth in reversed(range(CUT)):
        above = depths[0].groupBy(_at_depth(depth)).agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "weighted")))
        own = kt(F.col("n0"), F.col("n1"), F.log)
        mixed = F.greatest("own", "weighted") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("weighted")))) - log(2)
        depths.insert(0, above.withColumn("own", own).withColumn("weighted", mixed).drop("own").checkpoint())
    # from the root down: what the shallower nodes have said, and the weight left for deeper ones
    said = None
    one = next_one(F.col("n0"), F.col("n1"))
    for depth, nodes in enumerate(depths):
        nodes = nodes.withColumn("share", F.exp(kt(F.col("n0"), F.col("n1"), F.log) - F.col("weighted") - log(2)))
        if said is None:
            said = nodes.select("node", (F.col("share") * one).alias("one"), (1 - F.col("share")).alias("left"))
        else:
            said = nodes.withColumn("parent", _at_depth(depth - 1)).join(said.withColumnRenamed("node", "parent"), "parent").select(
                nodes["node"], (F.col("one") + F.col("left") * F.col("share") * one).alias("one"), (F.col("left") * (1 - F.col("share"))).alias("left")
            )
    said = said.withColumn("part", suffix("node", CUT))
    return grams.groupBy("part").cogroup(said.groupBy("part")).applyInPandas(_values, "key long, value double")


def _at_depth(depth: int) -> Column:
    """The node that stands for the same bits after only the last ``depth`` bytes."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("node")


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every document.

    score is the log10 probability of the text with its end under context-tree
    weighting, base_score under smoothed word counts; ASCII letters count in
    lower case in both. A null text is scored as an empty one; a row without id is
    learned from. With nothing to learn from, every decision has probability 1/2.
    """
    shared_dir(docs.sparkSession)
    rows = _with_blocks(docs)
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "context-tree")
    # as Parquet, because a checkpoint would not be compressed
    rows.mapInArrow(_count, "block long, key long, n long").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    counts.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    known, n = totals.filter("key < 0 and n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    grams, words = gram_scores(totals.filter("key >= 0")), totals.filter("key < 0").withColumnRenamed("n", "total")
    # a word that no other block has is already counted right by its own block
    common = counts.filter("key < 0").join(words, "key").filter("total <> n").select("block", "key", F.col("total").cast("double").alias("value"))
    values = counts.filter("key >= 0").join(grams, "key").select("block", "key", "value").unionAll(common)

    below = log10(n + 0.5 * (known + 1)) if n else 0.0
    unseen = log10(0.5) - below

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys, value = values["key"].to_numpy(), values["value"].to_numpy()
        order = np.argsort(keys)
        keys, value = keys[order], value[order]
        grams = np.searchsorted(keys, 0)
        # words are the negative keys; those of this block alone are counted here
        own, times = count_keys((t.as_py() for t in texts["text"].filter(pc.invert(texts["held_out"]))), word_keys)
        alone = ~np.isin(own, keys[:grams], assume_unique=True)
        words, seen = np.concatenate([keys[:grams], own[alone]]), np.concatenate([value[:grams], times[alone]])
        order = np.argsort(words)
        words, cost = words[order], np.where(seen[order] > 0, np.log10(seen[order] + 0.5) - below, unseen)
        keys, value = keys[grams:], value[grams:]
        out = []
        for text in texts["text"]:
            text = text.as_py()
            sought = word_keys(text)
            at = np.searchsorted(words, sought)
            at[at == len(words)] = 0
            base = np.where(words[at] == sought, cost[at], unseen) if len(words) else np.full(len(sought), unseen)
            model = value[np.searchsorted(keys, np.sort(byte_grams(text)))].sum()
            out.append((len(base), np.count_nonzero(base != unseen), n, base.sum(), model, -model / log10(2) / (len(text) + 1)))
        scored = [pa.array(c) for c in zip(*out, strict=True)]
        return pa.table([texts["doc_id"], texts["held_out"], *scored], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return rows.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(score, schema)
