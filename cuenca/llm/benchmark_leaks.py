"""Find benchmark items inside documents, also when a few characters were changed.

Texts are compared by their letters and digits alone, in lower case. An item of n
such bytes that occurs with at most k edits keeps at least n - q + 1 - k q of its
q-grams, all within k diagonals of each other (the q-gram lemma). So a document's
q-grams are looked up among the items', hits are counted in overlapping bands of
diagonals, and only regions that reach the bound are aligned, within their band.

Items are taken in blocks of bounded size, each block's index going to all tasks:
a longer benchmark means more passes over the documents, not more memory. Items of
fewer than ``MIN_BYTES`` letters are too short to allow for edits: they count where
they stand unchanged, from the start of a word to the end of one. Null and empty
texts have no matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cuenca.llm.batches import keep_rows, map_texts

Q = 8
#: Edits allowed, as a share of an item's length.
EDIT_SHARE = 0.08
MIN_BYTES = 24
#: Letters of benchmark items that one index covers.
BLOCK_BYTES = 8_000_000
_TABLE_BITS = 22
#: Scripts written without spaces, where every character may start or end a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")
_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_U = np.uint64


def letters(text: str) -> bytes:
    """The text's letters and digits in lower case, as UTF-8; ASCII marks and white space go."""
    return text.lower().encode("utf-8", "surrogatepass").translate(None, _OTHER)


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def grams(data: bytes) -> np.ndarray:
    """The 8-byte gram at every position, as an integer."""
    out = np.empty(max(len(data) - Q + 1, 0), _U)
    for at in range(min(Q, len(out))):
        part = np.frombuffer(data, "<u8", (len(data) - at) // Q, at)
        out[at::Q] = part
    return out


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * _U(0x9E3779B97F4A7C15)) >> _U(64 - _TABLE_BITS)


def allowed_edits(n: int) -> int:
    return min(int(EDIT_SHARE * n), (n - Q) // Q)


def distance_within(item: bytes, region: bytes, most: int) -> int | None:
    """The least number of edits that turns ``item`` into some part of ``region``, or None beyond ``most``.

    One row of the alignment table per byte of the item; the region is no wider than item and band.
    """
    if item in region:
        return 0
    target = np.frombuffer(region, np.uint8)
    steps = np.arange(len(target) + 1)
    row = np.zeros(len(target) + 1, np.int64)
    for i, c in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (target != c))
        row = np.concatenate([[i], best]) - steps
        row = np.minimum.accumulate(row) + steps
        if row.min() > most:
            return None
    return int(row.min())


class ItemIndex:
    """q-grams of a block of items, with a table of fixed size that rules out most others; short items by their letters."""

    def __init__(self, items: list[tuple[object, bytes]], short: list[tuple[object, str]] = ()):
        self.ids = [i for i, _ in [*items, *short]]
        self.texts = [t for _, t in items]
        self.short: dict[str, list[int]] = defaultdict(list)
        for number, (_, t) in enumerate(short, len(items)):
            self.short[t].append(number)
        self.longest_short = max(map(len, self.short), default=0)
        if not items:
            return
        each = [grams(t) for t in self.texts]
        keys = np.concatenate(each)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in each])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in each])[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[_slots(keys)] = True
        n = np.array([len(t) for t in self.texts])
        self.edits = np.array([allowed_edits(x) for x in n])
        self.longest = int(n.max())
        self.need = n - Q + 1 - self.edits * Q

    def matches(self, text: str) -> list[tuple[int, int]]:
        """(item number, edits) of the items that occur in the text."""
        found = self._aligned(text) if self.texts else []
        return found + [(i, 0) for i in self._unchanged(text)] if self.short else found

    def _unchanged(self, text: str) -> list[int]:
        """Numbers of the short items that some words of the text, joined, are equal to."""
        parts, found = words(text), set()
        for start in range(len(parts)):
            joined = ""
            for part in parts[start : start + self.longest_short]:
                joined += part
                if len(joined) > self.longest_short:
                    break
                if joined in self.short:
                    found.update(self.short[joined])
        return sorted(found)

    def _aligned(self, text: str) -> list[tuple[int, int]]:
        data = letters(text)
        own = grams(data)
        near = np.flatnonzero(self.table[_slots(own)])
        first = np.searchsorted(self.keys, own[near], "left")
        count = np.searchsorted(self.keys, own[near], "right") - first
        if not count.sum():
            return []
        where = np.repeat(near, count)
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        # an item with too few hits in the whole text has too few in every band
        likely = (np.bincount(item, minlength=len(self.need)) >= self.need)[item]
        if not likely.any():
            return []
        item, entry, where = item[likely], entry[likely], where[likely]
        width = 2 * self.edits[item] + 2
        diagonal = where - self.at[entry] + self.longest
        # two layers of bands, shifted by half a width: every run of k + 1 diagonals lies whole in one of them
        band = np.concatenate([2 * (diagonal // width), 2 * ((diagonal + width // 2) // width) + 1])
        key = np.concatenate([item, item]) << 40 | band
        bands, hits = np.unique(key, return_counts=True)
        found: dict[int, int] = {}
        for b in bands[hits >= self.need[bands >> 40]].tolist():
            i, b = b >> 40, b & ((1 << 40) - 1)
            if found.get(i) == 0:
                continue
            k = int(self.edits[i])
            low = (b >> 1) * (2 * k + 2) - (b & 1) * (k + 1) - self.longest
            region = data[max(low - k, 0) : low + 2 * k + 2 + len(self.texts[i]) + k]
            edits = distance_within(self.texts[i], region, k)
            if edits is not None and edits <= k:
                found[i] = min(edits, found.get(i, k))
        return sorted(found.items())


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of bounded size; rows are fetched a partition at a time."""
    block, short, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        data = letters(text or "")
        if size and size + len(data) > BLOCK_BYTES:
            yield ItemIndex(block, short)
            block, short, size = [], [], 0
        if len(data) >= MIN_BYTES:
            block.append((item_id, data))
        elif joined := "".join(words(text or "")):
            short.append((item_id, joined))
        size += len(data)
    if block or short:
        yield ItemIndex(block, short)


def _matches(text: str, index) -> tuple:
    found = index.value.matches(text)
    return ([{"item_id": index.value.ids[i], "edits": edits} for i, edits in found],)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every document and every benchmark item found in it."""
    spark = docs.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    out = None
    for index in item_blocks(benchmark):
        sent = spark.sparkContext.broadcast(index)
        part = map_texts(docs, f"found array<struct<item_id: {kind}, edits: int>>", partial(_matches, index=sent))
        part = part.select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")
        out = part if out is None else out.unionAll(part)
    schema = StructType([docs.schema["doc_id"], StructField("item_id", benchmark.schema["item_id"].dataType)])
    return spark.createDataFrame([], schema).withColumn("edits", F.lit(0)) if out is None else out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, in which no benchmark item occurs."""
    for index in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)
        docs = keep_rows(docs, lambda text, sent=sent: not sent.value.matches(text))
    return docs
