"""Group documents whose word shingles overlap by a given Jaccard similarity.

Sets are compared without comparing all pairs. Two similar sets differ in at most H
shingles, H following from their size. Each size band cuts the universe of shingle hashes
into more than H segments, and a difference spoils one segment only. So of the segments in
which a set has members, all but H hold the same members in a similar set. When both sets
list theirs in the same order, they must share one of the first H + 1, and only those are
indexed. The fullest segments come first: few other sets agree in them by chance, and none
does so by being empty there. A set with members in H segments or fewer is also indexed by
its first H + 1 members. Candidates pass a filter on sizes and on a parity sketch that never
rejects a similar pair, and are verified on the texts themselves.

Copies and near copies may be a third of all rows. A task writes the keys of equal sets only
once. Members of a key are then compared with its least member only, and those still in
different components with the member whose sketch comes next to theirs; once those links
are merged, what is left of a key in different components is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuenca.llm.batches import map_texts
from cuenca.operators.graph import component_stars
from cuenca.session import shared_dir

#: Words of a shingle, and similarity threshold in percent, unless the caller sets others.
SHINGLE_WORDS = 3
THRESHOLD = 90
#: Sets of one band differ in size by at most this factor.
BAND_RATIO = 2
#: Segments of a band for each member in which its greatest similar sets may differ, and how many there are at least.
SEGMENTS, LEAST_SEGMENTS = 1.3, 8
SKETCH_BITS = 512
#: Least keys of a set by which a pair that shares several is known to be compared under a lesser one.
LEAST_KEYS = 6
FILTER_BITS = 1 << 26

_U = np.uint64
_SALT = _U(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, _U)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], _U)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    n, odd = len(words) - size + 1, mix(np.arange(1, size + 1, dtype=_U)) | _U(1)
    return np.unique(mix(sum(h[i : i + n] * odd[i] for i in range(size))))


def most_different(total: int, percent: int) -> int:
    """In how many members two similar sets of ``total`` members together may differ."""
    return (100 - percent) * total // (100 + percent)


@cache
def bands(percent: int) -> list[tuple[int, int, int]]:
    """(least size, greatest size, segments); smaller sets can only be similar when equal."""
    out, low = [], next(n for n in range(1, 1000) if most_different(2 * n, percent))
    while low < 1 << 30:
        high = ceil(low * BAND_RATIO) - 1
        out.append((low, high, max(ceil(SEGMENTS * most_different(2 * high, percent)), LEAST_SEGMENTS)))
        low = high + 1
    return out


def keys_of(members: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set: its fullest segments in its own band and in those of the greater sets it could be similar to."""
    n = len(members)
    greatest = 100 * n // percent
    marks = mix(members ^ _SALT)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(marks, dtype=_U)])
    out = []
    for low, high, segments in bands(percent):
        if low > greatest:
            break
        if high < n:
            continue
        first = most_different(n + min(high, greatest), percent) + 1
        cuts = np.searchsorted(members, np.arange(1, segments, dtype=_U) * _U(((1 << 64) - 1) // segments))
        cuts = np.concatenate([[0], cuts, [n]])
        length = np.diff(cuts)
        used = np.flatnonzero(length)
        # members belong to one segment each, so their sum tells segments apart as well
        keys = mix((sums[cuts[used + 1]] - sums[cuts[used]]) ^ _U(low))
        out.append(keys[np.lexsort((keys, -length[used]))[:first]])
        if len(used) < first:
            out.append(mix(members[:first] ^ _U(low)))
    return np.unique(np.concatenate(out)) if out else np.empty(0, _U)


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """Bits that are each the parity of the members hashed to it: two sets differ in at least as many members as bits.

    There are ``SKETCH_BITS``, doubled until they are no fewer than the members; fewer would tell large sets apart no more.
    """
    bits = SKETCH_BITS << max((len(members) - 1).bit_length() - (SKETCH_BITS - 1).bit_length(), 0)
    odd = np.bincount((members % _U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _digest(members: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(members.tobytes()), np.int64)


def _features(text: str, size: int) -> tuple:
    """Size, digest in two parts, and sketch of a text's set."""
    members = shingle_set(text, size)
    return len(members), *map(int, _digest(members)), parity_sketch(members)


class Keys:
    """Digest and index keys of a text's set. Equal sets of one task get their keys only the first time."""

    def __init__(self, size: int, percent: int) -> None:
        self.size, self.percent, self.seen = size, percent, set()

    def __call__(self, text: str) -> tuple:
        members = shingle_set(text, self.size)
        same = int(_digest(members)[0])
        known = same in self.seen
        self.seen.add(same)
        return same, None if known else keys_of(members, self.percent).view(np.int64)


def _similar(a: str, b: str, size: int, percent: int) -> bool:
    x, y = shingle_set(a, size), shingle_set(b, size)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _near(percent: int) -> str:
    """SQL that holds for sets ``src`` and ``dst`` unless sizes or sketches rule them out."""
    words, shorter = SKETCH_BITS // 64, "least(size(sketch_src), size(sketch_dst))"
    short = " + ".join(f"bit_count(sketch_src[{i}] ^ sketch_dst[{i}])" for i in range(words))
    # the halves of a sketch, laid over each other, are the sketch of half as many bits
    folded = lambda s: f"if(size({s}) > {shorter}, zip_with(slice({s}, 1, {shorter}), slice({s}, {shorter} + 1, {shorter}), (x, y) -> x ^ y), {s})"
    long = f"aggregate(zip_with({folded('sketch_src')}, {folded('sketch_dst')}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    differ = f"case when size(sketch_src) = {words} and size(sketch_dst) = {words} then {short} else {long} end"
    return f"""100 * least(n_src, n_dst) >= {percent} * greatest(n_src, n_dst)
        and {differ} <= {100 - percent} * (n_src + n_dst) div {100 + percent}"""


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that sizes and sketches do not rule out, as pairs (src, dst) of their nodes."""
    side = lambda s, end: nodes.select(F.col("same_a").alias(s), F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    return pairs.join(side("b", "dst"), "b").join(side("a", "src"), "a").filter(_near(percent)).select("src", "dst")


def _verify(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of text ids whose texts are similar enough."""
    spark = texts.sparkSession
    pairs = pairs.checkpoint()
    # a filter of fixed size keeps most texts that no pair names out of the shuffle; false hits only cost time
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("text_id")).distinct()
    place = F.pmod(F.xxhash64("text_id"), F.lit(FILTER_BITS))
    bits = ids.select((place / 8).cast("int").alias("byte"), F.expr(f"shiftleft(1, int(pmod(xxhash64(text_id), {FILTER_BITS}) % 8))").alias("bit"))
    set_bytes = bits.groupBy("byte").agg(F.bit_or("bit").alias("value")).toPandas()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[set_bytes["byte"].to_numpy(int)] = set_bytes["value"].to_numpy(np.uint8)
    sent = spark.sparkContext.broadcast(table)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.filter(pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))).select([0, 1])

    rows = texts.select("text_id", "text").withColumn("place", place)
    texts = rows.mapInArrow(named, StructType(rows.schema.fields[:2])).join(ids, "text_id", "left_semi").dropDuplicates(["text_id"])
    a = texts.select(F.col("text_id").alias("src"), F.col("text").alias("a"))
    b = texts.select(F.col("text_id").alias("dst"), F.col("text").alias("b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            yield batch.filter(pa.array([_similar(*t, size, percent) for t in texts], pa.bool_())).select([0, 1])

    return pairs.join(a, "src").join(b, "dst").select("src", "dst", "a", "b").mapInArrow(check, pairs.schema).distinct().checkpoint()


def _torn(posts: DataFrame, nodes: DataFrame, stars: DataFrame, columns: list[str]) -> DataFrame:
    """(key, least, node, component, *columns) of the sets not yet compared with all others of their key, where those lie in several components.

    least: the first ``LEAST_KEYS`` of the set's keys here.
    """
    placed = nodes.join(stars.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = posts.join(placed.select(F.col("same_a").alias("set"), "component"), "set").distinct()
    torn = rest.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
    rest = rest.filter("set > lead").join(torn.filter("x < y and n > 2").select("key"), "key", "left_semi").select("key", "set")
    rest = rest.withColumn("least", F.slice(F.sort_array(F.collect_list("key").over(Window.partitionBy("set"))), 1, LEAST_KEYS))
    return rest.join(placed.select(F.col("same_a").alias("set"), "node", "component", *columns), "set").drop("set")


def _unlinked(rest: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) of sets of one key in different components, save those that sizes and sketches rule out.

    Both filters are part of the join, so that unlikely pairs are never written, nor is a pair
    again for each key that it shares: under the least of them it always passes.
    """
    side = lambda end: rest.select("key", F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("component", "n", "sketch", "least")))
    once = "key <= coalesce(array_min(array_intersect(least_src, least_dst)), key)"
    pairs = side("src").join(side("dst"), "key").filter(f"src < dst and component_src <> component_dst and {_near(percent)} and {once}")
    return pairs.select("src", "dst")


def similar_components(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Texts are similar when their shingles of ``size`` words overlap by ``percent`` or
    more. component_id is the least id reachable over similar pairs, the document's own
    included. A text without words has an empty set and is linked with nothing.
    Every row's text counts, also where ids are missing or shared by different texts; a row
    without id has no component_id only if nothing that it reaches has an id.
    """
    shared_dir(docs.sparkSession)
    text_id = F.xxhash64("text").alias("text_id")
    texts = docs.select(text_id, "text")
    schema = "n_shingles long, same_a long, same_b long, sketch array<long>"
    features = map_texts(docs.select(F.struct("doc_id", text_id).alias("doc_id"), "text"), schema, partial(_features, size=size))
    features = features.select("doc_id.*", "n_shingles", "same_a", "same_b", "sketch").checkpoint()
    same = ["n_shingles", "same_a", "same_b"]
    # one node for each set: any of its texts stands for all
    nodes = features.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.min("text_id").alias("node"), F.first("sketch").alias("sketch")
    ).checkpoint()
    # most keys belong to one set only: they cross the network once and are never stored
    posts = map_texts(docs, "set long, keys array<long>", Keys(size, percent)).select("set", F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    posts = posts.select("key", "set", F.min("set").over(of_key).alias("lead"), F.max("set").over(of_key).alias("last"))
    posts = posts.filter("lead < last").drop("last").checkpoint()
    pairs = posts.filter("set > lead").select(F.col("lead").alias("a"), F.col("set").alias("b")).distinct()
    stars = component_stars(_verify(texts, _likely(pairs, nodes, percent), size, percent))

    merged = lambda links: component_stars(stars.select(F.col("id").alias("src"), F.col("component").alias("dst")).unionAll(links))
    # sets with like sketches come next to each other, so most of a large group of near copies is merged before all its pairs are looked at
    rest = _torn(posts, nodes, stars, ["same_a", F.col("sketch")[0].alias("order")])
    before = F.lag(F.struct("same_a", "component")).over(Window.partitionBy("key").orderBy("order", "same_a"))
    pairs = rest.withColumn("before", before).filter("before.component <> component").select(F.col("before.same_a").alias("a"), F.col("same_a").alias("b"))
    stars = merged(_verify(texts, _likely(pairs.distinct(), nodes, percent), size, percent))

    rest = _torn(posts, nodes, stars, [F.col("n_shingles").alias("n"), "sketch"])
    stars = merged(_verify(texts, _unlinked(rest, percent).distinct(), size, percent))

    placed = nodes.join(stars.withColumnRenamed("id", "node"), "node", "left").select(*same, "doc_id", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(least, "component").select(*same, "component_id")
    return features.select("doc_id", *same).join(groups, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD) -> DataFrame:
    """One document of each similarity group, the one with the least id; those without an id come last.

    A row is known by its id and text together: ids may be missing, or shared by
    different texts. Rows equal in both count as one.
    """
    row = F.xxhash64(F.col("doc_id").isNull(), F.col("text").isNull(), "doc_id", "text")
    known = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    groups = similar_components(known.select(F.col("row").alias("doc_id"), "doc.text"), size, percent)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = known.select("row", "doc.doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")).alias("first")
    keep = ids.join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return known.join(keep, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
