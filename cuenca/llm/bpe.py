"""Byte-pair encoding and decoding of whole texts with a byte-level vocabulary file.

A text is cut into pieces by the vocabulary's split pattern. Within a piece, a
segment tree holds the merge rank of every adjacent pair; its root is the
leftmost pair of lowest rank. Merging that pair changes two neighbouring ranks
and removes one, each a logarithmic update, so even a piece of a million
characters takes n log n steps. Encoded pieces are remembered per Python worker
up to a fixed number. Null text counts as empty and gives no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import partial
from itertools import islice, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from cuenca.llm.batches import map_texts

#: The split pattern of byte-level vocabularies.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 600_000
#: Children of a node of the segment tree: wide nodes make one min() of what would be four levels.
FAN_OUT = 16
_NONE = 1 << 62
_NO_MERGE = (_NONE, -1)
_LOOSE_SPACE = re.compile(r" (?!\S)").search


def remember(cache: dict[str, bytes], key: str, packed: bytes) -> None:
    """Keep a short entry; a full cache drops its older half, so that a worker's memory stays bounded."""
    if len(key) <= 64:
        if len(cache) >= CACHED_PIECES:
            for old in list(islice(cache, CACHED_PIECES // 2)):
                del cache[old]
        cache[key] = packed


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        self.byte_ids = [ids[c] for c in alphabet]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {ids[a] << 20 | ids[b]: (rank << 32, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        to_byte = {c: b for b, c in enumerate(alphabet)}
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if set(token) <= to_byte.keys()}
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(PATTERN).findall
        #: Ids of pieces that follow no space, and of words that follow one.
        self.cache: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge_piece(self, data: bytes) -> list[int]:
        """Merge the leftmost pair of lowest rank until none is left."""
        ids = list(map(self.byte_ids.__getitem__, data))
        n, find = len(ids), self.merges.get
        if n <= FAN_OUT:
            return self._merge_in_one_node(ids)
        # a key is rank * 2^32 + position, so the smallest is the leftmost pair of the lowest rank
        keys = [found[0] | i if (found := find(a << 20 | b)) else _NONE for i, (a, b) in enumerate(pairwise(ids))]
        levels = [keys]
        while len(levels[-1]) > FAN_OUT:
            below = levels[-1]
            levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
        steps = list(pairwise(levels))
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        root = levels[-1]
        while root and (best := min(root)) != _NONE:
            i = best & 0xFFFFFFFF
            j = after[i]
            merged = ids[i] = find(ids[i] << 20 | ids[j])[1]
            ids[j] = -1
            h, k = before[i], after[j]
            after[i] = k
            keys[i] = _NONE
            if k < n:
                keys[j] = _NONE
                before[k] = i
                if found := find(merged << 20 | ids[k]):
                    keys[i] = found[0] | i
            if h >= 0:
                found = find(ids[h] << 20 | merged)
                keys[h] = found[0] | h if found else _NONE
            if steps:
                for at in {max(h, 0), i, min(j, n - 2)}:
                    for below, above in steps:
                        at //= FAN_OUT
                        above[at] = min(below[at * FAN_OUT : (at + 1) * FAN_OUT])
        return [x for x in ids if x >= 0]

    def _merge_in_one_node(self, ids: list[int]) -> list[int]:
        """The same merges where the tree is a single node: its ranks close up, so places need no links."""
        find = self.merges.get
        ranks = [find(a << 20 | b, _NO_MERGE)[0] for a, b in pairwise(ids)]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            merged = ids[i] = find(ids[i] << 20 | ids[i + 1])[1]
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = find(merged << 20 | ids[i + 1], _NO_MERGE)[0]
            if i:
                ranks[i - 1] = find(ids[i - 1] << 20 | merged, _NO_MERGE)[0]
        return ids

    def _pieces(self, text: str) -> bytes:
        """Cut a text into pieces and encode each."""
        out = []
        for piece in self.pieces(text):
            # a word after a space is kept once, where whole words are looked up
            known, key = (self.words, piece[1:]) if piece[0] == " " else (self.cache, piece)
            packed = known.get(key)
            if packed is None:
                packed = array("I", self.merge_piece(piece.encode())).tobytes()
                remember(known, key, packed)
            out.append(packed)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        """Encode word by word: a space before a visible character always starts a new piece."""
        if _LOOSE_SPACE(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        known = self.words
        try:
            return self._pieces(first) + b"".join(map(known.__getitem__, words))
        except KeyError:
            out = [self._pieces(first)]
            for word in words:
                packed = known.get(word)
                if packed is None:
                    packed = self._pieces(" " + word)
                    if word not in known:
                        remember(known, word, packed)
                out.append(packed)
            return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.cut_special is None or not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.cut_special.split(text))

    def decode(self, packed: bytes) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def codec_of(vocabulary) -> BytePairCodec:
    """One codec per Python worker and broadcast vocabulary, so that later tasks find its cache filled."""
    if vocabulary.id not in _codecs:
        _codecs[vocabulary.id] = BytePairCodec(vocabulary.value)
    return _codecs[vocabulary.id]


class BroadcastText:
    """The text of a file read on the driver, sent once to every executor."""

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as f:
            self._sent = spark.sparkContext.broadcast(f.read())
        self.id = hash(path)

    @property
    def value(self) -> str:
        return self._sent.value


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(text: str, vocabulary: BroadcastText) -> tuple:
    packed = codec_of(vocabulary).encode(text)
    return len(packed) // 4, np.frombuffer(packed, "<u4").astype(np.int32)


def _digests(text: str, vocabulary: BroadcastText) -> tuple:
    codec = codec_of(vocabulary)
    packed = codec.encode(text)
    back = codec.decode(packed).encode()
    return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(back).hexdigest()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document."""
    sent = BroadcastText(docs.sparkSession, vocabulary_path(vocabulary))
    return map_texts(docs, "n_tokens long, ids array<int>", partial(_ids, vocabulary=sent))


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): proof of the encoding and of what it decodes to."""
    sent = BroadcastText(docs.sparkSession, vocabulary_path(vocabulary))
    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", partial(_digests, vocabulary=sent))
