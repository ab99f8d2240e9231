"""Quality rules from compression: text that compresses far too well is repetitive, far too badly is noise.

Each document is compressed whole, and again in fixed chunks. A ratio (plain
bytes over compressed bytes) is judged by the band for the length it was taken
over, because a compressor finds more to reuse in longer text. Null text counts
as empty; an empty text fails the word minimum. Rows are judged one by one, so
repeated rows and ties get equal verdicts.
"""

from __future__ import annotations

import re
from collections import Counter

import zstandard
from pyspark.sql import DataFrame

from cuenca.llm.batches import WORD, keep_rows, map_texts

#: (bytes from, lowest ratio, highest ratio). Prose gives 1.5 to 2 at 500 bytes and 2 to 3 from 4,000 on;
#: base64 stays near 1.3 and boilerplate repeated line by line exceeds 8.
BANDS = ((0, 0.0, 3.0), (200, 0.9, 4.0), (500, 1.2, 4.5), (1000, 1.4, 5.0), (4000, 1.5, 6.0), (16000, 1.5, 7.0))
CHUNK_BYTES = 4096
#: A document fails when more than this share of its chunks is out of band.
MAX_BAD_CHUNKS = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_words = re.compile(WORD).findall
_compressor = zstandard.ZstdCompressor(level=3)


def ratio(data: bytes) -> float:
    return len(data) / len(_compressor.compress(data))


def in_band(n_bytes: int, value: float) -> bool:
    low, high = next((low, high) for start, low, high in reversed(BANDS) if n_bytes >= start)
    return low <= value <= high


def repeated_words(words: list[str]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str) -> tuple:
    """Counts and verdicts of one text, in the order of ``SCHEMA``."""
    words = _words(text)
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    data = text.encode("utf-8", "surrogatepass")
    whole = ratio(data)
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    bad = sum(not in_band(len(c), ratio(c)) for c in chunks)
    fits = in_band(len(data), whole) and bad <= MAX_BAD_CHUNKS * len(chunks)
    counts = (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeats)
    return (*counts, failed, fits and not failed, whole, len(chunks), bad)


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks long, n_bad_chunks long"
)


def compression_quality(docs: DataFrame) -> DataFrame:
    """Word and line counts, compression ratios and the verdict ``kept`` for every document."""
    return map_texts(docs, SCHEMA, judge)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that ``compression_quality`` keeps, with all their columns."""
    return keep_rows(docs, lambda text: judge(text)[6])
