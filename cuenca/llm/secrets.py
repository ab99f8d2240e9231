"""Find secrets in text: known formats, and strings too random to be words.

Three formats are matched by pattern. Beyond them, every long unbroken string is
scanned with a sliding window whose Shannon entropy is kept by incremental
counts: moving one character changes two counts. Each window is judged by the
entropy its own character class can reach, so a name or mark before a key does not
change how the key is judged. Windows without letters and windows made of words,
told by their letter pairs, are passed over, as are windows with a run of an alphabet or the word
"example", and whole strings on the allow list (UUIDs, short words joined by marks, plain numbers). Null text counts as
empty and has no spans; positions count code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate
from math import inf, log2

from pyspark.sql import DataFrame

from cuenca.llm.batches import map_texts

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Bits per character from which a window counts as random, by the characters it consists of.
HEX_BITS, ALPHANUMERIC_BITS, BASE64_BITS = 3.0, 3.6, 3.8
_HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
#: Letter pairs that make up most of any word, but only a quarter of random letters.
WORD_PAIRS = frozenset((
    "ab ac ad ae ai al am an ar as at au be bj bl bo bu by ca ce ch ci cl co ct da de di do ds ea ec ed ee "
    "ef eh ei el em en eo ep eq er es et eu ev ex fi fo fr fu ga ge ha he hh hi hn ho hr hs ht ia ic ie if "
    "il im in io ir is it je ke la le li ll lo ls lu ly ma me mi mo mp na nb nc nd ne ng nh ni nl nn no nr "
    "ns nt ob oc od of oi om on op or os ot ou pa pe pl po pr pt qu ra re rg ri rn ro rr rs rt sa sc se sh "
    "si so sp ss st su ta te th ti to tr ts tt tu ty ua ue ui ul um un ur us ut ux va ve vi wa wh wi yp zu "
).split())
#: A window is made of words if it has so many letter pairs and this share of them is in ``WORD_PAIRS``.
LEAST_PAIRS, WORD_SHARE = 8, 0.5
#: Strings that look random but are public by nature.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|(?:(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,14})[-_/]+)+(?:[A-Z]?[a-z]{1,14}|[A-Z]{1,14})"  # short words joined by marks
    r"|[0-9_=/+-]+"  # plain numbers
)
#: Windows that hold one of these are public, whatever stands around them.
PUBLIC = re.compile("0123456789|abcdefghijkl|ABCDEFGHIJKL|EXAMPLE|example")
_LOG = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def window_floors(text: str) -> list[float]:
    """The entropy from which each window of ``text`` counts as random, by the window's start."""
    pairs = [a + b if a.isalpha() and b.isalpha() else "" for a, b in zip(text.lower(), text.lower()[1:])]
    sums = lambda flags: list(accumulate(flags, initial=0))
    letters, marks = sums(c.isalpha() for c in text), sums(not c.isalnum() for c in text)
    beyond_hex = sums(c not in _HEX_DIGITS for c in text)
    joined, common = sums(p != "" for p in pairs), sums(p in WORD_PAIRS for p in pairs)
    floors = []
    for a in range(len(text) - WINDOW + 1):
        b = a + WINDOW
        n = joined[b - 1] - joined[a]
        if letters[a] == letters[b] or (n >= LEAST_PAIRS and common[b - 1] - common[a] >= WORD_SHARE * n):
            floors.append(inf)
        elif beyond_hex[a] == beyond_hex[b]:
            floors.append(HEX_BITS)
        else:
            floors.append(ALPHANUMERIC_BITS if marks[a] == marks[b] else BASE64_BITS)
    for m in PUBLIC.finditer(text):
        for a in range(max(m.end() - WINDOW, 0), min(m.start() + 1, len(floors))):
            floors[a] = inf
    return floors


def random_windows(text: str, floor: float | list[float]) -> tuple[int, int] | None:
    """From the start of the first to the end of the last window whose entropy reaches ``floor``, one for all or one for each."""
    floors = floor if isinstance(floor, list) else [floor] * len(text)
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0  # total: the sum of n log n over the counts
    for i, c in enumerate(text):
        if i >= WINDOW:  # the old character goes first, so no count passes the window's length
            old = text[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _LOG[n - 1] - _LOG[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _LOG[n + 1] - _LOG[n]
        if i >= WINDOW - 1 and log2(WINDOW) - total / WINDOW >= floors[i - WINDOW + 1]:
            first, last = (i - WINDOW + 1 if first is None else first), i + 1
    return None if first is None else (first, last)


def entropy_spans(text: str) -> list[tuple[int, int]]:
    spans = []
    for m in _CANDIDATE.finditer(text):
        found = m[0]
        if ALLOWED.fullmatch(found):
            continue
        if span := random_windows(found, window_floors(found)):
            spans.append((m.start() + span[0], m.start() + span[1]))
    return spans


KINDS = ("assign", "access", "hex", "entropy")


def scan(text: str) -> tuple:
    """Counts per format, the digest of the format spans and all spans, in the order of ``SCHEMA``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    counts = [sum(k == kind for _, k, _ in found) for kind in range(3)]
    listed = lambda spans: ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(spans))
    base = hashlib.sha256(listed(found).encode()).hexdigest()
    extra = [(start, 3, end) for start, end in entropy_spans(text)]
    return (*counts, base, listed(found + extra), len(extra))


SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document with its counts of secrets and their spans as ``kind:start:end``, comma-joined."""
    return map_texts(docs, SCHEMA, scan)
