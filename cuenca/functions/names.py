"""Accent-, case- and spacing-insensitive match keys for place names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold_table() -> tuple[str, str]:
    """Precomposed Latin letters and the ASCII letter their canonical decomposition starts with.

    Built from the Unicode database over the Latin blocks, so composed and decomposed
    spellings fold alike: a decomposed name loses its combining marks to the regex,
    a composed one is mapped here.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for code in range(lo, hi):
            ch = chr(code)
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalnum():
                src.append(ch)
                dst.append(base.lower())
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def name_key(col: Column | str) -> Column:
    """Lower-case, drop combining marks, fold accented letters, collapse non-[a-z0-9] runs to one space, trim.

    An empty result is NULL. Applying it to a key returns the key.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(F.regexp_replace(F.lower(c), r"\p{M}+", ""), FOLD_FROM, FOLD_TO)
    spaced = F.trim(F.regexp_replace(folded, "[^a-z0-9]+", " "))
    return F.when(spaced != "", spaced)


def strip_leading_token(key: Column, token: str) -> Column:
    """Remove one leading word (such as the 'col' of 'Col. Roma') from a key; empty becomes NULL."""
    stripped = F.regexp_replace(key, f"^{token}( |$)", "")
    return F.when(stripped != "", stripped)


def normalize_python(text: str | None) -> str | None:
    """The same key computed in plain Python, for checking small inputs."""
    if text is None:
        return None
    import re

    s = unicodedata.normalize("NFD", text.lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    s = s.translate(str.maketrans(FOLD_FROM, FOLD_TO))
    s = re.sub("[^a-z0-9]+", " ", s).strip()
    return s or None
