"""Text keys used to compare names, titles, products and channels.

Roster and feed text is Vietnamese and arrives both composed (NFC) and
decomposed (NFD).  ``fold`` turns any of those spellings into one key: lower
case, accents and tone marks removed, ``đ`` read as ``d``.  It is built from
``lower`` and ``translate`` only, so it stays inside whole-stage codegen and
keeps hash aggregation on the folded key.
"""

from __future__ import annotations

import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks holding precomposed Latin letters: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional (all Vietnamese letters
# with tone marks live in the last one).
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
# Combining diacritical marks, deleted so that decomposed text folds the same.
_COMBINING_MARKS = range(0x0300, 0x0370)


def _accent_map() -> tuple[str, str]:
    """``translate`` arguments: every lower-case precomposed Latin letter whose
    canonical decomposition starts with a plain ASCII letter maps to that
    letter, ``đ`` maps to ``d`` and the combining marks are deleted."""
    source, target = [], []
    for cp in itertools.chain(*_LATIN_BLOCKS):
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    source.append("đ")
    target.append("d")
    marks = "".join(chr(cp) for cp in _COMBINING_MARKS)
    return "".join(source) + marks, "".join(target)


ACCENTED, PLAIN = _accent_map()


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive key; spaces are kept, nothing is trimmed."""
    if isinstance(col, str):
        col = F.col(col)
    return F.translate(F.lower(col), ACCENTED, PLAIN)


def fold_trimmed(col: Column | str) -> Column:
    """``fold`` of the text with leading and trailing spaces removed."""
    if isinstance(col, str):
        col = F.col(col)
    return fold(F.trim(col))


def trimmed_fold(col: Column | str) -> Column:
    """``fold`` with leading and trailing spaces removed afterwards; the key
    for comparing how names are spelled across the roster."""
    if isinstance(col, str):
        col = F.col(col)
    return F.trim(fold(col))


def fold_text(text: str | None) -> str | None:
    """Python twin of ``fold`` for literals such as parameters and rules."""
    if text is None:
        return None
    return text.lower().translate(str.maketrans(PLAIN_TABLE))


PLAIN_TABLE = {ord(a): (PLAIN[i] if i < len(PLAIN) else None) for i, a in enumerate(ACCENTED)}


def fold_all(values) -> list[str]:
    return [fold_text(v) for v in values]


def text_match(col: Column, kind: str, value: str) -> Column:
    """SQL-style text tests: ``contains`` (``LIKE '%x%'``), ``endswith``
    (``LIKE '%x'``), ``equals``; prefix ``not_`` negates."""
    negate = kind.startswith("not_")
    kind = kind[4:] if negate else kind
    if kind == "contains":
        out = col.contains(value)
    elif kind == "endswith":
        out = col.endswith(value)
    elif kind == "equals":
        out = col == F.lit(value)
    else:
        raise ValueError(f"unknown text match {kind!r}")
    return ~out if negate else out


def upper_trim(col: Column | str) -> Column:
    """Upper case without surrounding spaces."""
    if isinstance(col, str):
        col = F.col(col)
    return F.upper(F.trim(col))


def normalize_phone(col: Column) -> Column:
    """Digits only, a leading country code 84 read as 0, and a leading 0
    added when missing."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    local = F.when(digits.startswith("84"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(local.startswith("0"), local).otherwise(F.concat(F.lit("0"), local))
