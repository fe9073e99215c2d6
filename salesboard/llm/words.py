"""Words of a text as arrays of hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased; every other byte
counts as it is.  ``bytes.lower`` and ``bytes.split`` have exactly these
rules.
"""

from __future__ import annotations

import zlib

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio, odd


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The CRC-32 of each word: the fastest hash to call once a word."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one to one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; many times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``width`` words; a
    text with fewer words has one shingle, its whole sequence, and an empty text none."""
    words = word_hashes((text or "").encode().lower().split())
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * MULTIPLIER + words[k : len(words) - width + 1 + k]
    return distinct(mix(total))
