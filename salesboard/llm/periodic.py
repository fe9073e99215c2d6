"""Periodic runs of words: boilerplate that a text repeats over and over.

A run is a stretch of words in which words ``period`` apart are equal, at
least four periods and six words long, that no neighbouring word extends;
``period`` is the smallest one that fits.

Periods below ``SHORT`` are found by comparing all words at each distance.
Longer ones are searched by scale: for periods from P to 2 P - 1, hash every
stretch of 2 P words and keep the positions whose hash is the least in some
window of P.  Inside a run the kept positions repeat one period apart and no
other stretch there has their hash, so neighbours with equal hashes name the
period, and extending them word by word gives the run.  Each scale takes
linear time, and every run found is checked on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesboard.llm.words import MULTIPLIER, mix

SHORT, REPEATS, LEAST_WORDS = 8, 4, 6
CHUNK_WORDS = 1 << 18
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lag_runs(codes: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    """start, length and period of the runs found by comparing words ``period`` apart."""
    same = np.flatnonzero(codes[period:] == codes[:-period])
    if len(same):
        breaks = np.flatnonzero(np.diff(same) != 1)
        first, last = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
        length = last - first + 1 + period
        long = length >= max(LEAST_WORDS, REPEATS * period)
        yield from ((start, size, period) for start, size in zip(first[long].tolist(), length[long].tolist()))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose value is the least of some ``window`` neighbours."""
    low, step = hashes, 1
    while step < window:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    edge = np.zeros(window - 1, low.dtype)
    high, step = np.concatenate([edge, low, edge]), 1
    while step < window:
        high, step = np.maximum(high[:-step], high[step:]), 2 * step
    return np.flatnonzero(hashes == high)


def equal_stretch(codes: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest range around ``at`` in which each word equals the one ``period`` later."""
    end, step = at, 64
    while True:  # the code after the text's last word ends the range at the latest
        later = codes[end + period : end + period + step]
        differs = codes[end : end + len(later)] != later
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = end + len(later), 2 * step
    start, step = at, 64
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(codes[low:start] != codes[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1, end
        start, step = low, 2 * step
    return start, end


def find_runs(codes: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """start, length and period of all runs in texts that lie one after the
    other in ``codes``.  Each text ends at ``ends`` with a code that occurs once."""
    shortest: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT, len(codes))):
        for start, length, found in lag_runs(codes, period):
            shortest.setdefault((start, length), found)
    places, hashes, width, scale = np.arange(len(codes)), mix(codes.astype(np.uint64)), 1, SHORT
    sizes = np.diff(ends, prepend=-1)
    while True:
        keep = np.repeat(sizes > REPEATS * scale, sizes)
        if not keep.any():
            break
        sizes = sizes[sizes > REPEATS * scale]
        codes, places, hashes = codes[keep], places[keep], hashes[keep[: len(hashes)]]
        while width < 2 * scale:
            hashes, width = mix(hashes[:-width] * MULTIPLIER + hashes[width:]), 2 * width
        kept = window_minima(hashes, scale)
        order = kept[np.argsort(hashes[kept], kind="stable")]
        near = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (np.diff(order) >= scale) & (np.diff(order) < 2 * scale))
        covered: dict[int, int] = {}
        for at, period in sorted(zip(order[near].tolist(), (order[near + 1] - order[near]).tolist())):
            if at >= covered.get(period, 0):
                start, end = equal_stretch(codes, at, period)
                covered[period] = end
                if end - start + period >= REPEATS * period:
                    key = (int(places[start]), end - start + period)
                    shortest[key] = min(period, shortest.get(key, period))
        scale *= 2
    return sorted(((start, length, period) for (start, length), period in shortest.items()), key=lambda run: (run[0], run[2]))


def texts_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and period."""
    number = defaultdict(count(len(texts)).__next__)
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    codes = np.full(ends[-1] + 1, -1)
    codes[ends] = np.arange(len(texts))
    codes[codes < 0] = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64)
    runs = [[] for _ in texts]
    found = find_runs(codes, ends)
    owners = np.searchsorted(ends, np.array([start for start, _, _ in found], np.int64)).tolist()
    for owner, (start, length, period) in zip(owners, found):
        runs[owner].append((start - int(ends[owner]) + len(texts[owner]), length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without what repeats a run's first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept))


def chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, in lists of about ``CHUNK_WORDS`` words or one longer text."""
    chunk, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words, by start and
    period) and ``collapsed`` (the words joined by one space, each run cut to
    its first period) for each text.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return, and compared as they are written.  A NULL text is an empty one: no runs, ''."""

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found, ends, collapsed = [], [0], []
        for chunk in chunks(texts):
            for words, runs in zip(chunk, texts_runs(chunk)):
                found += runs
                ends.append(len(found))
                collapsed.append(collapse(words, runs))
        columns = np.array(found, np.int64).reshape(-1, 3).T.copy()
        runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return search(text)
