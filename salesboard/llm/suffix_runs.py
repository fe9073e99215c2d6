"""Front-coded sorted runs of suffixes and their merge.

A run is a sorted list of keys of equal length, each stored as the length of
the prefix it shares with the key before it and the bytes that follow.  A
loser tree merges runs: every waiting key remembers how many bytes it shares
with the last key that left the tree, so two keys are only compared from the
first byte that is not yet known to be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two keys of equal length that agree up to ``start``."""
    rest = int.from_bytes(a[start:], "big") ^ int.from_bytes(b[start:], "big")
    return len(a) - (rest.bit_length() + 7) // 8


def front_code(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared prefix lengths and the remaining bytes of sorted keys, one a row of ``keys`` (bytes)."""
    differs = keys[1:] != keys[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1])
    shared = np.append(np.zeros(min(1, len(keys)), np.uint8), shared.astype(np.uint8))
    return shared, keys[np.arange(keys.shape[1]) >= shared[:, None]]


def read_run(shared: bytes, rest: bytes, size: int) -> list[bytes]:
    """The keys of a run."""
    shared, rest = np.frombuffer(shared, np.uint8), np.frombuffer(rest, np.uint8)
    own = np.arange(size) >= shared[:, None]
    at = np.zeros(own.shape, np.int32)
    at[own] = np.arange(len(rest))
    keys = rest[np.maximum.accumulate(at, axis=0)].tobytes() if len(shared) else b""
    return [keys[i : i + size] for i in range(0, len(keys), size)]


def merge_runs(runs: list[tuple[bytes, bytes]], size: int) -> Iterator[tuple[bytes, int, int]]:
    """(key, run, shared prefix with the key before it) over all runs, in order of the keys."""
    heads = [zip(run[0], read_run(*run, size)) for run in runs]
    keys: list[bytes | None] = [None] * len(runs)
    known = [-1] * len(runs)  # bytes shared with the last key that left; -1: the run is over

    def advance(run: int) -> None:
        known[run], keys[run] = next(heads[run], (-1, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        if keys[b] < keys[a]:
            a, b = b, a
        known[b] = shared_prefix(keys[a], keys[b], known[b])
        return a, b

    for run in range(len(runs)):
        advance(run)
    losers = [0] * len(runs)

    def seat(node: int) -> int:
        """Play the matches below ``node``; leaves are numbered from len(runs)."""
        if node >= len(runs):
            return node - len(runs)
        winner, losers[node] = play(seat(2 * node), seat(2 * node + 1))
        return winner

    best = seat(1) if len(runs) > 1 else 0
    while runs and known[best] >= 0:
        yield keys[best], best, known[best]
        advance(best)
        node = (best + len(runs)) // 2
        while node:
            other = losers[node]
            if known[other] >= known[best]:
                best, losers[node] = play(best, other)
            node //= 2
