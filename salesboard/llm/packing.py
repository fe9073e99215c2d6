"""Packing tokenised documents into windows of one size, with little padding.

Documents are placed one after the other as they come.  A document longer
than a window fills windows of its own; what is left of it, or a shorter
document whole, goes into the window that keeps the sum of the squared
numbers of partly filled windows per fill level least.  That keeps many
levels in use, so later documents find a window that they fill exactly.  An
array holds the number of windows at every level.

Documents that no other completes would leave windows open, so from
``MOST_OPEN`` windows on, and at the end of a partition, the pieces in open
windows are cut to fill whole ones.  The last rest of a partition goes into
windows whose sizes are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesboard.llm.bpe import Tokenizer, encoding, text_ids

MOST_OPEN, BATCH_TOKENS = 4096, 1 << 20
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document, the first of them at ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:size]), replace(self, start=self.start + size, ids=self.ids[size:])


class Windows:
    """Partly filled windows of ``size`` tokens, by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # of levels 1 to size - 1; the others stay 0
        self.at = defaultdict(list)

    def best_level(self, length: int) -> int:
        """The level (0: a new window) from which ``length`` more tokens
        change the sum of squared counts least; of equals, the fullest."""
        change = 2 * (self.counts[length:] - self.counts[: self.size - length + 1] + 1)
        change[0] -= 1  # no window leaves a level
        change[-1] -= 1  # the full window leaves the levels
        change[1:][self.counts[1 : self.size - length + 1] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put ``piece`` (shorter than a window) into a window; returns the window's pieces once it is full."""
        level = self.best_level(len(piece.ids))
        pieces = self.at[level].pop() if level else []
        pieces.append(piece)
        self.counts[level] -= level > 0
        level += len(piece.ids)
        if level == self.size:
            return pieces
        self.counts[level] += 1
        self.at[level].append(pieces)
        return None

    def dissolve(self) -> Iterator[list[Piece]]:
        """Empty all windows and cut their pieces into full ones, the last of which may be shorter."""
        pieces = [piece for level in sorted(self.at, reverse=True) for window in self.at[level] for piece in window]
        self.at.clear()
        self.counts[:] = 0
        return fill(pieces, self.size)


def fill(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """The pieces, cut where a window of ``size`` tokens ends; the last window may be shorter."""
    window, room = [], size
    for piece in pieces:
        while len(piece.ids) >= room:
            head, piece = piece.cut(room)
            yield [*window, head]
            window, room = [], size
        if len(piece.ids):
            window.append(piece)
            room -= len(piece.ids)
    if window:
        yield window


def tokens_in(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def pack(documents: Iterator[tuple[int | None, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Windows of pieces that hold every token of ``documents`` (id and tokens) once."""
    windows = Windows(size)
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) >= size:
            head, piece = piece.cut(size)
            yield [head]
        if len(piece.ids) and (full := windows.place(piece)):
            yield full
        if windows.counts.sum() > MOST_OPEN:
            for window in windows.dissolve():
                if tokens_in(window) == size:
                    yield window
                else:
                    windows.at[tokens_in(window)].append(window)
                    windows.counts[tokens_in(window)] += 1
    for window in windows.dissolve():
        while (rest := tokens_in(window)) & (rest - 1):  # not a power of two
            first, *others = fill(window, 1 << rest.bit_length() - 1)
            yield first
            window = [piece for other in others for piece in other]
        yield window


def batch(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = [(piece, number, offset) for number, window in windows for piece, offset in zip(window, np.cumsum([0, *(len(p.ids) for p in window)]).tolist())]
    columns = {
        "doc_id": pa.array([p.doc_id for p, _, _ in rows], pa.int64()),
        "start": pa.array([p.start for p, _, _ in rows], pa.int64()),
        "length": pa.array([len(p.ids) for p, _, _ in rows], pa.int64()),
        "ids": pa.array([p.ids.tobytes() for p, _, _ in rows], pa.binary()),
        "doc_tokens": pa.array([p.doc_tokens for p, _, _ in rows], pa.int64()),
        "sequence_id": pa.array([number for _, number, _ in rows], pa.int64()),
        "offset": pa.array([offset for _, _, offset in rows], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document (doc_id, text): its place in the
    document (``start``, ``length``), its token ids as little-endian unsigned
    32-bit numbers (``ids``), the document's number of tokens, and where the
    piece lies (``sequence_id``, ``offset``).

    ``end_id`` follows every document, so an empty or NULL text is one token.
    Sequences hold ``size`` tokens; each task's last ones may hold a smaller
    power of two.  Rows with the same doc_id, or none, are documents of their own."""
    if size & (size - 1):
        raise ValueError("the window size must be a power of two")
    ranks = tokenizer.ranks

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
        coder = encoding(ranks.value)
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                parts = [np.array(part, "<u4") for part in text_ids(coder, text.as_py() or "")]
                yield doc_id.as_py(), np.concatenate([*parts, np.array([end_id], "<u4")])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ready, tokens = TaskContext.get().partitionId() << 40, [], 0
        for window in pack(tokenised(batches), size):
            ready.append((number, window))
            number, tokens = number + 1, tokens + tokens_in(window)
            if tokens >= BATCH_TOKENS:
                yield batch(ready)
                ready, tokens = [], 0
        if ready:
            yield batch(ready)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
