"""Greedy longest-match token counts in time linear in the text.

Each word is cut, from the left, into the longest pieces of a vocabulary.
The automaton is the trie of the pieces in which every node also knows what
happens when no edge fits the next byte: how many pieces the bytes read so
far give up (``popped``) and the node that stands for what remains
(``failure``).  A word's count is the sum of the popped pieces; no piece is
built and no byte is read twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import base64
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROOT, NONE = 0, -1


class PieceCounter(dict):
    """Number of pieces by word; words seen are remembered up to ``limit``.

    A word with a byte that no piece covers counts as one unknown token."""

    def __init__(self, pieces: Iterable[bytes], prefix: bytes = b"", limit: int = 500_000):
        super().__init__()
        self.prefix, self.limit = prefix, limit
        self.edges: list[dict[int, int]] = [{}]
        whole = {ROOT: False}
        for piece in pieces:
            node = ROOT
            for byte in piece:
                node = self.edges[node].setdefault(byte, len(self.edges))
                if node == len(self.edges):
                    self.edges.append({})
            whole[node] = True
        self.failure, self.popped = [NONE] * len(self.edges), [0] * len(self.edges)
        level = [ROOT]
        while level:
            for parent in level:
                for byte, node in self.edges[parent].items():
                    if whole.get(node):
                        self.failure[node], self.popped[node] = ROOT, 1
                    else:
                        self.failure[node], self.popped[node] = self.fall(self.failure[parent], byte, self.popped[parent])
            level = [node for parent in level for node in self.edges[parent].values()]

    def fall(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """The node after ``byte``, following failures from ``node``, and the pieces popped on the way."""
        while node != NONE and byte not in self.edges[node]:
            count += self.popped[node]
            node = self.failure[node]
        return (NONE if node == NONE else self.edges[node][byte]), count

    def __missing__(self, word: bytes) -> int:
        node, count = ROOT, 0
        for byte in self.prefix + word:
            node, count = self.fall(node, byte, count)
            if node == NONE:
                break
        while node > ROOT:
            count += self.popped[node]
            node = self.failure[node]
        if len(self) >= self.limit:
            self.clear()
        self[word] = count = 1 if node == NONE else count
        return count


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> PieceCounter:
    return PieceCounter((base64.b64decode(line.split()[0]) for line in ranks.splitlines()), prefix=b" ")


def count_pieces(spark: SparkSession, vocabulary_file: str, text: Column) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` for each text.

    Words are runs of bytes between ASCII white space, each matched with a
    leading space as the pieces of the vocabulary file (one base64 piece a
    line, then its rank) spell a word's start.  NULL and empty texts have 0
    of both.  The file is read by the driver and broadcast; its size does not
    depend on the corpus."""
    with open(vocabulary_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        pieces = counter(ranks.value)
        words, tokens = [], []
        for value in texts:
            found = (value.as_py() or "").encode().split()
            words.append(len(found))
            tokens.append(sum(map(pieces.__getitem__, found)))
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return counts(text)
