"""Byte-level BPE: texts to token ids and ids back to bytes.

The vocabulary is a local file of ranks (one base64 token and its rank a
line).  Only the driver reads it; its bytes, which do not grow with the
corpus, are broadcast, and each Python worker builds one encoder from them.
NULL texts are encoded as empty ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split before merging, as the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern holds white space after anything else, so a text can be cut here and each part split alone.
SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n\r\t])")
PART_CHARS = 50_000
#: The pattern's look-ahead would run out of stack on long runs of white space; such a run is one match, less its last character where text follows.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"{SPACE}{{1000,}}(?={SPACE}|\\Z)")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Consecutive parts of at most about ``size`` characters where the text
    allows it, cut only where the split pattern always ends a match."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(coder: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The ids of a text, in order, part by part."""
    start = 0
    for run in LONG_SPACE.finditer(text):
        yield from map(coder.encode_ordinary, parts(text[start : run.start()]))
        yield coder._encode_single_piece(run[0])
        start = run.end()
    yield from map(coder.encode_ordinary, parts(text[start:]))


class Tokenizer:
    """Column functions for one rank file."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """array<int>: the token ids of each text; special tokens are ordinary text."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            coder = encoding(ranks.value)
            ids, ends = [np.empty(0, np.int32)], [0]
            for text in texts:
                made = [np.array(part, np.int32) for part in text_ids(coder, text.as_py() or "")]
                ids += made
                ends.append(ends[-1] + sum(map(len, made)))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

        return token_ids(text)

    def decode(self, ids: Column) -> Column:
        """binary: the bytes that the ids stand for; they need not be whole characters."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def token_bytes(lists: pa.Array) -> pa.Array:
            coder = encoding(ranks.value)
            return pa.array([coder.decode_bytes(values(ids)) for ids in lists], pa.binary())

        return token_bytes(ids)

    def digests(self, ids: Column) -> Column:
        """Struct of n_tokens, ids_sha256 (of the decimal ids joined by one
        space) and decoded_sha256.  Computed from ``encode``'s column, it runs
        in the same Python process, and the ids themselves never leave it."""
        ranks = self.ranks

        @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
        def summary(lists: pa.Array) -> pa.Array:
            coder, decimal = encoding(ranks.value), decimals(ranks.value)
            rows = []
            for ids in map(values, lists):
                joined = " ".join(map(decimal.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(coder.decode_bytes(ids)).hexdigest()))
            names = ["n_tokens", "ids_sha256", "decoded_sha256"]
            return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))], names)

        return summary(ids)


def values(ids: pa.ListScalar) -> list[int]:
    return ids.values.to_numpy().tolist() if ids.is_valid else []


@lru_cache(maxsize=2)
def decimals(ranks: bytes) -> list[str]:
    return [str(i) for i in range(encoding(ranks).n_vocab)]


def tokenize(docs: DataFrame, tokenizer: Tokenizer, *others: str) -> DataFrame:
    """doc_id, the columns ``others``, token_ids and decoded (the bytes that the ids give back) of every row of ``docs``."""
    encoded = docs.select("doc_id", *others, tokenizer.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids")))
