"""Toxicity scores: logistic regression over hashed word n-grams, trained
with follow-the-regularized-leader (FTRL-proximal).

Features of a text are its distinct words, neighbouring pairs and pairs with
one word between (skip-grams), hashed into ``2**BITS`` buckets.  Every
coordinate has its own learning rate, and the L1 term leaves most weights at
exactly 0, so the model is a short list of (bucket, weight) that is cheap to
broadcast: at most ``2**BITS`` entries, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.words import MULTIPLIER, mix, word_hashes

BITS = 20
#: Labelled rows used for training at most (half of them toxic where there are enough).
SAMPLE_ROWS = 12_000
ALPHA, BETA, L1, L2, PASSES = 1.0, 1.0, 10.0, 1.0, 6
#: A feature needs so many training rows.
LEAST_ROWS = 3
#: Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def buckets(text: str | None) -> np.ndarray:
    """Bucket of every word, pair and skip-gram of the text, with repeats."""
    words = word_hashes((text or "").encode().translate(PLAIN).split())
    near = words[:-1] * MULTIPLIER + words[1:]
    skip = words[:-2] * MULTIPLIER * MULTIPLIER + words[2:]
    return (mix(np.concatenate([words, near, skip])) >> np.uint64(64 - BITS)).astype(np.int64)


def train(rows: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with a weight other than 0, and the weights; the last bucket, ``2**BITS``, is the bias."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    seen = np.bincount(np.concatenate([at for at, _ in rows]), minlength=len(z)) if rows else z
    rows = [(at[seen[at] >= LEAST_ROWS], label) for at, label in rows]

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == 2**BITS, 0.0, L1)
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error * error
    final = weights(np.arange(2**BITS + 1))
    return np.flatnonzero(final), final[np.flatnonzero(final)]


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> "ToxicityModel":
    """Train on at most ``max_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored).  The
    sample takes the smallest hashes of doc_id, up to half from each class,
    so it is the same in every run.  Texts become features where they are
    read; one task trains on the bounded sample.  Without usable labels the
    model scores every text 0.5."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    half = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2) for y in (0, 1)]
    sample = F.broadcast(half[0].unionByName(half[1]))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([np.append(np.unique(buckets(t.as_py())), 2**BITS) for t in texts], pa.list_(pa.int32()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(x.values.to_numpy().astype(np.int64), y) for b in batches for x, y in zip(b["features"], b["toxic"].to_pylist())]
        at, weight = train(rows)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weight, pa.float64())], ["bucket", "weight"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "toxic", features("text").alias("features"))
    model = rows.repartition(1).sortWithinPartitions("doc_id").drop("doc_id").mapInArrow(learn, "bucket bigint, weight double").toArrow()
    return ToxicityModel(model["bucket"].to_numpy(), model["weight"].to_numpy())


class ToxicityModel:
    """Sparse weights; ``score`` is a column function."""

    def __init__(self, at: np.ndarray, weight: np.ndarray):
        self.bias = float(weight[at == 2**BITS].sum())
        self.at, self.weight = at[at < 2**BITS].astype(np.int32), weight[at < 2**BITS].astype(np.float32)

    def score_text(self, text: str | None, dense: np.ndarray) -> float:
        at = buckets(text)
        at = np.unique(at[dense[at] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + dense[at].sum(), -30, 30))))

    def dense(self) -> np.ndarray:
        table = np.zeros(2**BITS, np.float32)
        table[self.at] = self.weight
        return table

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that each whole text is toxic; NULL and empty texts get the bias alone."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense = model.dense()
            for batch in texts:
                yield pa.array([model.score_text(t.as_py(), dense) for t in batch], pa.float64())

        return scores(text)
