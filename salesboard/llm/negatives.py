"""Hard negatives: for an anchor and a positive, the most similar rows of
another label that are clearly less similar than the positive.

Similarity is an integer inner product of quantised vectors, so every order
and every limit is exact.  Anchors are clustered by direction.  No row can
score more with a cluster's member than its angle to the centre, less the
angle of the farthest member, allows; Spark sorts all rows by that bound once
for each cluster, and all members walk the shared list together.  A member
stops when no later row can enter its list, which the bound certifies.

A cluster's anchors are dealt into packs and the rows into slices, so a task
holds one pack and reads one slice as a stream, whatever their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize

SCALE = 256
CLUSTERS, SAMPLE_ANCHORS, REFINEMENTS = 8, 4096, 5
PACK_ANCHORS, SLICE_ROWS, BLOCK_SCORES = 512, 1 << 20, 1 << 21
UNIT = ["cluster", "pack", "slice"]
LIMITS = "array<struct<id: bigint, least: bigint, most: bigint>>"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Quantised vectors as rows; a shorter vector is filled up with zeros."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def directions(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths, lengths, 1)


@dataclass(frozen=True)
class Centres:
    """Directions of the clusters, fitted to at most ``SAMPLE_ANCHORS`` anchors."""

    width: int
    centres: np.ndarray

    def angles(self, rows: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(directions(rows) @ self.centres.T, -1, 1))

    def nearest(self, vector: Column) -> Column:
        """Struct of the nearest ``cluster`` and the ``angle`` to its centre."""

        @F.arrow_udf("struct<cluster: int, angle: double>")
        def assign(vectors: pa.Array) -> pa.Array:
            angles = self.angles(matrix(vectors, self.width))
            return pa.StructArray.from_arrays([pa.array(angles.argmin(1).astype(np.int32)), pa.array(angles.min(1))], ["cluster", "angle"])

        return assign(vector)

    def bounds(self, vector: Column, radii: list[float]) -> Column:
        """For each cluster, the most that any member of length one can score with a vector."""

        @F.arrow_udf("array<double>")
        def bound(vectors: pa.Array) -> pa.Array:
            rows = matrix(vectors, self.width)
            closest = np.maximum(self.angles(rows) - np.array(radii), 0)
            # the small addition covers rounding in the angles
            most = (np.cos(closest) + 1e-6) * np.linalg.norm(rows, axis=1, keepdims=True)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(radii), pa.int32()), pa.array(most.ravel()))

        return bound(vector)


def fit_centres(anchors: DataFrame, width: int) -> Centres:
    """Spherical k-means on the anchors whose ids have the smallest hashes."""
    sample = anchors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ANCHORS).toArrow()
    rows = directions(matrix(sample["vector"].combine_chunks(), width))
    centres = rows[:CLUSTERS] if len(rows) else np.zeros((1, width))
    for _ in range(REFINEMENTS if len(rows) else 0):
        nearest = (rows @ centres.T).argmax(1)
        centres = directions(np.stack([rows[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return Centres(width, centres)


class Walk:
    """The best rows so far for the anchors of one pack.

    Each anchor has limits (an id, the least and the most score); each of them
    keeps a list of ``keep`` rows, higher scores and then smaller ids first."""

    def __init__(self, anchors: pa.Table, width: int, keep: int, same_label: bool):
        self.keep, self.same_label = keep, same_label
        self.vectors = matrix(anchors["vector"].combine_chunks(), width)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        limits = anchors["limits"].combine_chunks()
        self.owner = np.repeat(np.arange(len(self.ids)), limits.value_lengths().to_numpy(zero_copy_only=False))
        self.limit, self.least, self.most = (limits.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        self.scores = np.full((len(self.owner), keep), -np.inf)
        self.found = np.full((len(self.owner), keep), np.iinfo(np.int64).max)
        self.open = np.arange(len(self.owner))

    def close(self, bound: float) -> None:
        """Stop the lists that rows with at most ``bound`` can no longer change."""
        most = self.lengths[self.owner[self.open]] * bound
        self.open = self.open[(self.scores[self.open, -1] <= most) & (self.least[self.open] <= most)]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> None:
        """Offer rows, whose ``bounds`` never increase, to all open lists."""
        start = 0
        while start < len(ids):
            self.close(bounds[start])
            if not len(self.open):
                return
            end = start + max(1, BLOCK_SCORES // len(self.open))
            self.offer(ids[start:end], labels[start:end], vectors[start:end])
            start = end

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, row = np.unique(self.owner[self.open], return_inverse=True)
        scores = self.vectors[anchors] @ vectors.T
        fits = (self.labels[anchors][:, None] == labels) == self.same_label
        fits &= self.ids[anchors][:, None] != ids
        scores = np.where(fits, scores, -np.inf)[row]
        scores[(scores < self.least[self.open][:, None]) | (scores > self.most[self.open][:, None])] = -np.inf
        if len(ids) > self.keep:  # only rows that reach the best of this block or of the list so far
            reached = np.maximum(np.partition(scores, -self.keep, axis=1)[:, -self.keep], self.scores[self.open, -1])
        else:
            reached = self.scores[self.open, -1]
        at, column = np.nonzero((scores >= reached[:, None]) & (scores > -np.inf))
        lists = np.concatenate([self.open[at], np.repeat(self.open, self.keep)])
        value = np.concatenate([scores[at, column], self.scores[self.open].ravel()])
        found = np.concatenate([ids[column], self.found[self.open].ravel()])
        order = np.lexsort((found, -value, lists))
        lists, value, found = lists[order], value[order], found[order]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        best = rank < self.keep
        self.scores[lists[best], rank[best]], self.found[lists[best], rank[best]] = value[best], found[best]

    def result(self) -> pa.RecordBatch:
        at, rank = np.nonzero(self.scores > -np.inf)
        columns = [self.ids[self.owner[at]], self.limit[at], self.found[at, rank], self.scores[at, rank].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "limit", "id", "score"])


def best_rows(anchors: DataFrame, rows: DataFrame, centres: Centres, keep: int, same_label: bool) -> DataFrame:
    """anchor, limit, id and score of the ``keep`` best ``rows`` (id, label,
    vector, slice) within each of the ``limits`` of each of ``anchors`` (id,
    label, vector, cluster, angle, limits), with the anchor's label or with any other."""
    clusters = {r.cluster: r for r in anchors.groupBy("cluster").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    n_slices = (rows.agg(F.max("slice")).first()[0] or 0) + 1
    radii = [clusters[c].radius if c in clusters else 0.0 for c in range(len(centres.centres))]
    packs = F.array(*[F.lit(-(-clusters[c].n // PACK_ANCHORS) if c in clusters else 0) for c in range(len(radii))])

    dealt = anchors.withColumns({"pack": F.pmod(F.xxhash64("id"), packs[F.col("cluster")]).cast("int"), "slice": F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))})
    dealt = dealt.select(*UNIT, "id", "label", "vector", F.lit(float("inf")).alias("bound"), "limits")
    listed = rows.select("*", F.posexplode(centres.bounds(F.col("vector"), radii)).alias("cluster", "bound"))
    listed = listed.where(packs[F.col("cluster")] > 0).withColumn("pack", F.explode(F.sequence(F.lit(0), packs[F.col("cluster")] - 1)))
    listed = listed.select(*UNIT, "id", "label", "vector", "bound", F.lit(None).cast(LIMITS).alias("limits"))
    units = dealt.unionByName(listed).repartition(*UNIT).sortWithinPartitions(*UNIT, F.desc("bound"))
    width = centres.width

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members, walker = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in UNIT])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part, key = batch.slice(start, end - start), tuple(keys[:, start])
                if key != at:
                    if walker:
                        yield walker.result()
                    at, members, walker = key, [], None
                n = len(part) - part["limits"].null_count  # anchors come first
                if n:
                    members.append(part.slice(0, n))
                if n < len(part):
                    walker = walker or Walk(pa.Table.from_batches(members), width, keep, same_label)
                    part = part.slice(n)
                    if len(walker.open):
                        walker.add(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width), part["bound"].to_numpy())
        if walker:
            yield walker.result()

    found = units.mapInArrow(walk, "anchor bigint, limit bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score: for every row of ``rows`` (vec_id, embedding, label) that
    ``is_anchor`` and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score from ``least_percent``
    to ``most_percent`` of the positive.

    Components are multiplied by 256 and rounded down; equal scores are
    ordered by vec_id.  Rows without a label, an id or a vector, or with a
    component that is NULL or not finite, take no part.  Shorter vectors count
    as filled up with zeros.  An anchor never meets rows with its own id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite))
    usable = materialize(spark, usable.select(F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector"),
                                              F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    size = usable.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    all_rows = usable.drop("is_anchor").withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(size.n // SLICE_ROWS + 1)).cast("int"))
    anchors = usable.where("is_anchor").drop("is_anchor")
    centres = fit_centres(anchors, size.width or 0)
    anchors = anchors.withColumn("nearest", centres.nearest(F.col("vector"))).select("id", "label", "vector", "nearest.*")

    whole = np.iinfo(np.int64)
    anywhere = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(whole.min).alias("least"), F.lit(whole.max).alias("most")))
    near = materialize(spark, best_rows(anchors.withColumn("limits", anywhere), all_rows, centres, positives, True), "positives")
    limits = near.groupBy("anchor").agg(F.collect_list(F.struct(
        "id", F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(3,0)")).alias("least"),
        F.floor(F.col("score") * most_percent / F.lit(100).cast("decimal(3,0)")).alias("most"))).cast(LIMITS).alias("limits"))
    seeking = anchors.join(limits.withColumnRenamed("anchor", "id"), "id")
    found = best_rows(seeking, all_rows, centres, negatives, False)
    scores = near.select("anchor", F.col("id").alias("limit"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "limit"]).select(
        F.col("anchor").alias("anchor_id"), F.col("limit").alias("positive_id"), F.col("rank").cast("int"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
