"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (three rounds of random signs and a fast
Hadamard transform); its hash is the largest coordinate and its sign.  A key
joins the hashes of two rotations, and each of ``TABLES`` tables probes both
the largest and the second largest coordinate of each.  Two vectors with
cosine 0.93 share no key with a probability below one in 100,000; closer
ones still less often.  Vectors that share a key are compared exactly, in
blocks.  Equal vectors are collapsed first and only count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm.blocks import deal_blocks, smallest_reached, units
from salesboard.llm.components import components
from salesboard.sources.sinks import materialize

TABLES, ROUNDS, PROBES, BLOCK = 8, 3, 2, 128
VECTOR = ["label", "vector_a", "vector_b"]


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate rows: per round, flip signs and apply the Hadamard transform."""
    count, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pair = vectors.reshape(count, -1, 2, step)
            vectors = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(count, size)
            step *= 2
    return vectors


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of each row: shape (rows, TABLES, PROBES ** 2)."""
    size = 1 << max(2, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random, keys = np.random.default_rng(size), []
    for table in range(TABLES):
        codes = []
        for _ in range(2):
            turned = rotate(padded, random.choice([-1.0, 1.0], (ROUNDS, size)))
            top = np.argpartition(np.abs(turned), size - PROBES, axis=1)[:, -PROBES:]
            codes.append(2 * top + (np.take_along_axis(turned, top, 1) > 0))
        keys.append(((table * 2 * size + codes[0][:, :, None]) * 2 * size + codes[1][:, None, :]).reshape(len(vectors), -1))
    return np.stack(keys, axis=1).astype(np.int64)


def keys_of(vector: Column) -> Column:
    """array<bigint>: the bucket keys of each vector, all of them finite and not zero."""

    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        rows = [v.values.to_numpy().astype(float) for v in vectors]
        found = [None] * len(rows)
        for size in {len(r) for r in rows}:
            at = [i for i, r in enumerate(rows) if len(r) == size]
            for i, k in zip(at, bucket_keys(np.stack([rows[i] for i in at])).reshape(len(at), -1)):
                found[i] = k
        return pa.array(found, pa.list_(pa.int64()))

    return keys(vector)


def links_in_blocks(members: DataFrame, least: float) -> DataFrame:
    """id, n and root for every unit and vector: how many vectors it links with there
    (copies included, pairs counted only in the smallest bucket they share) and the smallest id of its links' component."""

    def link(unit: list[tuple]) -> pa.RecordBatch | None:
        key, ids, copies, own, vectors = zip(*unit)
        ids, copies, own = np.array(ids), np.array(copies), np.array(own)
        rows = np.stack([v.values.to_numpy() for v in vectors]).astype(float)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        close = np.triu(rows @ rows.T >= least, 1)
        if own.min() != own.max():
            close &= own[:, None] != own[None, :]
        a, b = np.nonzero(close)
        if not len(a):
            return None
        keys = bucket_keys(np.stack([v.values.to_numpy() for v in vectors]).astype(float))
        shared = np.full(len(a), np.iinfo(np.int64).max)
        for i in range(PROBES**2):
            for j in range(PROBES**2):
                equal = keys[a, :, i] == keys[b, :, j]
                shared = np.minimum(shared, np.where(equal, keys[a, :, i], np.iinfo(np.int64).max).min(axis=1))
        a, b = a[shared == key[0]], b[shared == key[0]]
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = smallest_reached(ids, a, b)
        kept = n > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(n[kept].astype(np.int64)), pa.array(root[kept])], ["id", "n", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, ["label", "size", "key", "low", "high"], ["key", "id", "copies", "own", "vector"]):
            if (found := link(unit)) is not None:
                yield found

    return deal_blocks(members, ["label", "size", "key"], "id", BLOCK).mapInArrow(compare, "id bigint, n bigint, root bigint")


def link_embeddings(spark: SparkSession, rows: DataFrame, least: float) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``rows``
    (vec_id, embedding, label), linking vectors of the same label and length
    with a cosine of at least ``least``.

    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links reach, kept marks it.  A row whose label, id or vector is
    NULL, or whose vector is empty, zero or not finite, links with nothing and is kept."""
    vector = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = rows.select("vec_id", "label", vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"),
                       F.xxhash64(vector).alias("vector_a"), F.xxhash64(F.lit(1), vector).alias("vector_b"))
    sets = rows.where("usable").groupBy(*VECTOR).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    sets = materialize(spark, sets, "distinct_vectors")
    keyed = materialize(spark, sets.select("id", "label", F.size("vector").alias("size"), F.explode(keys_of(F.col("vector"))).alias("key")), "vector_keys")
    shared = keyed.join(keyed.groupBy("label", "size", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), ["label", "size", "key"])
    links = materialize(spark, links_in_blocks(shared.join(sets.select("id", "copies", "vector"), "id"), least), "vector_links")

    groups = components(spark, links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = sets.drop("vector").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = known.select(*VECTOR, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable"))
    found = rows.select("vec_id", *VECTOR, "usable").join(known, [*VECTOR, "usable"], "left")
    found = found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
