"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a 64-bit hash of each row.  It
starts as one bucket; only a bucket over the byte limit is split on one more
bit, until every bucket fits.  The sizes of all buckets down to some depth
come from one aggregated table of hash prefixes, so the documents are read
once, and only rows of buckets that are still too large go to another pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize

MAX_DEPTH = 63


def prefix(value: Column | str, bits: int, of: int = 64) -> Column:
    """The leading ``bits`` of a value with ``of`` bits."""
    return F.shiftrightunsigned(value, of - bits) if bits else F.lit(0).cast("bigint")


def assign_shards(spark: SparkSession, docs: DataFrame, max_bytes: int) -> DataFrame:
    """doc_id, n_bytes, shard_depth, shard_prefix and shard_bytes of every row.

    A shard is named by its depth (number of bits) and prefix (their value),
    and its rows' texts have at most ``max_bytes`` together.  A single text
    over the limit has a shard to itself.  The hash covers doc_id and text;
    its last 24 bits come from the row's position, so that even a large
    group of equal rows can be split.  NULL texts have 0 bytes."""
    place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 24) - 1))
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 24), 24)
    rows = materialize(spark, docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                                          content.bitwiseOR(place).alias("hash")), "shard_rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    top, depth, done = 0, min(MAX_DEPTH, max(1, (total // max_bytes).bit_length() + 3)), []
    while True:
        leaves = rows.groupBy(prefix("hash", depth).alias("leaf")).agg(F.sum("n_bytes").alias("leaf_bytes"), F.count(F.lit(1)).alias("leaf_rows"))
        leaves = materialize(spark, leaves, "shard_leaves")
        paths = leaves.select("leaf", "leaf_bytes", "leaf_rows", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("shard_depth"))
        paths = paths.withColumn("shard_prefix", F.expr(f"shiftrightunsigned(leaf, {depth} - shard_depth)"))
        sizes = paths.groupBy("shard_depth", "shard_prefix").agg(F.sum("leaf_bytes").alias("shard_bytes"), F.sum("leaf_rows").alias("shard_rows"))
        last = depth == MAX_DEPTH
        fits = sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.lit(last) & (F.col("shard_depth") == depth)))
        # of the buckets on a leaf's path that fit, the shallowest is its shard
        shard = F.min_by(F.struct("shard_depth", "shard_prefix", "shard_bytes"), "shard_depth").alias("shard")
        directory = paths.join(fits, ["shard_depth", "shard_prefix"]).groupBy("leaf").agg(shard)
        directory = materialize(spark, directory.select("leaf", "shard.*"), "shard_directory")
        placed = rows.withColumn("leaf", prefix("hash", depth))
        done.append(placed.join(directory, "leaf").select("doc_id", "n_bytes", "shard_depth", "shard_prefix", "shard_bytes"))
        if last or leaves.join(directory, "leaf", "left_anti").isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows = placed.join(directory, "leaf", "left_anti").drop("leaf")
        top, depth = depth + 1, min(MAX_DEPTH, depth + 8)
