"""Equi-joins whose large side has a few very heavy keys.

One seller phone (a large agency account) carries a tenth of all payments,
and any key may carry a third.  In a shuffle join every row of a key goes to
one task, so ``skew_split_join`` splits the heavy keys off first:

* a key is *hot* when it carries at least ``hot_share`` of the large side's
  rows (so there are at most ``1 / hot_share`` hot keys) and at most
  ``max_rows_per_key`` rows of the small side: both broadcast tables have a
  proven size bound;
* rows with a hot key join the small side's rows of those keys by a broadcast
  hash join, in place, without moving the large side;
* all other rows take the ordinary shuffle join, whose keys are now all
  light.

``spread_left_join`` keeps every row of the large side and deals the heavy
keys' rows out over many tasks instead, in one pass over that side.

The row count that sets the threshold is a scalar subquery, so building the
plan runs no action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, hot_share: float) -> DataFrame:
    """Keys of ``big`` carrying at least ``hot_share`` of its rows (at most
    ``1 / hot_share`` of them), as column ``_hot_key``.

    The total is the sum of the per-key counts, so both come from the same
    aggregate and the feed is read once for them."""
    counts = big.groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_hot_rows"))
    total = counts.agg(F.sum("_hot_rows")).scalar()
    return counts.where(F.col("_hot_key").isNotNull() & (F.col("_hot_rows") >= total * F.lit(hot_share))).select(
        "_hot_key"
    )


def skew_split_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                    hot_share: float = 0.001, max_rows_per_key: int = 64) -> DataFrame:
    """Inner equi-join ``big.big_key == small.small_key`` with the rows of hot
    keys joined by broadcast.  Output columns: ``big``'s, then ``small``'s.

    A key is broadcast-joined when it carries at least ``hot_share`` of
    ``big``'s rows and at most ``max_rows_per_key`` rows of ``small``; the
    broadcast side therefore holds at most ``max_rows_per_key / hot_share``
    rows.  Every other key takes the shuffle join."""
    if not 0 < hot_share <= 1:
        raise ValueError("hot_share must be in (0, 1]")
    candidates = F.broadcast(hot_keys(big, big_key, hot_share))
    fanout = small.join(candidates, small[small_key] == candidates["_hot_key"], "inner").groupBy("_hot_key").agg(
        F.count(F.lit(1)).alias("_small_rows")
    )
    hot = candidates.join(fanout, "_hot_key", "left").where(
        F.coalesce(F.col("_small_rows"), F.lit(0)) <= max_rows_per_key
    ).select("_hot_key")
    # At most 1 / hot_share keys.
    hot = F.broadcast(hot)
    marked = big.join(hot, big[big_key] == hot["_hot_key"], "left")
    cold = marked.where(F.col("_hot_key").isNull()).drop("_hot_key")
    heavy = marked.where(F.col("_hot_key").isNotNull()).drop("_hot_key")
    # At most max_rows_per_key rows for each of at most 1 / hot_share keys.
    hot_small = F.broadcast(small.join(hot, small[small_key] == hot["_hot_key"], "left_semi"))
    cold_part = cold.join(small, cold[big_key] == small[small_key], "inner")
    heavy_part = heavy.join(hot_small, heavy[big_key] == hot_small[small_key], "inner")
    return cold_part.unionByName(heavy_part)


def spread_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     hot_share: float = 0.001, pieces: int = 100) -> DataFrame:
    """Left equi-join ``big.big_key == small.small_key`` whose tasks hold at
    most a small part of a heavy key's rows.  Output columns: ``big``'s, then
    ``small``'s.

    The rows of a key that carries at least ``hot_share`` of ``big``'s rows,
    and the rows without a key, are dealt into ``pieces`` by a hash of the
    whole row; ``small``'s rows of those keys (at most ``1 / hot_share`` keys)
    are repeated for each piece."""
    hot = F.broadcast(hot_keys(big, big_key, hot_share))
    heavy = F.col("_hot_key").isNotNull()
    piece = F.pmod(F.xxhash64(*big.columns), F.lit(pieces)).cast("int")
    every = F.sequence(F.lit(0), F.lit(pieces - 1))
    dealt = big.join(hot, big[big_key] == hot["_hot_key"], "left").select(
        *big.columns, F.when(heavy | F.col(big_key).isNull(), piece).otherwise(0).alias("_piece"))
    copies = small.join(hot, small[small_key] == hot["_hot_key"], "left").select(
        *small.columns, F.explode(F.when(heavy, every).otherwise(F.array(F.lit(0)))).alias("_copy"))
    same = (dealt[big_key] == copies[small_key]) & (dealt["_piece"] == copies["_copy"])
    return dealt.join(copies, same, "left").drop("_piece", "_copy")
