"""Ranking within groups when one group may hold a large share of the rows.

``rank() OVER (PARTITION BY g ORDER BY x DESC)`` puts a whole group into one
task.  ``rank_within`` computes the same ranks without that.  Every row gets
a score bucket: the number of global score quantiles strictly above its
score.  Buckets are a deterministic function of the score alone, so equal
scores share a bucket and every row of a lower bucket has a strictly greater
score.  Rows are ranked inside their (group, bucket) and the number of rows
of the same group in lower buckets is added; those counts form a table with
at most one row per group and bucket.  A group holding most rows is thereby
spread over as many tasks as there are buckets.

The quantiles are computed by a scalar subquery (one small aggregate the
plan evaluates once); the operator itself runs no action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_bucket(df: DataFrame, order_col: str, buckets: int, accuracy: int = 10000) -> Column:
    """Number of the ``buckets - 1`` global quantiles of ``order_col`` that
    are strictly greater than the row's value; NULL values go last."""
    score = F.col(order_col).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = df.agg(F.percentile_approx(score, probs, accuracy)).scalar()
    above = F.lit(0)
    for i in range(len(probs)):
        above = above + F.when(quantiles.getItem(i) > score, F.lit(1)).otherwise(F.lit(0))
    return F.when(score.isNull(), F.lit(buckets)).otherwise(above)


def rank_within(df: DataFrame, group: Column, order_col: str, rank_col: str = "rank",
                buckets: int = 32) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + number of rows of the same ``group``
    value (NULL is a group) with a strictly greater ``order_col``; NULL
    values of ``order_col`` rank last."""
    order = F.col(order_col).desc_nulls_last()
    keyed = df.withColumn("_rank_group", group)
    keyed = keyed.withColumn("_bucket", score_bucket(keyed, order_col, buckets))
    local = keyed.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy("_rank_group", "_bucket").orderBy(order))
    )
    counts = keyed.groupBy(F.col("_rank_group").alias("_o_group"), F.col("_bucket").alias("_o_bucket")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    lower = Window.partitionBy("_o_group").orderBy("_o_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_o_group", "_o_bucket", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_offset"))
    same = local["_rank_group"].eqNullSafe(offsets["_o_group"]) & (local["_bucket"] == offsets["_o_bucket"])
    out = local.join(offsets, same, "inner")
    return out.withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("int")).drop(
        "_rank_group", "_bucket", "_local_rank", "_o_group", "_o_bucket", "_offset"
    )
