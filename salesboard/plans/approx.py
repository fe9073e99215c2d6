"""Cheap approximate views of the full history, and the audit sample.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
use Spark's ``percentile_approx`` summary.  Both are mergeable partial
aggregates: each task sketches its own rows and only sketches are shuffled,
so a group holding a third of all rows costs no more than any other.
Group row counts stay exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.text import fold
from salesboard.sources.tables import Inputs

# log2 of the sketch size: 4096 buckets give about 1.6% relative standard
# error, and small sets are counted exactly.
HLL_LG_K = 12


def approx_distinct(col) -> F.Column:
    """Approximate number of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_active_sellers(inputs: Inputs) -> DataFrame:
    """Approximate distinct selling agents (trimmed codes) per paid month and
    folded manager name over the whole feed."""
    p = inputs.payments.where(F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull())
    phone_months = p.select(
        "seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("month")
    ).distinct()
    s = inputs.staff.select("phone", F.trim("code").alias("code"), "manager").where(F.col("phone").isNotNull())
    sold = phone_months.join(s, phone_months["seller_phone"] == s["phone"], "inner")
    return sold.groupBy("month", fold("manager").alias("manager_key")).agg(
        approx_distinct(F.col("code")).alias("sellers_estimate")
    )


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of payment amounts per paid
    month and folded product; ranks are within ``1/accuracy`` of the rows."""
    p = payments.where(F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    out = p.groupBy(
        F.trunc(F.col("paid_at").cast("date"), "month").alias("month"), fold("product").alias("product_key")
    ).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("month", "product_key", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_daily_distinct_sellers(payments: DataFrame) -> DataFrame:
    """Rows and approximate distinct seller phones (as written) per paid day."""
    p = payments.where(F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull())
    return p.groupBy(F.col("paid_at").cast("date").alias("paid_date")).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct(F.col("seller_phone")).alias("phones_estimate")
    )


def payments_audit_sample(payments: DataFrame, per_stratum: int = 20, seed: int = 2025,
                          since: dt.date | None = None) -> DataFrame:
    """A reproducible stratified sample: per insurer and paid month, the
    ``per_stratum`` payments with the smallest seeded hash of (payment id,
    load time), with the stratum size and the weight each sampled row
    stands for.

    The same feed and seed always give the same sample, and a payment's
    inclusion does not depend on how the feed is partitioned.  The
    ``row_number() <= n`` filter is evaluated as a per-task top-n before the
    shuffle, so large strata never gather in one task."""
    p = payments if since is None else payments.where(F.col("paid_at") >= F.lit(since.isoformat()).cast("timestamp_ntz"))
    keyed = p.withColumns({
        "month": F.trunc(F.col("paid_at").cast("date"), "month"),
        "_draw": F.xxhash64(F.col("payment_id"), F.col("loaded_at"), F.lit(seed)),
    })
    stratum = Window.partitionBy("provider", "month")
    order = stratum.orderBy("_draw", "payment_id", "loaded_at")
    sizes = keyed.groupBy(F.col("provider").alias("_sp"), F.col("month").alias("_sm")).agg(
        F.count(F.lit(1)).alias("stratum_rows"))
    sampled = keyed.withColumn("sample_rank", F.row_number().over(order)).where(F.col("sample_rank") <= per_stratum)
    same = sampled["provider"].eqNullSafe(sizes["_sp"]) & sampled["month"].eqNullSafe(sizes["_sm"])
    out = sampled.join(sizes, same, "inner")
    taken = F.least(F.col("stratum_rows"), F.lit(per_stratum))
    return out.select(
        "provider", "month", "sample_rank", "stratum_rows",
        (F.col("stratum_rows") / taken).alias("weight"),
        *[c for c in payments.columns if c != "provider"],
    )
