"""Approximate aggregates meet their error bounds against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from salesboard.functions.text import fold
from salesboard.plans import approx
from salesboard.sources.tables import load_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, data_root, request):
    return load_inputs(spark, os.path.join(data_root, request.param))


def check_estimates(pairs):
    """Counts up to 20 exact; 95% of the rest within 5%."""
    big = []
    for exact, estimate in pairs:
        if exact <= 20:
            assert estimate == exact, (exact, estimate)
        else:
            big.append(abs(estimate - exact) / exact <= 0.05)
    assert not big or sum(big) / len(big) >= 0.95


def test_active_sellers(inputs):
    est = approx.approx_active_sellers(inputs)
    p = inputs.payments.where(F.col("paid_at").isNotNull())
    s = inputs.staff
    exact = p.join(s, p["seller_phone"] == s["phone"]).groupBy(
        F.trunc(F.col("paid_at").cast("date"), "month").alias("month"), fold("manager").alias("manager_key")
    ).agg(F.count_distinct(F.trim("code")).alias("exact"))
    joined = exact.join(est, exact["month"].eqNullSafe(est["month"])
                        & exact["manager_key"].eqNullSafe(est["manager_key"]), "full").collect()
    assert all(r.exact is not None and r.sellers_estimate is not None for r in joined)
    check_estimates([(r.exact, r.sellers_estimate) for r in joined])


def test_daily_distinct_sellers(inputs):
    est = approx.approx_daily_distinct_sellers(inputs.payments)
    p = inputs.payments.where(F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull())
    exact = p.groupBy(F.col("paid_at").cast("date").alias("paid_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("seller_phone").alias("exact"))
    rows = exact.join(est, "paid_date", "full").collect()
    assert all(r.rows == r.n for r in rows)
    check_estimates([(r.exact, r.phones_estimate) for r in rows])


def test_amount_quantiles(inputs):
    q = approx.approx_amount_quantiles(inputs.payments)
    p = inputs.payments.where(F.col("paid_at").isNotNull() & F.col("amount").isNotNull()).select(
        F.trunc(F.col("paid_at").cast("date"), "month").alias("month"), fold("product").alias("product_key"),
        F.col("amount").cast("double").alias("amount"))
    groups = {}
    for r in p.collect():
        groups.setdefault((r.month, r.product_key), []).append(r.amount)
    result = {(r.month, r.product_key): r for r in q.collect()}
    assert set(result) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = result[key]
        assert r.rows == n
        for frac, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, got)
            assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 0)
