"""The skew-splitting join returns exactly the rows of a plain join."""

import pytest
from pyspark.sql import functions as F

from salesboard.operators.attribution import attribute_sales
from salesboard.operators.joins import hot_keys, skew_split_join, spread_left_join
from salesboard.plans import history
from salesboard.plans.blocks import in_channel_job
from salesboard.plans.trusted import settle
from tests.fixtures import golden_inputs, payments_df
from tests.oracle import multiset


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up keys: "hot" carries most rows, "wide" has many small-side rows,
    # "lost" is hot but absent from the small side, None never matches.
    big_rows = [(i, "hot") for i in range(600)] + [(i, f"k{i % 40}") for i in range(600, 900)]
    big_rows += [(i, "wide") for i in range(900, 1000)] + [(i, "lost") for i in range(1000, 1100)]
    big_rows += [(i, None) for i in range(1100, 1120)]
    small_rows = [("hot", "a"), ("hot", "b")] + [(f"k{i}", "x") for i in range(40)]
    small_rows += [("wide", f"w{i}") for i in range(100)] + [(None, "n")]
    big = spark.createDataFrame(big_rows, "id int, key string")
    small = spark.createDataFrame(small_rows, "k string, v string")
    return big, small


def test_hot_keys(sides):
    big, _ = sides
    assert {r._hot_key for r in hot_keys(big, "key", 0.05).collect()} == {"hot", "wide", "lost"}


@pytest.mark.parametrize("share, per_key", [(0.05, 64), (0.05, 1000), (1.0, 64), (0.0001, 1)])
def test_same_rows_as_plain_join(sides, share, per_key):
    big, small = sides
    got = skew_split_join(big, small, "key", "k", hot_share=share, max_rows_per_key=per_key)
    want = big.join(small, big["key"] == small["k"], "inner")
    assert got.columns == want.columns
    assert multiset(got.collect()) == multiset(want.collect())


def test_hot_rows_are_not_shuffled(sides):
    big, small = sides
    plan = skew_split_join(big, small, "key", "k", hot_share=0.05)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_attribution_splits_hot_phones_without_adaptive_skew_handling(spark, data_root):
    import os
    from salesboard.operators.attribution import attribute_sales
    from salesboard.sources.tables import load_inputs
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    split = attribute_sales(inputs.payments, inputs.staff, split_hot=True)
    plain = attribute_sales(inputs.payments, inputs.staff, split_hot=False)
    assert multiset(split.collect()) == multiset(plain.collect())
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        plan = attribute_sales(inputs.payments, inputs.staff)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Union" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("share", [0.0001, 0.05, 1.0])
def test_same_rows_as_plain_left_join(sides, large_tables, share):
    big, small = sides
    got = spread_left_join(big, small, "key", "k", hot_share=share, pieces=7)
    want = big.join(small, big["key"] == small["k"], "left")
    assert got.columns == want.columns
    assert multiset(got.collect()) == multiset(want.collect())


@pytest.mark.parametrize("phone", ["11", None])
def test_one_phone_is_settled_by_many_tasks(spark, large_tables, phone):
    payments = payments_df(spark, [(n, "2025-04-15", phone, "X", "P1", "1") for n in range(2000)])
    per_task = settle(payments, golden_inputs(spark).staff).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in per_task.collect()) < 1000


def sorts_payments(df):
    """Whether a join sorts its rows, which holds all payments of a phone in one task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan
    return "SortMergeJoin" in plan


def test_attribution_does_not_sort_payments(spark, large_tables):
    inputs = golden_inputs(spark)
    assert not sorts_payments(attribute_sales(inputs.payments, inputs.staff))


def test_attributed_history_does_not_sort_payments(spark, large_tables):
    assert not sorts_payments(history.attributed_payments(golden_inputs(spark)))


def test_channel_sales_do_not_sort_payments(spark, large_tables, tmp_path):
    inputs = golden_inputs(spark)
    for name in ("payments", "staff", "rates"):
        getattr(inputs, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert not sorts_payments(in_channel_job(spark, str(tmp_path)))
