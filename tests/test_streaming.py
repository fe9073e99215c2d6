"""Streaming jobs: stop, new files, restart and replay give the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from salesboard.operators.keyed_table import KeyedTable
from salesboard.sources.schemas import PAYMENTS
from salesboard.sources.tables import read_table
from salesboard.streaming import payments as sp
from tests.fixtures import golden_inputs
from tests.oracle import multiset


@pytest.fixture(scope="module")
def feed_parts(data_root):
    """The sf0.001 payments cut into four files by load time."""
    table = pq.read_table(os.path.join(data_root, "sf0.001", "payments.parquet")).sort_by("loaded_at")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    return [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def land(folder, parts, start):
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(folder, f"payments-{i:03d}.parquet"))


JOBS = {
    "totals": (sp.run_agent_month_totals, sp.read_agent_month_totals, True),
    "board": (sp.run_daily_channel_totals, sp.read_daily_channel_totals, True),
    "upsert": (sp.run_payments_upsert, sp.read_payments_upsert, False),
    "alerts": (sp.run_unattributed_alerts, sp.read_unattributed_alerts, True),
}


def batch_answer(spark, kind, payments, staff):
    from pyspark.sql import functions as F
    from salesboard.operators.versions import latest_versions
    if kind == "upsert":
        return latest_versions(payments).drop("versions")
    if kind == "alerts":
        return sp.unattributed_alerts_stream(payments, staff)
    if kind == "totals":
        return sp.agent_month_totals(payments, staff).withColumn("amount", F.col("amount").cast("decimal(28,0)"))
    rows = sp.daily_seller_totals(payments, staff)
    return rows.groupBy("paid_date", "channel_key").agg(
        F.sum("lines").alias("lines"), F.count_distinct("code").alias("sellers"),
        F.sum("amount").cast("decimal(30,2)").alias("amount"))


@pytest.mark.parametrize("kind", sorted(JOBS))
def test_restart_and_replay(spark, data_root, feed_parts, kind):
    run, read, with_staff = JOBS[kind]
    staff = read_table(spark, os.path.join(data_root, "sf0.001"), "staff")
    feed = tempfile.mkdtemp(prefix="feed-")
    paths = sp.StreamPaths(tempfile.mkdtemp(prefix="stream-"))

    def go():
        stream = sp.payments_stream(spark, feed, max_files_per_trigger=1)
        if with_staff:
            run(spark, stream, staff, paths)
        else:
            run(spark, stream, paths)

    land(feed, feed_parts[:2], 0)
    go()
    land(feed, feed_parts[2:], 2)
    go()
    first = multiset(read(spark, paths).collect())
    go()
    assert multiset(read(spark, paths).collect()) == first
    payments = spark.read.parquet(feed)
    want = batch_answer(spark, kind, payments, staff)
    got = read(spark, paths)
    assert list(got.columns) == list(want.columns)
    assert first == multiset(want.collect())


@pytest.mark.parametrize("kind", sorted(JOBS))
def test_a_feed_without_rows(spark, data_root, tmp_path, kind):
    run, read, with_staff = JOBS[kind]
    staff = read_table(spark, os.path.join(data_root, "sf0.001"), "staff")
    (tmp_path / "feed").mkdir()
    paths = sp.StreamPaths(str(tmp_path / "stream"))
    for empty_file in (False, True):
        if empty_file:
            spark.createDataFrame([], PAYMENTS).write.parquet(str(tmp_path / "feed" / "payments.parquet"))
        stream = sp.payments_stream(spark, str(tmp_path / "feed"))
        run(spark, stream, *([staff] if with_staff else []), paths)
        found = read(spark, paths)
        assert found.collect() == []
        assert found.columns == batch_answer(spark, kind, spark.createDataFrame([], PAYMENTS), staff).columns


@pytest.mark.parametrize("kind", ["board", "totals"])
def test_a_batch_is_grouped_once(spark, tmp_path, monkeypatch, kind):
    run, read, _ = JOBS[kind]
    inputs, grouped_again, merged = golden_inputs(spark), [], KeyedTable._merged
    monkeypatch.setattr(KeyedTable, "_merged", lambda table, rows: grouped_again.append(rows) or merged(table, rows))
    inputs.payments.write.parquet(str(tmp_path / "feed" / "payments.parquet"))
    paths = sp.StreamPaths(str(tmp_path / "stream"))
    run(spark, sp.payments_stream(spark, str(tmp_path / "feed")), inputs.staff, paths)
    assert not grouped_again
    assert multiset(read(spark, paths).collect()) == multiset(
        batch_answer(spark, kind, inputs.payments, inputs.staff).collect())
