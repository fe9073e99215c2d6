"""Jobs that write: reruns replace their own output, logs survive replays."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesboard.operators.keyed_table import KeyedTable
from salesboard.operators.versions import CurrentPayments, latest_versions
from salesboard.plans import jobs
from salesboard.sources.tables import load_inputs
from tests.oracle import multiset


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_run_rerun_replaces_its_day(spark, sf):
    out = tempfile.mkdtemp(prefix="daily-")
    first = multiset(jobs.daily_report_run(spark, sf, output=out).collect())
    again = multiset(jobs.daily_report_run(spark, sf, output=out).collect())
    assert first == again
    other = jobs.daily_report_run(spark, sf, as_of=dt.date(2025, 5, 31), output=out).collect()
    assert {r.report for r in other} == {"detail", "agent", "manager", "director"}
    detail = spark.read.parquet(os.path.join(out, "detail"))
    assert detail.select("as_of").distinct().count() == 2
    assert "Số tiền thanh toán" in detail.columns


def test_priced_history_written_by_month(spark, sf):
    out = os.path.join(tempfile.mkdtemp(prefix="priced-"), "table")
    df = jobs.priced_sales_history(spark, sf, output=out)
    months = [p for p in os.listdir(out) if p.startswith("month=")]
    assert len(months) == df.select(F.trunc("paid_date", "month")).distinct().count()


def test_report_sort_orders_rows(spark, sf):
    rows = jobs.report_sort(spark, sf, output=os.path.join(tempfile.mkdtemp(prefix="sort-"), "out")).collect()
    keys = [(r.converted_sales is None, -(r.converted_sales or 0), r.code or "") for r in rows]
    assert keys == sorted(keys)


def test_current_payments_after_batches_and_replays(spark, sf):
    payments = load_inputs(spark, sf).payments
    once = latest_versions(payments)
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    bounds = payments.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cuts = [bounds[0] + (bounds[1] - bounds[0]) * share for share in (0.5, 0.9, 0.95)]
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("loaded_at")))
    for batch_id in (0, 1, 1, 0, 2, 3, 3):
        CurrentPayments(spark, path).load(payments.where(part == batch_id), batch_id)
    assert multiset(CurrentPayments(spark, path).read().collect()) == multiset(once.collect())
    assert once.where(F.col("versions") > 1).count() > 0
    CurrentPayments(spark, path).load(payments)
    assert multiset(CurrentPayments(spark, path).read().collect()) == multiset(once.collect())


def test_a_snapshot_holds_one_row_per_key(spark, tmp_path):
    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL("k bigint, n bigint"), merge, share=0.5)
    assert table.read().collect() == []
    batch = lambda low, high: spark.range(low, high).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    table.apply(batch(0, 100), 0)
    table.apply(batch(0, 30), 1)
    assert table.snapshots.current().row_count == 100 and table.snapshots.current().through == 0
    table.apply(batch(90, 120), 2)
    assert table.snapshots.current().row_count == 120 == table.snapshots.read().count()
    table.apply(batch(0, 30), 1)
    assert table.read().agg(F.sum("n")).first()[0] == 160


def test_latest_paid_date_probes_match_full_scan(spark, sf):
    payments = load_inputs(spark, sf).payments
    full = payments.agg(F.max(F.col("paid_at").cast("date"))).first()[0]
    for today in (dt.date(2025, 6, 30), dt.date(2025, 7, 2), dt.date(2031, 1, 1), dt.date(2024, 3, 1)):
        assert jobs.latest_paid_date(payments, today) == full


def test_command_line_runs_a_job(spark, sf, capsys):
    from salesboard.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "director")
    assert main(["director_report", sf, "--as-of", "2025-05-31", "--output", out, "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(out).count() == jobs.director_report(
        spark, sf, as_of=dt.date(2025, 5, 31)).count()
    with pytest.raises(Exception):
        main(["director_report", sf, "--output", out])
    assert main(["--list"]) == 0
    assert "daily_report_run" in capsys.readouterr().out


def test_command_line_report_parameters(spark, sf, tmp_path):
    from salesboard.__main__ import main
    director = jobs.director_report(spark, sf).orderBy("director").first().director
    out = str(tmp_path / "director")
    assert main(["director_report", sf, "--director", director, "--hired", "2024-01-01", "2025-06-30", "--output", out]) == 0
    window = (dt.date(2024, 1, 1), dt.date(2025, 6, 30))
    want = jobs.director_report(spark, sf, directors=(director,), hire_window=window)
    assert multiset(spark.read.parquet(out).collect()) == multiset(want.collect()) and want.count() == 1
    assert main(["agent_month_totals", os.path.join(os.path.dirname(sf), "sf0.01"), "--channel", "Elite", "--output", str(tmp_path / "elite")]) == 0
    channels = {r.channel for r in spark.read.parquet(str(tmp_path / "elite")).select("channel").distinct().collect()}
    assert channels and {c.strip().lower() for c in channels} == {"elite"}
    with pytest.raises(SystemExit):
        main(["conform_rates_table", sf, "--channel", "Elite"])
