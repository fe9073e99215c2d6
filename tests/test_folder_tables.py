"""Tables stored as folders of files, and days that lose their rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.plans import jobs
from salesboard.sources.schemas import PAYMENTS
from salesboard.sources.tables import read_table
from salesboard.streaming.payments import payments_stream


def two_file_payments(spark, data_root, folder):
    """The payments table as a folder whose first file has no sales_channel."""
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "payments.parquet"))
    halves = [source.where(F.col("payment_id") % 2 == i).coalesce(1) for i in (0, 1)]
    halves[0].drop("sales_channel").write.parquet(f"{folder}/payments.parquet")
    halves[1].write.mode("append").parquet(f"{folder}/payments.parquet")
    return source, halves[1]


def test_every_column_of_a_folder_table_is_read(spark, data_root, tmp_path):
    source, second = two_file_payments(spark, data_root, tmp_path)
    found = read_table(spark, str(tmp_path), "payments")
    assert found.count() == source.count()
    assert found.where("sales_channel is not null").count() == second.where("sales_channel is not null").count() > 0


def test_a_stream_reads_folder_tables(spark, data_root, tmp_path):
    source, _ = two_file_payments(spark, data_root, tmp_path / "feed")
    stream = payments_stream(spark, str(tmp_path / "feed")).writeStream.format("parquet").trigger(availableNow=True)
    stream.option("checkpointLocation", str(tmp_path / "progress")).start(str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == source.count()


def test_a_rerun_replaces_a_day_that_lost_its_payments(spark, data_root, tmp_path):
    folder, output, day = os.path.join(data_root, "sf0.001"), str(tmp_path / "reports"), dt.date(2025, 5, 31)
    before = {r.report: r.row_count for r in jobs.daily_report_run(spark, folder, as_of=day, output=output).collect()}
    for name in ("staff", "rates"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{folder}/payments.parquet").where("paid_at < '2025-05-01'").write.parquet(str(tmp_path / "payments.parquet"))
    after = {r.report: r.row_count for r in jobs.daily_report_run(spark, str(tmp_path), as_of=day, output=output).collect()}
    detail = next(name for name in before if "detail" in name)
    assert before[detail] > 0 and after[detail] == 0


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_files_that_store_a_column_under_other_types(spark, tmp_path, fmt):
    """Made-up amounts as decimals, as text (one of them unreadable) and as whole numbers."""
    path = str(tmp_path / "the feed" / f"payments.{fmt}")
    typed = spark.range(40).selectExpr("id payment_id", "cast(id + 0.5 as decimal(20,2)) amount", "'11' seller_phone")
    text = spark.range(40, 80).selectExpr("id payment_id", "if(id = 50, '12abc', string(id)) amount")
    whole = spark.range(80, 90).selectExpr("int(id) payment_id", "id amount")
    for part in (typed.repartition(3), text.repartition(4), whole.coalesce(1), typed.coalesce(1)):
        part.write.mode("append").format(fmt).save(path)
    found = read_table(spark, str(tmp_path / "the feed"), "payments", fmt)
    assert found.schema == PAYMENTS
    rows = sorted((r.payment_id, r.amount, r.seller_phone) for r in found.where("payment_id <> 50").collect())
    once = [(i, Decimal(i) + Decimal("0.5"), "11") for i in range(40)]
    assert rows == sorted([*once, *once, *((i, Decimal(i), None) for i in range(51, 90)), *((i, Decimal(i), None) for i in range(40, 50))], key=lambda r: r[:2])
    assert [r.amount for r in found.where("payment_id = 50").collect()] == [None]
