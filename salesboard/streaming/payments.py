"""Incremental jobs over the payments feed with Structured Streaming.

The feed is read as a file stream; the roster is a static table joined to
every micro-batch.  Progress lives in a checkpoint folder, so a stopped job
restarts where it left off, and every sink is idempotent per micro-batch, so
a batch replayed after a failure is written once:

* keyed results are merged into a ``KeyedTable`` under the batch id (a
  replayed batch changes nothing);
* row alerts go to Spark's file sink, whose commit log makes appends
  exactly-once.

Late rows are never dropped: every batch adds its totals to the stored ones of
their own month or day, whatever that is.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.money import whole_amount
from salesboard.functions.text import fold
from salesboard.operators.attribution import staff_sellers
from salesboard.operators.keyed_table import KeyedTable
from salesboard.operators.versions import CurrentPayments
from salesboard.sources.schemas import PAYMENTS


ALERTS = "payment_id bigint, seller_phone string, paid_at timestamp_ntz, amount decimal(20,2), loaded_at timestamp_ntz, reason string"


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")


def payments_stream(spark: SparkSession, location: str, file_glob: str = "payments*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The payments files under ``location`` as a stream, with the declared
    schema.  New files that match ``file_glob``, and new files in folders
    that match it, are picked up as they land."""
    reader = spark.readStream.schema(PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location}/{file_glob}")


def _run(writer, available_now: bool = True):
    """Start a streaming query; with ``available_now`` process what has
    arrived and stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def agent_month_totals(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Lines and whole amount of ``payments`` per (paid month, code, manager,
    director) of the seller's roster row.

    Payments are summed per phone before they meet the roster, so a phone
    with many payments is one row a month in the join."""
    month = F.trunc(F.col("paid_at").cast("date"), "month").alias("month")
    per_phone = payments.where("paid_at is not null").groupBy(F.col("seller_phone").alias("phone"), month).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(whole_amount("amount")).alias("amount"))
    sold = per_phone.join(staff_sellers(staff), "phone")
    return sold.groupBy("month", "code", "manager", "director").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))


def summed(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """A stored table whose last two columns, lines and amount, are summed by the others."""
    columns = T.StructType.fromDDL(schema)
    keys = columns.names[:-2]
    return KeyedTable(spark, path, columns, lambda rows: rows.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))


def month_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return summed(spark, paths.output, "month date, code string, manager string, director string, lines bigint, amount decimal(28,0)")


def run_agent_month_totals(spark: SparkSession, stream: DataFrame, staff: DataFrame, paths: StreamPaths,
                           available_now: bool = True):
    """Add each batch's totals to a table keyed by month, agent, manager and director."""
    table = month_table(spark, paths)
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, batch_id: table.apply(agent_month_totals(df, staff), batch_id, merged=True)))
    return _run(writer, available_now)


def read_agent_month_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current totals."""
    return month_table(spark, paths).read()


def daily_seller_totals(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Lines and raw amount of ``payments`` per (paid day, folded staff channel,
    seller code), summed per phone first; distinct sellers are counted when the board is read."""
    day = F.col("paid_at").cast("date").alias("paid_date")
    per_phone = payments.where("paid_at is not null").groupBy(F.col("seller_phone").alias("phone"), day).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    sold = per_phone.join(staff_sellers(staff).hint("shuffle_hash"), "phone")
    return sold.groupBy("paid_date", fold("channel").alias("channel_key"), "code").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))


def day_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return summed(spark, paths.output, "paid_date date, channel_key string, code string, lines bigint, amount decimal(30,2)")


def run_daily_channel_totals(spark: SparkSession, stream: DataFrame, staff: DataFrame, paths: StreamPaths,
                             available_now: bool = True):
    """Add each batch's totals to a table keyed by day, channel and seller."""
    table = day_table(spark, paths)
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, batch_id: table.apply(daily_seller_totals(df, staff), batch_id, merged=True)))
    return _run(writer, available_now)


def read_daily_channel_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current daily board per staff channel.

    The table has one row per day, channel and seller, so its rows with a code
    are the distinct sellers."""
    return day_table(spark, paths).read().groupBy("paid_date", "channel_key").agg(
        F.sum("lines").alias("lines"), F.count("code").alias("sellers"),
        F.sum("amount").cast("decimal(30,2)").alias("amount"),
    )


def run_payments_upsert(spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Merge every micro-batch of the feed into the stored current payments."""
    current = CurrentPayments(spark, paths.output)
    writer = (stream.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, batch_id: current.load(df, batch_id)))
    return _run(writer, available_now)


def read_payments_upsert(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per payment id: the version with the greatest load time."""
    return CurrentPayments(spark, paths.output).read().drop("versions")


def unattributed_alerts_stream(stream: DataFrame, staff: DataFrame) -> DataFrame:
    """Payments whose seller phone is NULL or on no roster row."""
    phones = staff.select(F.col("phone").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = stream.join(phones, stream["seller_phone"] == phones["_known"], "left")
    lost = joined.where(F.col("_known").isNull())
    return lost.select(
        "payment_id", "seller_phone", "paid_at", "amount", "loaded_at",
        F.when(F.col("seller_phone").isNull(), F.lit("null_phone")).otherwise(F.lit("unknown_phone")).alias("reason"),
    )


def run_unattributed_alerts(spark: SparkSession, stream: DataFrame, staff: DataFrame, paths: StreamPaths,
                            available_now: bool = True):
    """Append alerts to a file sink; its commit log keeps appends exactly-once."""
    alerts = unattributed_alerts_stream(stream, staff)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def read_unattributed_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(paths.output)
