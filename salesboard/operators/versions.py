"""Current versions of payments that are delivered several times.

The payments feed delivers corrections as new rows with the same
``payment_id`` and a later ``loaded_at``; exact repeats share both.  The
current version of a payment is its row with the greatest load time, so the
result never depends on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.operators.keyed_table import KeyedTable
from salesboard.sources.schemas import PAYMENTS

CURRENT_PAYMENTS = T.StructType([*PAYMENTS.fields, T.StructField("load_times", T.ArrayType(T.TimestampNTZType()))])


def latest_versions(rows: DataFrame, key: str = "payment_id", order: str = "loaded_at",
                    versions: str | None = "versions") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, and
    the number of distinct ``order`` values seen (repeats count once)."""
    cols = [c for c in rows.columns]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_latest")]
    if versions:
        aggs.append(F.size(F.collect_set(order)).cast("bigint").alias(versions))
    out = rows.groupBy(key).agg(*aggs)
    picked = [F.col(f"_latest.{c}").alias(c) for c in cols]
    return out.select(*picked, *([versions] if versions else []))


def merge_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each payment and all load times seen for it."""
    picked = F.max_by(F.struct(*PAYMENTS.names), "loaded_at").alias("latest")
    times = F.array_distinct(F.flatten(F.collect_set("load_times"))).alias("load_times")
    return rows.groupBy("payment_id").agg(picked, times).select("latest.*", "load_times")


class CurrentPayments:
    """A stored table of one row per payment id, merged from deliveries of the feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CURRENT_PAYMENTS, merge_versions)

    def load(self, delivered: DataFrame, batch_id: int | None = None) -> None:
        """Take in delivered rows; rows that were loaded before change nothing."""
        self.table.apply(delivered.select(*PAYMENTS.names, F.array("loaded_at").alias("load_times")), batch_id)

    def read(self) -> DataFrame:
        """The latest version of each payment, and ``versions``, the number of load times seen."""
        return self.table.read().withColumn("versions", F.size("load_times").cast("bigint")).drop("load_times")
