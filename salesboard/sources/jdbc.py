"""Copying tables out of the operational database in parallel ranges.

Spark's JDBC source splits a read into ``num_ranges`` queries over a range
column.  Its first range also takes rows whose column is NULL or below the
lower bound, and its last range takes everything at or above its start, so
no row is missed or read twice whatever the bounds; bounds only balance the
ranges.  The bounds are therefore read from the table itself (one small
``min``/``max`` query) right before the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.sources.schemas import PAYMENTS


def read_jdbc_table(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read one database table; ``options`` are Spark JDBC options
    (``user``, ``password``, ``driver``, ``fetchsize``, partitioning ...)."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).load()


def range_bounds(spark: SparkSession, url: str, table: str, column: str,
                 options: dict[str, str] | None = None) -> tuple[str, str] | None:
    """Smallest and largest non-NULL value of ``column`` as text, or None for
    an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc_table(spark, url, query, options).first()
    if row is None:
        return None
    values = {k.lower(): v for k, v in row.asDict().items()}
    if values["lo"] is None:
        return None
    return str(values["lo"]), str(values["hi"])


def read_in_ranges(spark: SparkSession, url: str, table: str, column: str, num_ranges: int,
                   options: dict[str, str] | None = None) -> DataFrame:
    """The whole table read by ``num_ranges`` parallel range queries on
    ``column`` (a number, date or timestamp column)."""
    options = dict(options or {})
    bounds = range_bounds(spark, url, table, column, options)
    if bounds is None or num_ranges <= 1:
        return read_jdbc_table(spark, url, table, options)
    lo, hi = bounds
    if lo == hi:
        return read_jdbc_table(spark, url, table, options)
    options.update({
        "partitionColumn": column, "lowerBound": lo, "upperBound": hi, "numPartitions": str(num_ranges),
    })
    return read_jdbc_table(spark, url, table, options)


def extract_payments(spark: SparkSession, url: str, output: str, num_ranges: int = 8,
                     column: str = "payment_id", table: str = "payments",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Copy the payments table into Parquet files under ``output``,
    unchanged and typed as declared; returns the written extract."""
    raw = read_in_ranges(spark, url, table, column, num_ranges, options)
    by_lower = {c.lower(): c for c in raw.columns}
    typed = raw.select(*[
        F.col(f"`{by_lower[f.name]}`").try_cast(f.dataType).alias(f.name) if f.name in by_lower
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in PAYMENTS.fields
    ])
    typed.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
