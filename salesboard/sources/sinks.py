"""Writing reports and tables.

Reports are written with their readers' column headers.  Every job that
writes takes the output location as a parameter; without one it writes into
a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``), never into a machine-local temporary folder on a
cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.session import work_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the work folder."""
    return os.path.join(work_dir(spark), "runs", name, uuid.uuid4().hex)


def labelled(df: DataFrame, labels: dict[str, str] | None) -> DataFrame:
    """Rename columns to their headers; unlisted columns keep their name."""
    if not labels:
        return df
    return df.withColumnsRenamed({c: labels[c] for c in df.columns if c in labels})


def write_report(df: DataFrame, path: str, fmt: str = "parquet", labels: dict[str, str] | None = None,
                 partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a report.  With ``partition_by`` and ``mode="overwrite"`` only
    the partitions present in ``df`` are replaced, so rerunning a day
    rewrites that day and leaves other days alone."""
    writer = labelled(df, labels).write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      replace_partitions: bool = False) -> None:
    """Write a table with one folder per value of ``partition_by``.

    A new table is written to a path that does not exist yet.  With
    ``replace_partitions`` an existing table at ``path`` keeps its other
    partitions and only the partitions present in ``df`` are rewritten,
    which makes a rerun of the same partitions idempotent.

    Rows are first brought together by partition value, in pieces of the
    session's advisory partition size: a quiet month is one file, and a busy
    one is written by several tasks."""
    writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh folder under the shared work
    folder and return the table: later plans read the files instead of
    recomputing ``df``, and their lineage starts at the table, so a lost
    executor never recomputes what came before."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
