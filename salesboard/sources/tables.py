"""Reading the three sources with their declared schemas.

``conform`` is the single place where source values get their types: every
declared column is ``try_cast`` to its type, so a value that cannot be read
becomes NULL instead of failing the job, and a missing column becomes an
all-NULL column.  When the file already carries the declared type the cast is
removed by the optimizer, so filter pushdown and column pruning still reach
the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.text import fold
from salesboard.sources.schemas import PAYMENTS, RATES, SCHEMAS, STAFF


def conform(df: DataFrame, schema: T.StructType, labels: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns under their declared names and types.

    ``labels`` maps a declared name to the source column name when they
    differ (for instance Vietnamese headers of an export)."""
    labels = labels or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        src = labels.get(f.name, f.name)
        if src in present:
            cols.append(F.col(f"`{src}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, labels: dict[str, str] | None = None) -> DataFrame:
    """Read source table ``name`` (``staff``, ``payments`` or ``rates``).

    ``fmt`` is ``parquet``, ``orc``, ``csv``, ``json`` or ``jdbc``.  File
    formats read ``{location}/{name}.{fmt}``; ``jdbc`` reads table ``name``
    from the database URL ``location``.  Text formats are read as text and
    typed by ``conform``, so nothing is inferred."""
    schema = SCHEMAS[name]
    options = dict(options or {})
    if fmt == "jdbc":
        from salesboard.sources.jdbc import read_jdbc_table
        raw = read_jdbc_table(spark, location, options.pop("dbtable", name), options)
    elif fmt in ("csv", "json"):
        reader = spark.read.options(**options)
        if fmt == "json" and labels:
            reader = reader.schema(", ".join(f"`{labels.get(c, c)}` string" for c in schema.names))
        elif not labels:
            reader = reader.schema(_text_schema(schema))
        if fmt == "csv":
            reader = reader.option("header", options.get("header", "true"))
        raw = reader.format(fmt).load(os.path.join(location, f"{name}.{fmt}"))
    else:
        path = os.path.join(location, f"{name}.{fmt}")
        parts = [conform(part, schema, labels) for part in read_folder(spark, path, fmt, options)]
        return reduce(DataFrame.unionByName, parts)
    return conform(raw, schema, labels)


def read_folder(spark: SparkSession, path: str, fmt: str, options: dict[str, str]) -> list[DataFrame]:
    """The files under ``path`` with the columns of every file, not of one: a
    file that lacks a column gives NULLs for its own rows only.

    Usually that is one DataFrame.  Where files store a column under types that
    do not go together, files next to each other in time are read together as
    far as their types allow, since types change when the writer does."""
    reader = spark.read.option("mergeSchema", "true").options(**options).format(fmt)

    def together(files: list[str]) -> list[DataFrame]:
        try:
            return [reader.load(files)]
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        if files == [path]:
            metadata = spark.read.options(**options).format(fmt).load(path).select("_metadata.file_path", "_metadata.file_modification_time")
            files = [unquote(row.file_path) for row in metadata.distinct().orderBy("file_modification_time", "file_path").collect()]
            reader.option("basePath", path)
        half = len(files) // 2
        return together(files[:half]) + together(files[half:])

    return together([path])


def conform_staff(staff: DataFrame) -> DataFrame:
    """The roster typed: nine columns, every row kept, text untouched."""
    return conform(staff, STAFF)


def conform_payments(payments: DataFrame) -> DataFrame:
    """The payments feed typed, with ``paid_date`` after ``paid_at``."""
    typed = conform(payments, PAYMENTS)
    cols = []
    for c in typed.columns:
        cols.append(F.col(c))
        if c == "paid_at":
            cols.append(F.col("paid_at").cast("date").alias("paid_date"))
    return typed.select(*cols)


def conform_rates(rates: DataFrame) -> DataFrame:
    """The commission lookup typed, with the folded keys that lookups join on."""
    typed = conform(rates, RATES)
    return typed.withColumns({"provider_key": fold("provider"), "product_key": fold("product")})


@dataclass(frozen=True)
class Inputs:
    """The three typed sources of the reports."""

    staff: DataFrame
    payments: DataFrame
    rates: DataFrame


def load_inputs(spark: SparkSession, location: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> Inputs:
    return Inputs(
        staff=read_table(spark, location, "staff", fmt, options),
        payments=read_table(spark, location, "payments", fmt, options),
        rates=read_table(spark, location, "rates", fmt, options),
    )
