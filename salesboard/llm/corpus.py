"""Typed reads of the corpus tables.

Columns are declared, so a file that lacks a column gives NULLs for its own
rows only, and no schema is inferred from one of many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` (a file or a folder of files) in ``folder``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder.rstrip('/')}/{table}.parquet")
