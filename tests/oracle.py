"""Compare a Spark result with DuckDB running the job's reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("staff", "payments", "rates")


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def multiset(rows):
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sf_dir: str, sql: str):
    expected, cols = duck_rows(sf_dir, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"only in Spark: {extra}\nonly in DuckDB: {missing}"
        )
