"""Filtering, ordering and totalling any report, the way report readers
slice a grid: conditions on any column, ordering by chosen columns, footer
totals and group subtotals.  All of them run as distributed DataFrame
operations; nothing is fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = ("amount", "net_revenue", "converted_sales", "est_bonus")


def condition(spec: tuple) -> Column:
    """One filter condition.

    ``(column, "contains", text)`` ignores letter case; ``(column, "between",
    low, high)`` includes both ends; ``(column, "in", values)`` is exact
    equality; ``(column, "is_null")``.  A NULL value fails every condition
    but ``is_null``."""
    column, kind, *args = spec
    c = F.col(column)
    if kind == "contains":
        (text,) = args
        return F.coalesce(F.lower(c.cast("string")).contains(str(text).lower()), F.lit(False))
    if kind == "between":
        low, high = args
        return F.coalesce(c.between(F.lit(low), F.lit(high)), F.lit(False))
    if kind == "in":
        (values,) = args
        return F.coalesce(c.isin(list(values)), F.lit(False))
    if kind == "is_null":
        return c.isNull()
    raise ValueError(f"unknown filter kind {kind!r}")


def filter_report(df: DataFrame, *conditions: tuple) -> DataFrame:
    """Rows passing every condition, unchanged, repeats kept."""
    out = df
    for spec in conditions:
        out = out.where(condition(spec))
    return out


def sort_report(df: DataFrame, by: list[tuple[str, str]]) -> DataFrame:
    """Order by the columns in turn: ascending puts NULL first, descending
    puts NULL last; text orders by code point."""
    order = []
    for column, direction in by:
        if direction.lower().startswith("asc"):
            order.append(F.col(column).asc_nulls_first())
        elif direction.lower().startswith("desc"):
            order.append(F.col(column).desc_nulls_last())
        else:
            raise ValueError(f"unknown sort direction {direction!r}")
    return df.orderBy(*order)


def grand_total(df: DataFrame, measures=MONEY) -> DataFrame:
    """Exactly one row, also for empty input: the row count and the sums."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in measures])


def subtotals(df: DataFrame, by: list[str], measures=MONEY) -> DataFrame:
    """Totals per group of every prefix of ``by`` and overall.

    ``level`` counts the grouping columns rolled up: 0 for the finest groups,
    ``len(by)`` for the overall row.  Empty input gives no rows."""
    gid = F.grouping_id(*by)
    level = F.lit(0)
    for i in range(len(by)):
        level = level + F.when(gid >= F.lit((1 << (i + 1)) - 1), F.lit(1)).otherwise(F.lit(0))
    return df.rollup(*by).agg(
        level.cast("int").alias("level"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(m) for m in measures],
    ).select(*by, "level", "rows", *measures)
