"""Reporting periods as row filters and grouping keys.

A report is computed either for one month (``ReportMonth``: the month of an
``as_of`` day) or for every month of the feed at once (``EveryMonth``), in
which case each month is reported as of its last day.  Both give the same
three things to the operators: a filter on the payment time that the scan can
use, the extra grouping columns that keep months apart, and the test for
"paid on the reporting day".
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.config import add_months, month_window
from salesboard.functions.dates import date_literal, in_days, previous_month_start, same_period_end, ts_literal


@dataclass(frozen=True)
class ReportMonth:
    """The calendar month of ``as_of``, days after ``as_of`` included."""

    as_of: dt.date

    keys: tuple[str, ...] = ()

    def paid_filter(self, paid_at: Column) -> Column:
        first, last = month_window(self.as_of)
        return in_days(paid_at, first, last)

    def with_keys(self, df: DataFrame, paid_date: str = "paid_date") -> DataFrame:
        return df

    def is_today(self, paid_date: Column) -> Column:
        return paid_date == date_literal(self.as_of)


@dataclass(frozen=True)
class EveryMonth:
    """Every month of the feed from ``since`` on, each as of its last day.

    Adds a ``month`` column (first day of the month) to group by."""

    since: dt.date = dt.date(2000, 1, 1)

    keys: tuple[str, ...] = ("month",)

    def paid_filter(self, paid_at: Column) -> Column:
        return paid_at >= ts_literal(self.since)

    def with_keys(self, df: DataFrame, paid_date: str = "paid_date") -> DataFrame:
        return df.withColumn("month", F.trunc(F.col(paid_date), "month"))

    def is_today(self, paid_date: Column) -> Column:
        return paid_date == F.last_day(paid_date)


def current_month(attributed: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows paid in ``as_of``'s calendar month, days after ``as_of`` included."""
    first, last = month_window(as_of)
    return attributed.where(in_days(F.col("paid_at"), first, last))


def previous_month(attributed: DataFrame, as_of: dt.date, mode: str = "calendar") -> DataFrame:
    """Rows paid in the month before ``as_of``'s month."""
    start = previous_month_start(as_of, mode)
    if start is None:
        return attributed.where(F.lit(False))
    return attributed.where(in_days(F.col("paid_at"), start, as_of.replace(day=1) - dt.timedelta(days=1)))


def same_period(attributed: DataFrame, as_of: dt.date, mode: str = "calendar") -> DataFrame:
    """Rows of last month up to ``as_of``'s day number, clamped to month end."""
    start = previous_month_start(as_of, mode)
    if start is None:
        return attributed.where(F.lit(False))
    return attributed.where(in_days(F.col("paid_at"), start, same_period_end(as_of)))


def prior_bounds(as_of: dt.date, mode: str = "calendar") -> tuple[dt.date, dt.date, dt.date] | None:
    """(first day of last month, last day of last month, last day of the same
    period), or None when there is no previous month."""
    start = previous_month_start(as_of, mode)
    if start is None:
        return None
    return start, add_months(start, 1) - dt.timedelta(days=1), same_period_end(as_of)
