"""Calendar helpers.

Reporting periods are whole calendar days.  Filters on the payment time are
written as half-open timestamp ranges with constant bounds, which Catalyst
folds and pushes into the Parquet scan; wrapping the column in ``year`` or
``month`` would leave only ``IsNotNull`` at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesboard.config import add_months


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a timestamp without time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def in_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """True when the date of ``ts`` lies in [first, last], both included."""
    return (ts >= ts_literal(first)) & (ts < ts_literal(last + dt.timedelta(days=1)))


def as_date(col: Column | str) -> Column:
    """Calendar date of a timestamp or text; malformed values become NULL."""
    if isinstance(col, str):
        col = F.col(col)
    return col.try_cast("date")


def report_date(as_of: dt.date | None = None) -> Column:
    """The reporting day: ``as_of`` when given, else today's date."""
    return date_literal(as_of) if as_of is not None else F.current_date()


def previous_month_start(as_of: dt.date, mode: str = "calendar") -> dt.date | None:
    """First day of the month before ``as_of``'s month.

    ``mode="same_year"`` keeps the year, so January has no previous month
    (``None``)."""
    first = as_of.replace(day=1)
    if mode == "same_year" and first.month == 1:
        return None
    return add_months(first, -1)


def same_period_end(as_of: dt.date) -> dt.date:
    """Last day of the same period one month earlier: the same day number,
    clamped to the end of that month."""
    return add_months(as_of, -1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first``'s month to ``last``'s month."""
    out, cur = [], first.replace(day=1)
    while cur <= last:
        out.append(cur)
        cur = add_months(cur, 1)
    return out
