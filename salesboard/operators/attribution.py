"""Attributing payments to the people who sold them.

A payment belongs to every roster row whose phone equals the payment's
seller phone as exact text.  Nothing is deduplicated: repeated payments and
shared phones multiply rows, as the reports have always counted them.

One seller phone (a large agency account) carries a tenth of all payments.
Row-level attribution hashes the roster and streams the payments past it, so
a task holds its part of the roster and never that phone's payments.  It
relies on adaptive execution to split that phone's oversized join partition
across tasks; where the session has that switched off, it splits the heavy
phones off itself and joins their payments in place against a broadcast of
their roster rows (see ``skew_split_join``).  Jobs that
only need sums reduce payments per phone first and never meet the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.functions.text import fold, fold_all, fold_text
from salesboard.operators.joins import skew_split_join

SELLER_COLUMNS = ("code", "name", "title", "channel", "manager", "director", "started_at")
SELLER_KEYS = ("code", "name", "title", "channel", "started_at", "manager", "director")


def staff_sellers(staff: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Roster columns a sale carries, keyed by phone."""
    return staff.select("phone", *SELLER_COLUMNS, *extra).where(F.col("phone").isNotNull())


def runtime_splits_skew(spark) -> bool:
    """Whether adaptive execution will split skewed join partitions."""
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def attribute_sales(payments: DataFrame, staff: DataFrame, extra: tuple[str, ...] = (),
                    split_hot: bool | None = None) -> DataFrame:
    """Every (payment, roster row) pair with equal phone; unknown sellers drop.

    Keeps ``paid_at`` so that later period filters still reach the scan.
    ``sales_channel`` is upper-cased, ``paid_date`` is the payment's day and
    ``amount`` stays raw.  ``split_hot`` joins the heaviest phones by
    broadcast; by default it is used only when the session's adaptive
    execution does not split skewed partitions itself."""
    p = payments.select(
        "payment_id", "paid_at", "seller_phone", "product", "provider", "amount",
        "sales_channel", "insurance_type",
    )
    s = staff_sellers(staff, extra)
    if split_hot is None:
        split_hot = not runtime_splits_skew(payments.sparkSession)
    if split_hot:
        joined = skew_split_join(p, s, "seller_phone", "phone")
    else:
        joined = p.join(s.hint("shuffle_hash"), p["seller_phone"] == s["phone"], "inner")
    return joined.select(
        "payment_id", *SELLER_COLUMNS, *extra, "paid_at",
        F.col("paid_at").cast("date").alias("paid_date"),
        "product", "provider", "amount",
        F.upper("sales_channel").alias("sales_channel"),
        "insurance_type",
    )


def channel_is(channel: str) -> Column:
    """Roster channel equals ``channel`` up to case and accents."""
    return fold("channel") == F.lit(fold_text(channel))


def in_channel(attributed: DataFrame, channel: str) -> DataFrame:
    """Sales whose seller belongs to ``channel``."""
    return attributed.where(channel_is(channel))


def agent_roster(staff: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Roster rows with an agent title under the listed directors."""
    cond = fold("title").isin(fold_all(cfg.roster_titles))
    if cfg.directors is not None:
        cond = cond & fold("director").isin(fold_all(cfg.directors))
    return staff.where(cond)


def is_manager_title(marker: str = "BDM") -> Column:
    """Title marks a level-1 manager (it contains the marker, any case)."""
    return F.upper("title").contains(marker.upper())


def manager_roster(staff: DataFrame, marker: str = "BDM") -> DataFrame:
    """Roster rows whose title contains the manager marker."""
    return staff.where(is_manager_title(marker))


def has_director(df: DataFrame, sentinel: str = "0") -> DataFrame:
    """Rows with a director other than the ``sentinel`` for none."""
    return df.where(F.col("director").isNotNull() & (F.col("director") != F.lit(sentinel)))


def under_directors(df: DataFrame, directors: tuple[str, ...] | None, sentinel: str = "0") -> DataFrame:
    """Rows of the listed directors; ``None`` lists every director."""
    if directors is None:
        return has_director(df, sentinel)
    return df.where(fold("director").isin(fold_all(directors)))
