"""Pricing sales: whole amounts, net revenue, commission and KPI credit.

Three plans compute the same figures at different grains:

* ``price_lines`` prices every attributed sale row by row, for the reports
  that show single sales.
* ``seller_sums`` sums each seller phone's payments per insurer, product and
  period keys before attributing and pricing them, for views that group by
  insurer or product.
* ``month_sales`` and ``feed_sales`` price each payment in place (rates
  attach through ``rate_sums``, a per-key summary of row counts and rate
  sums) and reduce a month, or the whole feed per month, to one row per
  seller phone and distinct rates, under every tax preset at once.  The
  reports and monthly jobs read these reductions.

All three agree exactly: net revenue is rounded per payment before any sum,
and rates multiply it without rounding, so sums distribute over the roster
and rates joins.  The seller phone carrying a large share of all payments
collapses to a few rows in the map-side partial aggregate, so no join after
the reduction sees the skew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import TAX_PRESETS, TaxPreset, month_window, tax_preset
from salesboard.functions.dates import in_days, ts_literal
from salesboard.functions.money import net_revenue, whole_amount
from salesboard.functions.text import fold
from salesboard.operators.attribution import staff_sellers
from salesboard.operators.periods import prior_bounds

def rate_lookup(rates: DataFrame) -> DataFrame:
    """Rates keyed by folded insurer and product.  The lookup holds one row
    per insurer and product pair and stays far below the broadcast threshold,
    so the planner's size check broadcasts it; should it ever grow past that,
    the same plan becomes a shuffle join."""
    return rates.select(
        fold("provider").alias("rate_provider_key"),
        fold("product").alias("rate_product_key"),
        "bonus_rate", "conversion_rate",
    )


def attach_rates(lines: DataFrame, rates: DataFrame, product_key: str | None = None) -> DataFrame:
    """Left-join every rates row with equal folded insurer and product.

    Lines without a rate keep NULL rates; repeated rates rows multiply lines.
    ``product_key`` names a column already holding ``fold(product)``."""
    r = rate_lookup(rates)
    pkey = lines[product_key] if product_key else fold(lines["product"])
    cond = (fold(lines["provider"]) == r["rate_provider_key"]) & (pkey == r["rate_product_key"])
    return lines.join(r, cond, "left").drop("rate_provider_key", "rate_product_key")


def with_measures(lines: DataFrame, net: str = "net_revenue") -> DataFrame:
    """Commission and KPI credit of priced lines, unrounded."""
    return lines.withColumns({
        "est_bonus": F.col("bonus_rate") * F.col(net),
        "converted_sales": F.col("conversion_rate") * F.col(net),
    })


def price_lines(attributed: DataFrame, rates: DataFrame, preset: str | TaxPreset,
                as_of: dt.date | None = None) -> DataFrame:
    """Price attributed sales one by one.

    ``amount`` becomes the whole amount, ``net_revenue`` removes tax by the
    preset's rules, rates attach by folded insurer and product, and
    ``est_bonus``/``converted_sales`` follow.  With ``as_of`` given,
    ``today_amount`` is the amount of lines paid that day."""
    lines = attributed.withColumns({"amount": whole_amount("amount"), "_product_key": fold("product")})
    lines = lines.withColumn("net_revenue", net_revenue(F.col("amount"), F.col("_product_key"), preset))
    lines = attach_rates(lines, rates, product_key="_product_key").drop("_product_key")
    lines = with_measures(lines)
    if as_of is not None:
        lines = lines.withColumn(
            "today_amount", F.when(F.col("paid_date") == F.lit(as_of.isoformat()).cast("date"), F.col("amount"))
        )
    return lines


def phone_product_sums(payments: DataFrame, preset: str | TaxPreset, period) -> DataFrame:
    """Per seller phone, insurer, product and period keys: the sums of whole
    amount, net revenue and today's amount, and the number of payments.

    ``period`` supplies the scan filter, the period keys and the "today"
    test (see ``salesboard.operators.periods``)."""
    p = payments.where(period.paid_filter(F.col("paid_at")) & F.col("seller_phone").isNotNull())
    p = p.select(
        "seller_phone", "provider", "product",
        F.col("paid_at").cast("date").alias("paid_date"),
        whole_amount("amount").alias("amount"),
    )
    p = period.with_keys(p)
    p = p.withColumn("net_revenue", net_revenue(F.col("amount"), fold("product"), preset))
    return p.groupBy("seller_phone", "provider", "product", *period.keys).agg(
        F.sum("amount").alias("amount"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum(F.when(period.is_today(F.col("paid_date")), F.col("amount"))).alias("today_amount"),
        F.count(F.lit(1)).alias("lines"),
    )


def seller_sums(payments: DataFrame, staff: DataFrame, rates: DataFrame, preset: str | TaxPreset,
                period, staff_filter=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Priced sums per roster row, insurer, product and period keys.

    Equals grouping ``price_lines`` output by those columns.  ``staff_filter``
    restricts the roster side (for example to one channel) before the join."""
    sums = phone_product_sums(payments, preset, period)
    s = staff_sellers(staff, extra)
    if staff_filter is not None:
        s = s.where(staff_filter)
    joined = sums.join(s, sums["seller_phone"] == s["phone"], "inner").drop("phone")
    priced = attach_rates(joined, rates)
    return with_measures(priced)


def rate_sums(rates: DataFrame) -> DataFrame:
    """Per folded insurer and product: the number of rates rows and the sum
    of each rate.  Joining a payment to this summary gives exactly what
    joining it to every matching rates row and summing gives: the rows
    multiply its amount and lines, and ``sum(rate_i * net) = sum(rate_i) *
    net`` holds exactly in decimal arithmetic."""
    return rates.groupBy(fold("provider").alias("rate_provider_key"), fold("product").alias("rate_product_key")).agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.sum("bonus_rate").alias("bonus_rate_sum"),
        F.sum("conversion_rate").alias("conversion_rate_sum"),
    )


def rated_payments(payments: DataFrame, rates: DataFrame, presets: tuple[TaxPreset, ...]) -> DataFrame:
    """Each payment with its whole amount (``whole``), its rates through
    ``rate_sums`` (``rate_rows`` is 1 and the rate sums NULL when no rates
    row matches) and its net revenue under every preset (``net_*``)."""
    p = payments.withColumns({
        "whole": whole_amount("amount"),
        "_product_key": fold("product"),
        "_provider_key": fold("provider"),
    })
    r = rate_sums(rates)
    cond = (p["_provider_key"] == r["rate_provider_key"]) & (p["_product_key"] == r["rate_product_key"])
    joined = p.join(r, cond, "left").drop("rate_provider_key", "rate_product_key")
    joined = joined.withColumn("rate_rows", F.coalesce("rate_rows", F.lit(1)).cast("decimal(10,0)"))
    return joined.withColumns({
        f"net_{preset.name}": net_revenue(F.col("whole"), F.col("_product_key"), preset) for preset in presets
    })


RATE_GROUP = ("rate_rows", "bonus_rate_sum", "conversion_rate_sum")


def _line_sums(this, today, presets: tuple[TaxPreset, ...]) -> list:
    """Sums over payments sharing a seller (and month) and the same rates."""
    aggs = [
        F.sum(F.when(this, F.col("whole"))).alias("_whole"),
        F.sum(F.when(this & today, F.col("whole"))).alias("_today"),
        F.count(F.when(this, 1)).alias("_payments"),
    ]
    aggs += [F.sum(F.when(this, F.col(f"net_{pr.name}"))).alias(f"_net_{pr.name}") for pr in presets]
    return aggs


def _priced_columns(presets: tuple[TaxPreset, ...]) -> list:
    """Measures of a group of payments with the same rates: the rates rows
    multiply amount, lines and net revenue, and the rate sums price the net
    revenue (``sum(rate_i * net) = sum(rate_i) * net`` exactly)."""
    k = F.col("rate_rows")
    cols = [
        (F.col("_whole") * k).alias("amount"),
        (F.col("_today") * k).alias("today_amount"),
        (F.col("_payments") * k).cast("bigint").alias("lines"),
    ]
    for pr in presets:
        net = F.col(f"_net_{pr.name}")
        cols += [
            (net * k).alias(f"net_{pr.name}"),
            (F.col("bonus_rate_sum") * net).alias(f"bonus_{pr.name}"),
            (F.col("conversion_rate_sum") * net).alias(f"conv_{pr.name}"),
        ]
    return cols


@dataclass(frozen=True)
class MonthSales:
    """The report month's payments reduced once, per seller phone and rates,
    for every report level.

    ``sums`` holds this month's whole amount, today's amount and priced lines
    (repeated rates rows multiply them, as in the reports) and, per tax
    preset, net revenue, commission and KPI credit; plus last month's raw
    amount, same-period amount and number of payments.  It comes from a
    single scan of two months of the feed and has one row per seller phone
    and distinct rates, so every report of the month reads a table the size
    of the sales force."""

    sums: DataFrame
    as_of: dt.date
    presets: tuple[str, ...]

    def column(self, measure: str, preset: str | TaxPreset) -> str:
        name = tax_preset(preset).name
        if name not in self.presets:
            raise ValueError(f"sales were reduced without tax preset {name!r}")
        return f"{measure}_{name}"


def month_sales(payments: DataFrame, rates: DataFrame, as_of: dt.date,
                presets: tuple[TaxPreset, ...] | None = None, mode: str = "calendar") -> MonthSales:
    """Reduce last month and ``as_of``'s month of the feed per seller phone
    (see ``MonthSales``)."""
    presets = presets or tuple(TAX_PRESETS.values())
    first, last = month_window(as_of)
    bounds = prior_bounds(as_of, mode)
    lo = bounds[0] if bounds else first
    p = payments.where(in_days(F.col("paid_at"), lo, last) & F.col("seller_phone").isNotNull())
    p = rated_payments(p.select("seller_phone", "provider", "product", "paid_at", "amount"), rates, presets)
    this = F.col("paid_at") >= ts_literal(first)
    aggs = _line_sums(this, in_days(F.col("paid_at"), as_of, as_of), presets)
    if bounds is not None:
        # Last month's figures count each payment once, whatever its rates.
        prev = ~this
        same = prev & (F.col("paid_at") < ts_literal(bounds[2] + dt.timedelta(days=1)))
        aggs += [
            F.sum(F.when(prev, F.col("amount"))).alias("prev_month_amount"),
            F.sum(F.when(same, F.col("amount"))).alias("same_period_amount"),
            F.count(F.when(prev, 1)).alias("prev_lines"),
        ]
    else:
        aggs += [
            F.sum(F.lit(None).cast("decimal(20,2)")).alias("prev_month_amount"),
            F.sum(F.lit(None).cast("decimal(20,2)")).alias("same_period_amount"),
            F.lit(0).cast("bigint").alias("prev_lines"),
        ]
    grouped = p.groupBy("seller_phone", *RATE_GROUP).agg(*aggs)
    sums = grouped.select("seller_phone", *_priced_columns(presets),
                          "prev_month_amount", "same_period_amount", "prev_lines")
    return MonthSales(sums, as_of, tuple(pr.name for pr in presets))


def _seller_rows(sums: DataFrame, staff: DataFrame, staff_filter) -> DataFrame:
    s = staff_sellers(staff)
    if staff_filter is not None:
        s = s.where(staff_filter)
    return sums.join(s, sums["seller_phone"] == s["phone"], "inner").drop("phone")


def seller_sums_from(sales: MonthSales, staff: DataFrame, preset: str | TaxPreset, staff_filter=None) -> DataFrame:
    """The month's priced sums per roster row with the seller's phone,
    under one tax preset."""
    sums = sales.sums.where(F.col("lines") > 0).select(
        "seller_phone", "amount", "today_amount", "lines",
        F.col(sales.column("net", preset)).alias("net_revenue"),
        F.col(sales.column("bonus", preset)).alias("est_bonus"),
        F.col(sales.column("conv", preset)).alias("converted_sales"),
    )
    return _seller_rows(sums, staff, staff_filter)


@dataclass(frozen=True)
class FeedSales:
    """The whole feed reduced once per seller phone, paid month and rates: whole
    amount, amount paid on the month's last day and priced lines (multiplied
    by repeated rates rows), per preset net revenue, commission and KPI
    credit, and the raw amount counting each payment once.  Monthly jobs read
    it instead of rescanning the payments history."""

    sums: DataFrame
    presets: tuple[str, ...]

    def column(self, measure: str, preset: str | TaxPreset) -> str:
        name = tax_preset(preset).name
        if name not in self.presets:
            raise ValueError(f"sales were reduced without tax preset {name!r}")
        return f"{measure}_{name}"


def feed_sales(payments: DataFrame, rates: DataFrame, since: dt.date,
               presets: tuple[TaxPreset, ...] | None = None) -> FeedSales:
    """Reduce every payment paid on or after ``since`` (see ``FeedSales``).

    Payments without a phone stay, so that their months count; the roster join drops them."""
    presets = presets or tuple(TAX_PRESETS.values())
    p = payments.where(F.col("paid_at") >= ts_literal(since))
    p = p.select("seller_phone", "provider", "product", "amount", F.col("paid_at").cast("date").alias("paid_date"))
    p = rated_payments(p, rates, presets).withColumn("month", F.trunc("paid_date", "month"))
    aggs = _line_sums(F.lit(True), F.col("paid_date") == F.last_day("paid_date"), presets)
    aggs.append(F.sum("amount").alias("raw_amount"))
    grouped = p.groupBy("seller_phone", "month", *RATE_GROUP).agg(*aggs)
    sums = grouped.select("seller_phone", "month", *_priced_columns(presets), "raw_amount")
    return FeedSales(sums, tuple(pr.name for pr in presets))


def monthly_seller_sums_from(sales: FeedSales, staff: DataFrame, preset: str | TaxPreset,
                             staff_filter=None) -> DataFrame:
    """Priced monthly sums per roster row with the seller's phone, under one
    tax preset."""
    sums = sales.sums.select(
        "seller_phone", "month", "amount", "today_amount", "lines",
        F.col(sales.column("net", preset)).alias("net_revenue"),
        F.col(sales.column("bonus", preset)).alias("est_bonus"),
        F.col(sales.column("conv", preset)).alias("converted_sales"),
    )
    return _seller_rows(sums, staff, staff_filter)
