"""Whole-history jobs: the attributed and priced fact tables, monthly
roll-ups, and the manager and director scorecards recomputed for every month
of the feed.

Monthly jobs never loop over months on the driver.  Every month is computed
in the same plan, with ``month`` as one more grouping key; the month list
itself (bounded by the calendar span of the feed) only expands the manager
roster so that managers without sales in a month still get their row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.functions import scores as S
from salesboard.functions.dates import date_literal, month_starts, ts_literal
from salesboard.functions.money import net_revenue, whole_amount
from salesboard.functions.text import fold
from salesboard.operators.attribution import attribute_sales, channel_is, is_manager_title, staff_sellers
from salesboard.operators.hierarchy import (
    active_agents, agent_totals, counted_agent, director_counts, director_sales, manager_rows, team_totals,
)
from salesboard.operators.periods import EveryMonth
from salesboard.operators.pricing import FeedSales, feed_sales, monthly_seller_sums_from, price_lines, seller_sums
from salesboard.sources.tables import Inputs

SINCE = dt.date(2000, 1, 1)

ATTRIBUTED_COLUMNS = (
    "payment_id", "code", "name", "title", "channel", "manager", "director", "started_at", "paid_date",
    "product", "provider", "amount", "sales_channel", "insurance_type",
)
PRICED_COLUMNS = (
    "payment_id", "code", "channel", "manager", "director", "paid_date", "product", "provider",
    "amount", "net_revenue", "est_bonus", "converted_sales",
)


def attributed_payments(inputs: Inputs) -> DataFrame:
    """Every payment of the feed's history attributed to each roster row
    with the seller's phone; raw amounts, no channel or date filter."""
    return attribute_sales(inputs.payments, inputs.staff).select(*ATTRIBUTED_COLUMNS)


def priced_sales_history(inputs: Inputs, preset: str = "agent") -> DataFrame:
    """Every attributed sale with a payment day, priced once under one tax
    preset; filtering it to a month and channel gives the detail report."""
    attributed = attribute_sales(inputs.payments.where(F.col("paid_at").isNotNull()), inputs.staff)
    return price_lines(attributed, inputs.rates, preset).select(*PRICED_COLUMNS)


def month_range(payments: DataFrame, since: dt.date = SINCE) -> list[dt.date]:
    """First days of every month from the earliest to the latest payment
    month on or after ``since`` (one small aggregate)."""
    row = payments.where(F.col("paid_at") >= ts_literal(since)).agg(
        F.min(F.col("paid_at").cast("date")).alias("lo"), F.max(F.col("paid_at").cast("date")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return []
    return month_starts(row["lo"], row["hi"])


def history_sales(inputs: Inputs, since: dt.date = SINCE) -> FeedSales:
    """The feed reduced once per phone, insurer, product and month."""
    return feed_sales(inputs.payments, inputs.rates, since)


def months_of(sales: FeedSales) -> list[dt.date]:
    """First days of every month from the earliest to the latest month of
    the reduced feed (one small aggregate)."""
    row = sales.sums.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    return month_starts(row["lo"], row["hi"])


def monthly_seller_totals(inputs: Inputs, channel: str, preset: str, since: dt.date = SINCE,
                          lines: bool = False, sales: FeedSales | None = None) -> DataFrame:
    """Agent totals for every month: one row per (month, seller roster row).

    With ``sales`` (the reduced feed, built with the same ``since``) the
    payments history is not read again."""
    if sales is not None:
        sums = monthly_seller_sums_from(sales, inputs.staff, preset, staff_filter=channel_is(channel))
    else:
        sums = seller_sums(inputs.payments, inputs.staff, inputs.rates, preset, EveryMonth(since),
                           staff_filter=channel_is(channel))
    return agent_totals(sums, keys=("month",), lines_col="lines" if lines else None)


def monthly_agent_totals(inputs: Inputs, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Agent totals of every month of the feed, with the number of lines."""
    totals = monthly_seller_totals(inputs, channel, preset, since=dt.date(1, 1, 1), lines=True)
    return totals.select(
        "month", "code", "name", "title", "channel", "started_at", "manager", "director", "lines",
        "amount", "net_revenue", "converted_sales", "est_bonus",
    )


def channel_month_summary(inputs: Inputs) -> DataFrame:
    """Monthly lines, distinct sellers and raw amount per folded staff
    channel and upper-cased sale channel, over the whole feed."""
    p = inputs.payments.where(F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull())
    per_phone = p.groupBy(
        "seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("month"),
        F.upper("sales_channel").alias("sale_channel"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    s = staff_sellers(inputs.staff)
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    return joined.groupBy("month", fold("channel").alias("staff_channel"), "sale_channel").agg(
        F.sum("n").alias("lines"), F.count_distinct("code").alias("sellers"),
        F.sum("amount").cast("decimal(30,2)").alias("amount"),
    )


def product_provider_month_mix(inputs: Inputs, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Monthly sales mix per folded insurer and product: lines, rated lines,
    amount, net revenue, bonus and converted sales."""
    sums = seller_sums(inputs.payments, inputs.staff, inputs.rates, preset, EveryMonth(dt.date(1, 1, 1)),
                       staff_filter=channel_is(channel))
    return sums.groupBy("month", fold("provider").alias("provider_key"), fold("product").alias("product_key")).agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("conversion_rate").isNotNull(), F.col("lines"))), F.lit(0)).alias("rated_lines"),
        F.sum("amount").cast("decimal(28,0)").alias("amount"),
        F.sum("net_revenue").cast("decimal(28,0)").alias("net_revenue"),
        F.sum("est_bonus").cast("decimal(38,6)").alias("est_bonus"),
        F.sum("converted_sales").cast("decimal(38,6)").alias("converted_sales"),
    )


def tax_preset_reconciliation(inputs: Inputs, channel: str = "Core Agency") -> DataFrame:
    """Monthly net revenue of the channel's sales under each report level's
    tax preset, so the disagreement between levels is visible."""
    p = inputs.payments.where(
        F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull() & F.col("amount").isNotNull()
    )
    p = p.select(
        "seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("month"),
        whole_amount("amount").alias("amount"), fold("product").alias("product_key"),
    ).where(F.col("amount").isNotNull())
    per_phone = p.groupBy("seller_phone", "month").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(net_revenue(F.col("amount"), F.col("product_key"), preset)).alias(f"net_{preset}")
          for preset in ("agent", "manager", "director")],
    )
    s = staff_sellers(inputs.staff).where(channel_is(channel))
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    return joined.groupBy("month").agg(
        F.sum("n").alias("lines"),
        *[F.sum(f"net_{p}").cast("decimal(28,0)").alias(f"net_{p}") for p in ("agent", "manager", "director")],
    )


def late_payment_audit(payments: DataFrame) -> DataFrame:
    """Per paid month: rows, rows loaded in a later month than paid, their
    amount and the longest delay in days."""
    paid = F.col("paid_at").cast("date")
    loaded = F.col("loaded_at").cast("date")
    late = F.trunc(loaded, "month") > F.trunc(paid, "month")
    p = payments.where(F.col("paid_at").isNotNull())
    return p.groupBy(F.trunc(paid, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.sum(F.when(late, F.col("amount"))).cast("decimal(30,2)").alias("late_amount"),
        F.max(F.when(late, F.datediff(loaded, paid))).cast("int").alias("max_delay_days"),
    )


def hire_cohort_activity(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """For each hiring month, how many counted hires sold (any channel) in
    each later month."""
    hires = inputs.staff.where(F.col("started_at").isNotNull() & counted_agent(cfg)).select(
        F.trim("code").alias("hire"), F.trunc(F.col("started_at").cast("date"), "month").alias("cohort")
    ).distinct()
    sizes = hires.groupBy("cohort").agg(F.count(F.lit(1)).alias("hires"))
    p = inputs.payments.where(F.col("paid_at").isNotNull() & F.col("seller_phone").isNotNull())
    phone_months = p.select("seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("month")).distinct()
    s = inputs.staff.select("phone", F.trim("code").alias("seller")).where(F.col("phone").isNotNull())
    sold = phone_months.join(s, phone_months["seller_phone"] == s["phone"], "inner").select("seller", "month").distinct()
    active = hires.join(sold, hires["hire"] == sold["seller"], "inner").where(F.col("month") >= F.col("cohort"))
    counts = active.groupBy("cohort", "month").agg(F.count_distinct("hire").alias("active"))
    return counts.join(sizes, "cohort", "inner").select("cohort", "month", "hires", "active")


# ---------------------------------------------------------------- monthly scorecards


def _months_frame(df: DataFrame, months: list[dt.date]) -> DataFrame:
    """Repeat each row once per month in ``months`` (a short calendar list)."""
    return df.withColumn("month", F.explode(F.array(*[date_literal(m) for m in months])))


def _monthly_manager_rows(inputs: Inputs, cfg: ReportConfig, totals: DataFrame, months: list[dt.date],
                          with_team: bool) -> DataFrame:
    """Manager rows per month with counts; team sums when ``with_team``."""
    staff = inputs.staff
    managers = manager_rows(staff, cfg.manager_marker)
    if with_team:
        rows = team_totals(_months_frame(managers, months), totals, keys=("month",))
    else:
        rows = _months_frame(managers.distinct(), months)
    counted = counted_agent(cfg)
    named = staff.where(F.col("manager").isNotNull())
    headcount = named.groupBy("manager").agg(F.count_distinct(F.when(counted, F.col("code"))).alias("headcount"))
    hc = staff.where(is_manager_title(cfg.manager_marker)).select("code", "name").distinct()
    hc = hc.join(headcount, hc["name"] == headcount["manager"], "inner").select("code", "name", "headcount")
    rows = rows.join(hc, ["code", "name"], "inner")
    hires = named.where(counted & F.col("started_at").isNotNull()).groupBy(
        F.col("manager").alias("_hm"), F.trunc(F.col("started_at").cast("date"), "month").alias("_hmonth")
    ).agg(F.count_distinct("code").alias("new_hires"))
    rows = rows.join(hires, (rows["name"] == hires["_hm"]) & (rows["month"] == hires["_hmonth"]), "left")
    rows = rows.drop("_hm", "_hmonth").withColumn("new_hires", F.coalesce("new_hires", F.lit(0).cast("bigint")))
    act = active_agents(totals, cfg.manager_marker, keys=("month",)).select(
        F.col("month").alias("_am"), "manager_key", "active_agents"
    )
    rows = rows.join(act, (fold(rows["name"]) == act["manager_key"]) & (rows["month"] == act["_am"]), "left")
    rows = rows.drop("_am", "manager_key")
    return rows.withColumn("active_agents", F.coalesce("active_agents", F.lit(0).cast("bigint")))


def monthly_prior_amounts(inputs: Inputs, level: str, since: dt.date = SINCE,
                          sales: FeedSales | None = None) -> DataFrame:
    """Raw amount of every month per folded manager or director name, keyed
    by the month that reports it as "last month"."""
    if sales is not None:
        per_phone = sales.sums.groupBy("seller_phone", F.col("month").alias("paid_month")).agg(
            F.sum("raw_amount").alias("amount")
        )
    else:
        p = inputs.payments.where((F.col("paid_at") >= ts_literal(since)) & F.col("seller_phone").isNotNull())
        per_phone = p.groupBy("seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("paid_month")).agg(
            F.sum("amount").alias("amount")
        )
    s = inputs.staff.select("phone", level).where(F.col("phone").isNotNull())
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    joined = joined.withColumn("key", fold(level)).where(F.col("key").isNotNull())
    return joined.groupBy(F.add_months("paid_month", 1).alias("report_month"), "key").agg(
        F.sum("amount").cast("decimal(30,2)").alias("prev_month_amount")
    )


def monthly_manager_scorecards(inputs: Inputs, cfg: ReportConfig, months: list[dt.date],
                               sales: FeedSales | None = None) -> DataFrame:
    """The manager report as of the last day of every month in ``months``,
    with that month as hire window and the current roster."""
    if not months:  # no payments: no rows, with the report's columns
        return monthly_manager_scorecards(inputs, cfg, [SINCE], sales).where(F.lit(False))
    totals = monthly_seller_totals(inputs, cfg.channel, cfg.preset("manager"), sales=sales)
    rows = _monthly_manager_rows(inputs, cfg, totals, months, with_team=True)
    prior = monthly_prior_amounts(inputs, "manager", sales=sales)
    rows = rows.join(prior, (rows["month"] == prior["report_month"]) & (fold(rows["name"]) == prior["key"]), "left")
    rows = rows.where(F.col("director").isNotNull() & (F.col("director") != F.lit(cfg.no_director)))
    t, w = cfg.manager_targets, cfg.weights
    total = S.additive_score(
        S.sales_score(F.col("converted_sales"), t, w),
        S.recruit_score(F.col("new_hires"), t, w),
        S.activity_score(F.col("active_agents"), F.col("headcount"), t, w),
    )
    return rows.select(
        "month", "code", "name", "director", "converted_sales", "headcount", "new_hires", "active_agents",
        "prev_month_amount", total.alias("total_score"),
    )


def monthly_director_scorecards(inputs: Inputs, cfg: ReportConfig, months: list[dt.date],
                                sales: FeedSales | None = None) -> DataFrame:
    """The director report as of the last day of every month in ``months``."""
    if not months:
        months = [dt.date(2000, 1, 1)]
    totals = monthly_seller_totals(inputs, cfg.channel, cfg.preset("director"), sales=sales)
    sales = director_sales(totals, cfg.directors, cfg.no_director, keys=("month",))
    managers = _monthly_manager_rows(inputs, cfg, totals, months, with_team=False)
    counts = director_counts(managers, keys=("month",))
    rows = sales.join(counts, ["month", "director_key"], "inner")
    score = S.capped_score(F.col("new_hires"), F.col("active_agents"), F.col("converted_sales"),
                           cfg.director_targets, cfg.weights)
    return rows.select(
        "month", "director", F.col("amount").cast("decimal(38,0)").alias("amount"),
        F.col("converted_sales").cast("decimal(38,6)").alias("converted_sales"),
        "headcount", "new_hires", "active_agents", score.alias("total_score"),
    )


def monthly_active_share(scorecards: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per manager and month: active sellers against counted headcount, and
    the activity score they earn."""
    rows = scorecards.select("month", "code", "name", "headcount", "active_agents").distinct()
    return rows.select(
        "month", "code", "name", "headcount", "active_agents",
        S.activity_share(F.col("active_agents"), F.col("headcount")).alias("share"),
        S.activity_score(F.col("active_agents"), F.col("headcount"), cfg.manager_targets, cfg.weights)
        .alias("activity_score"),
    )



def agent_tenure_productivity(inputs: Inputs, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Sales by tenure: for each number of whole months between an agent's
    start month and the paid month, the selling agents (trimmed codes), their
    converted sales and the converted sales per selling agent.  Shows how long
    new agents take to reach a productive level.  Sellers without a start
    date are left out; sales dated before the start month show as negative
    tenure."""
    totals = monthly_seller_totals(inputs, channel, preset, since=dt.date(1, 1, 1))
    rows = totals.where(F.col("started_at").isNotNull()).withColumn(
        "tenure_months",
        F.months_between(F.col("month"), F.trunc(F.col("started_at").cast("date"), "month")).cast("int"),
    )
    out = rows.groupBy("tenure_months").agg(
        F.count_distinct(F.trim("code")).alias("agents"),
        F.sum("converted_sales").cast("decimal(38,6)").alias("converted_sales"),
        F.sum("amount").cast("decimal(38,0)").alias("amount"),
    )
    per_agent = F.try_divide(F.col("converted_sales").cast("double"), F.col("agents").cast("double"))
    return out.withColumn("converted_per_agent", per_agent)


def rates_coverage_history(inputs: Inputs, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Per paid month and folded insurer: net revenue of the channel's sales,
    the part with no commission rate, and that part's share, to track gaps
    in the rate lookup over time."""
    sums = seller_sums(inputs.payments, inputs.staff, inputs.rates, preset, EveryMonth(dt.date(1, 1, 1)),
                       staff_filter=channel_is(channel))
    out = sums.groupBy("month", fold("provider").alias("provider_key")).agg(
        F.sum("lines").alias("lines"),
        F.sum("net_revenue").cast("decimal(28,0)").alias("net_revenue"),
        F.coalesce(F.sum(F.when(F.col("bonus_rate").isNull(), F.col("net_revenue"))),
                   F.lit(0)).cast("decimal(28,0)").alias("unrated_net_revenue"),
    )
    share = F.try_divide(F.col("unrated_net_revenue").cast("double"),
                         F.nullif(F.col("net_revenue").cast("double"), F.lit(0.0)))
    return out.withColumn("unrated_share", share)
