"""Views built on one reporting day: flash figures, rankings, pace and
month-on-month comparisons, attainment and commission statements.

They reuse the report operators.  Payments always meet the roster as
per-seller-phone sums, so the one agency account that carries a large share
of all payments never skews a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.config import ReportConfig, month_window
from salesboard.functions import scores as S
from salesboard.functions.dates import date_literal, in_days
from salesboard.functions.money import whole_amount
from salesboard.functions.text import fold
from salesboard.operators.attribution import agent_roster, channel_is, staff_sellers
from salesboard.operators.hierarchy import manager_rows, roster_fill, team_totals
from salesboard.operators.periods import ReportMonth, prior_bounds
from salesboard.operators.pricing import seller_sums
from salesboard.operators.ranking import rank_within
from salesboard.plans.reports import month_agent_totals, with_team_counts
from salesboard.sources.tables import Inputs


def manager_figures(inputs: Inputs, cfg: ReportConfig, preset: str = "manager") -> DataFrame:
    """Manager rows with team sums, headcount, new hires and active agents,
    before any director filter."""
    totals = month_agent_totals(inputs, cfg, preset)
    team = team_totals(manager_rows(inputs.staff, cfg.manager_marker), totals)
    return with_team_counts(team, inputs.staff, totals, cfg)


def manager_sales_attainment(inputs: Inputs, cfg: ReportConfig, preset: str = "director",
                             target: int | None = None) -> DataFrame:
    """Each manager's unweighted converted sales against the sales target,
    rounded to two places; NULL without converted sales."""
    target = target if target is not None else cfg.manager_targets.sales
    rows = manager_figures(inputs, cfg, preset)
    return rows.select(
        "code", "name", "converted_sales",
        S.sales_attainment(F.col("converted_sales"), target, 2).alias("attainment"),
    )


def manager_capped_score(inputs: Inputs, cfg: ReportConfig, preset: str = "director") -> DataFrame:
    """The capped KPI total per manager, rounded to two places; NULL when the
    team has no rated sale."""
    rows = manager_figures(inputs, cfg, preset)
    return rows.select(
        "code", "name", "director",
        S.capped_score(F.col("new_hires"), F.col("active_agents"), F.col("converted_sales"),
                       cfg.manager_targets, cfg.weights, digits=2).alias("capped_score"),
    )


def manager_leaderboard(manager_report: DataFrame) -> DataFrame:
    """Rank managers within each folded director by total KPI score; ties
    share a rank.  One director may head a large share of all teams, so the
    ranking never gathers a director's managers into one task."""
    rows = manager_report.select("director", "code", "name", "total_score")
    return rank_within(rows, fold("director"), "total_score").select(
        "director", "code", "name", "total_score", "rank"
    )


def inactive_agents(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Roster agents of the listed directors without a sale this month."""
    totals = month_agent_totals(inputs, cfg, "agent")
    filled = roster_fill(agent_roster(inputs.staff, cfg), totals)
    idle = filled.where(
        F.col("amount").isNull() & F.col("net_revenue").isNull() & F.col("converted_sales").isNull()
    )
    return idle.select("code", "name", "title", "manager", "director", "status", "started_at")


def top_agents_by_director(totals: DataFrame, k: int = 10) -> DataFrame:
    """The month's ``k`` best agents per folded director by converted sales.

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` per
    director inside each task before the shuffle, so a director heading a
    third of all teams still sends only ``k`` rows per task."""
    rows = totals.where(F.col("converted_sales").isNotNull() & F.col("director").isNotNull())
    rows = rows.withColumn("director_key", fold("director"))
    w = Window.partitionBy("director_key").orderBy(
        F.col("converted_sales").desc(), F.col("code").asc(), F.col("name").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "director_key", F.col("rank").cast("int").alias("rank"), "code", "name", "manager",
        "converted_sales", "amount",
    )


def agent_rank_in_team(totals: DataFrame) -> DataFrame:
    """Each selling agent's share of the team amount and rank in the team.

    Team sums are a grouped aggregate joined back and ranks come from
    ``rank_within``, so no team is ever gathered into a single task."""
    rows = totals.where(F.col("manager").isNotNull()).select("manager", "code", "name", "amount")
    sums = rows.groupBy(F.col("manager").alias("_team")).agg(F.sum("amount").alias("_team_amount"))
    rows = rows.join(sums, rows["manager"] == sums["_team"], "inner")
    share = F.try_divide(F.col("amount").cast("double"), F.nullif(F.col("_team_amount").cast("double"), F.lit(0.0)))
    ranked = rank_within(rows.withColumn("team_share", share), F.col("manager"), "amount")
    return ranked.select("manager", "code", "name", "amount", "team_share", "rank")


def today_flash(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Today's sales of the channel per (director, manager) as written on the
    seller's row: distinct sellers, payments and whole amount."""
    p = inputs.payments.where(in_days(F.col("paid_at"), cfg.as_of, cfg.as_of) & F.col("seller_phone").isNotNull())
    per_phone = p.groupBy("seller_phone").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(whole_amount("amount")).alias("today_amount")
    )
    s = staff_sellers(inputs.staff).where(channel_is(cfg.channel))
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    return joined.groupBy("director", "manager").agg(
        F.count_distinct("code").alias("sellers"),
        F.sum("payments").alias("payments"),
        F.sum("today_amount").cast("decimal(28,0)").alias("today_amount"),
    )


def director_daily_running_total(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Each director's daily whole amount through the month, every calendar
    day present, and the month-to-date running sum."""
    first, last = month_window(cfg.as_of)
    p = inputs.payments.where(
        in_days(F.col("paid_at"), first, last) & F.col("seller_phone").isNotNull() & F.col("amount").isNotNull()
    )
    per_phone = p.groupBy("seller_phone", F.col("paid_at").cast("date").alias("day")).agg(
        F.sum(whole_amount("amount")).alias("day_amount"), F.count(F.lit(1)).alias("n")
    )
    s = staff_sellers(inputs.staff).where(channel_is(cfg.channel))
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    daily = joined.groupBy(fold("director").alias("director_key"), "day").agg(
        F.sum("day_amount").alias("day_amount")
    )
    days = daily.select("director_key").distinct().withColumn(
        "day", F.explode(F.sequence(date_literal(first), date_literal(last)))
    )
    full = days.join(
        daily.withColumnRenamed("director_key", "_k").withColumnRenamed("day", "_d"),
        days["director_key"].eqNullSafe(F.col("_k")) & (days["day"] == F.col("_d")), "left",
    ).select("director_key", "day", F.coalesce("day_amount", F.lit(0)).cast("decimal(28,0)").alias("day_amount"))
    w = Window.partitionBy("director_key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("mtd_amount", F.sum("day_amount").over(w).cast("decimal(38,0)"))


def _per_phone_period_sums(payments: DataFrame, periods: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Raw amount per seller phone for each named day range."""
    cond = None
    for first, last in periods.values():
        c = in_days(F.col("paid_at"), first, last)
        cond = c if cond is None else cond | c
    p = payments.where(cond & F.col("seller_phone").isNotNull())
    return p.groupBy("seller_phone").agg(*[
        F.sum(F.when(in_days(F.col("paid_at"), a, b), F.col("amount"))).alias(name)
        for name, (a, b) in periods.items()
    ])


def month_end_pace(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Month-to-date amount per folded director against the same period of
    last month, with the growth ratio."""
    periods = {"mtd_amount": (cfg.as_of.replace(day=1), cfg.as_of)}
    bounds = prior_bounds(cfg.as_of, cfg.prev_month)
    if bounds is not None:
        periods["same_period_amount"] = (bounds[0], bounds[2])
    per_phone = _per_phone_period_sums(inputs.payments, periods)
    if bounds is None:
        per_phone = per_phone.withColumn("same_period_amount", F.lit(None).cast("decimal(30,2)"))
    s = inputs.staff.select("phone", "director").where(F.col("phone").isNotNull())
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    joined = joined.withColumn("director_key", fold("director")).where(F.col("director_key").isNotNull())
    out = joined.groupBy("director_key").agg(
        F.sum("mtd_amount").cast("decimal(30,2)").alias("mtd_amount"),
        F.sum("same_period_amount").cast("decimal(30,2)").alias("same_period_amount"),
    )
    growth = F.try_divide(F.col("mtd_amount").cast("double"),
                          F.nullif(F.col("same_period_amount").cast("double"), F.lit(0.0))) - F.lit(1.0)
    return out.withColumn("growth", growth)


def agent_month_over_month(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Each seller code's raw amount this month, last month and in the same
    period of last month."""
    first, last = month_window(cfg.as_of)
    periods = {"this_month": (first, last)}
    bounds = prior_bounds(cfg.as_of, cfg.prev_month)
    if bounds is not None:
        periods["prev_month"] = (bounds[0], bounds[1])
        periods["same_period"] = (bounds[0], bounds[2])
    per_phone = _per_phone_period_sums(inputs.payments, periods)
    for c in ("prev_month", "same_period"):
        if c not in per_phone.columns:
            per_phone = per_phone.withColumn(c, F.lit(None).cast("decimal(30,2)"))
    s = inputs.staff.select("phone", "code").where(F.col("phone").isNotNull())
    joined = per_phone.join(s, per_phone["seller_phone"] == s["phone"], "inner")
    out = joined.groupBy(F.trim("code").alias("code")).agg(
        *[F.sum(c).cast("decimal(30,2)").alias(c) for c in ("this_month", "prev_month", "same_period")]
    )
    return out.withColumn("change", (F.col("this_month") - F.col("prev_month")).cast("decimal(31,2)"))


def agent_commission_statement(inputs: Inputs, cfg: ReportConfig, month: dt.date | None = None,
                               preset: str = "agent") -> DataFrame:
    """Estimated commission per trimmed seller code for one month, with the
    net revenue of unrated sales that earn nothing shown apart."""
    period = ReportMonth(month or cfg.as_of)
    sums = seller_sums(inputs.payments, inputs.staff, inputs.rates, cfg.preset(preset), period,
                       staff_filter=channel_is(cfg.channel))
    return sums.groupBy(F.trim("code").alias("code")).agg(
        F.sum("lines").alias("lines"),
        F.sum("net_revenue").cast("decimal(28,0)").alias("net_revenue"),
        F.sum("est_bonus").cast("decimal(38,6)").alias("est_bonus"),
        F.coalesce(
            F.sum(F.when(F.col("bonus_rate").isNull(), F.col("net_revenue"))), F.lit(0)
        ).cast("decimal(28,0)").alias("unrated_net_revenue"),
    )


def unrated_sales(inputs: Inputs, cfg: ReportConfig) -> DataFrame:
    """Insurer and product combinations sold this month (channel lines)
    that no rates row prices, with their lines and whole amount."""
    first, last = month_window(cfg.as_of)
    p = inputs.payments.where(in_days(F.col("paid_at"), first, last) & F.col("seller_phone").isNotNull())
    sums = p.groupBy("seller_phone", "provider", "product").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(whole_amount("amount")).alias("amount")
    )
    s = staff_sellers(inputs.staff).where(channel_is(cfg.channel)).select("phone")
    lines = sums.join(s, sums["seller_phone"] == s["phone"], "inner")
    r = inputs.rates.select(fold("provider").alias("_pk"), fold("product").alias("_prk"))
    unrated = lines.join(r, (fold(lines["provider"]) == r["_pk"]) & (fold(lines["product"]) == r["_prk"]), "left_anti")
    return unrated.groupBy("provider", "product").agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(28,0)").alias("amount")
    )

