"""The four daily sales reports.

* ``detail_report``   one row per sale of the month, priced;
* ``agent_report``    the agent roster with each agent's month totals;
* ``manager_report``  level-1 manager scorecard with an additive KPI score;
* ``director_report`` level-2 manager scorecard with a capped KPI score.

Each function returns a lazy DataFrame; nothing is collected.  Report levels
price products with their own tax preset unless ``cfg.tax_rules`` fixes one,
so net revenue need not reconcile across levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig, Targets
from salesboard.functions import scores as S
from salesboard.functions.text import fold
from salesboard.operators.attribution import agent_roster, attribute_sales, channel_is, has_director
from salesboard.operators.hierarchy import (
    active_agents, agent_totals, director_counts, director_sales, headcount_by_manager,
    manager_rows, prior_period_amounts_from, roster_fill, team_totals,
)
from salesboard.operators.periods import ReportMonth
from salesboard.operators.pricing import MonthSales, month_sales, price_lines, seller_sums_from
from salesboard.sources.tables import Inputs

DETAIL_COLUMNS = (
    "code", "name", "title", "channel", "paid_date", "product", "provider", "manager", "director",
    "sales_channel", "started_at", "insurance_type", "amount", "net_revenue", "converted_sales", "est_bonus",
)
AGENT_COLUMNS = (
    "code", "name", "title", "channel", "manager", "director",
    "amount", "converted_sales", "net_revenue", "today_amount", "est_bonus",
)
MANAGER_COLUMNS = (
    "code", "name", "title", "start_date", "director", "amount", "net_revenue", "converted_sales", "est_bonus",
    "today_amount", "hire_target", "active_target", "sales_target", "headcount", "new_hires", "active_agents",
    "sales_score", "recruit_score", "activity_score", "prev_month_amount", "same_period_amount", "total_score",
)
DIRECTOR_COLUMNS = (
    "director", "amount", "converted_sales", "net_revenue", "est_bonus", "prev_month_amount",
    "same_period_amount", "new_hires", "headcount", "active_agents", "hire_target", "active_target",
    "sales_target", "total_score",
)


def month_lines(inputs: Inputs, cfg: ReportConfig, preset: str = "agent") -> DataFrame:
    """The month's priced sales of the configured channel, one row per
    (payment, roster row, rates row)."""
    period = ReportMonth(cfg.as_of)
    payments = inputs.payments.where(period.paid_filter(F.col("paid_at")))
    staff = inputs.staff.where(channel_is(cfg.channel))
    attributed = attribute_sales(payments, staff)
    return price_lines(attributed, inputs.rates, cfg.preset(preset), cfg.as_of)


def detail_report(inputs: Inputs, cfg: ReportConfig, sales: MonthSales | None = None) -> DataFrame:
    """This month's sales of one staff channel, each attributed to its seller
    and priced with net revenue, estimated bonus and converted KPI sales."""
    return month_lines(inputs, cfg, "agent").select(*DETAIL_COLUMNS)


def report_month_sales(inputs: Inputs, cfg: ReportConfig) -> MonthSales:
    """The month's payments reduced once for every report level."""
    presets = None
    if cfg.tax_rules is not None:
        from salesboard.config import TAX_PRESETS
        presets = tuple({**TAX_PRESETS, cfg.tax_rules.name: cfg.tax_rules}.values())
    return month_sales(inputs.payments, inputs.rates, cfg.as_of, presets, cfg.prev_month)


def month_agent_totals(inputs: Inputs, cfg: ReportConfig, preset: str = "agent",
                       lines_col: str | None = None, sales: MonthSales | None = None) -> DataFrame:
    """One row per selling roster row of the channel with the month's sums
    of amount, converted sales, net revenue, today's amount and bonus."""
    sales = sales or report_month_sales(inputs, cfg)
    sums = seller_sums_from(sales, inputs.staff, cfg.preset(preset), staff_filter=channel_is(cfg.channel))
    return agent_totals(sums, lines_col=lines_col)


def agent_report(inputs: Inputs, cfg: ReportConfig, sales: MonthSales | None = None) -> DataFrame:
    """The agent roster of the listed directors with each agent's month
    totals; agents without sales keep NULL measures."""
    totals = month_agent_totals(inputs, cfg, "agent", sales=sales)
    return roster_fill(agent_roster(inputs.staff, cfg), totals).select(*AGENT_COLUMNS)


def with_team_counts(managers: DataFrame, staff: DataFrame, totals: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Attach headcount and new hires (managers nobody names exactly drop
    out) and active agents by folded name (0 when none)."""
    hc = headcount_by_manager(staff, cfg)
    rows = managers.join(hc, ["code", "name"], "inner")
    act = active_agents(totals, cfg.manager_marker).select("manager_key", "active_agents")
    rows = rows.join(act, fold(rows["name"]) == act["manager_key"], "left").drop("manager_key")
    return rows.withColumn("active_agents", F.coalesce("active_agents", F.lit(0).cast("bigint")))


def manager_counts(inputs: Inputs, cfg: ReportConfig, totals: DataFrame) -> DataFrame:
    """One row per distinct manager (code, name, title, start_date, director)
    with headcount, new hires and active agents; no director filter."""
    managers = manager_rows(inputs.staff, cfg.manager_marker).distinct()
    return with_team_counts(managers, inputs.staff, totals, cfg)


def with_targets(df: DataFrame, targets: Targets) -> DataFrame:
    """The three KPI targets as columns."""
    return df.withColumns({
        "hire_target": F.lit(targets.hires).cast("bigint"),
        "active_target": F.lit(targets.active).cast("bigint"),
        "sales_target": F.lit(targets.sales).cast("bigint"),
    })


def join_prior_periods(df: DataFrame, prior: DataFrame, name_col: str) -> DataFrame:
    """Add last month's two amounts by folded name."""
    p = prior.select(F.col("key").alias("_prior_key"), "prev_month_amount", "same_period_amount")
    return df.join(p, fold(df[name_col]) == p["_prior_key"], "left").drop("_prior_key")


def manager_scores(df: DataFrame, targets: Targets, cfg: ReportConfig) -> DataFrame:
    w = cfg.weights
    return df.withColumns({
        "sales_score": S.sales_score(F.col("converted_sales"), targets, w),
        "recruit_score": S.recruit_score(F.col("new_hires"), targets, w),
        "activity_score": S.activity_score(F.col("active_agents"), F.col("headcount"), targets, w),
    }).withColumn(
        "total_score", S.additive_score(F.col("sales_score"), F.col("recruit_score"), F.col("activity_score"))
    )


def manager_scorecard(inputs: Inputs, cfg: ReportConfig, preset: str = "manager",
                      sales: MonthSales | None = None) -> DataFrame:
    """Manager rows with team sums, counts, prior amounts and scores,
    before the director filter of the manager report."""
    sales = sales or report_month_sales(inputs, cfg)
    totals = month_agent_totals(inputs, cfg, preset, sales=sales)
    team = team_totals(manager_rows(inputs.staff, cfg.manager_marker), totals)
    rows = with_team_counts(team, inputs.staff, totals, cfg)
    rows = with_targets(rows, cfg.manager_targets)
    prior = prior_period_amounts_from(sales, inputs.staff, "manager")
    rows = join_prior_periods(rows, prior, "name")
    return manager_scores(rows, cfg.manager_targets, cfg)


def manager_report(inputs: Inputs, cfg: ReportConfig, sales: MonthSales | None = None) -> DataFrame:
    """Level-1 manager scorecard: team sales, headcount, new hires, active
    agents, last month's amounts and the additive KPI score."""
    rows = manager_scorecard(inputs, cfg, "manager", sales)
    return has_director(rows, cfg.no_director).select(*MANAGER_COLUMNS)


def director_report(inputs: Inputs, cfg: ReportConfig, sales: MonthSales | None = None) -> DataFrame:
    """Level-2 manager scorecard: sales of the director's agents, team counts
    from the director's managers, prior amounts and the capped KPI score.

    Money follows each seller's director field; counts follow each manager's.
    Only directors present on both sides appear."""
    sales = sales or report_month_sales(inputs, cfg)
    totals = month_agent_totals(inputs, cfg, "director", sales=sales)
    money = director_sales(totals, cfg.directors, cfg.no_director)
    counts = director_counts(manager_counts(inputs, cfg, totals))
    rows = money.join(counts, "director_key", "inner")
    prior = prior_period_amounts_from(sales, inputs.staff, "director")
    p = prior.select(F.col("key").alias("director_key"), "prev_month_amount", "same_period_amount")
    rows = rows.join(p, "director_key", "left")
    rows = with_targets(rows, cfg.director_targets)
    rows = rows.withColumn("total_score", S.capped_score(
        F.col("new_hires"), F.col("active_agents"), F.col("converted_sales"), cfg.director_targets, cfg.weights,
    ))
    return rows.select(
        "director",
        F.col("amount").cast("decimal(38,0)").alias("amount"),
        F.col("converted_sales").cast("decimal(38,6)").alias("converted_sales"),
        F.col("net_revenue").cast("decimal(38,0)").alias("net_revenue"),
        F.col("est_bonus").cast("decimal(38,6)").alias("est_bonus"),
        "prev_month_amount", "same_period_amount", "new_hires", "headcount", "active_agents",
        "hire_target", "active_target", "sales_target", "total_score",
    )

