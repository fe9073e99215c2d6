"""Building-block jobs: each runs one operator of the reports over the whole
source tables, so every step of the report chain can be inspected, tested
and reused on its own.

Each function takes ``(spark, source_dir)`` and the usual report parameters,
and reports as of the latest payment day when no ``as_of`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.config import MANAGER_TARGETS, ReportConfig, add_months
from salesboard.functions import scores as S
from salesboard.functions.dates import as_date, date_literal, previous_month_start, same_period_end
from salesboard.functions.money import format_amount, whole_amount
from salesboard.functions.text import fold, text_match, upper_trim
from salesboard.operators.attribution import (
    agent_roster, attribute_sales, has_director, in_channel, manager_roster, under_directors,
)
from salesboard.operators.hierarchy import (
    director_counts, director_sales, headcount_by_manager, manager_rows, team_totals,
)
from salesboard.operators.periods import current_month, previous_month, same_period
from salesboard.plans import reports
from salesboard.sources.schemas import LABELS, PAYMENTS
from salesboard.sources.tables import Inputs, conform, load_inputs, read_table

ATTRIBUTED = ("payment_id", "code", "name", "title", "channel", "manager", "director", "started_at",
              "paid_date", "product", "provider", "amount", "sales_channel", "insurance_type")


def _setup(spark: SparkSession, source_dir: str, as_of: dt.date | None, params) -> tuple[Inputs, ReportConfig]:
    from salesboard.plans.jobs import report_config
    inputs = load_inputs(spark, source_dir)
    return inputs, report_config(inputs, as_of, **params)


# ---------------------------------------------------------------- sources and sinks


def read_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments table read with its declared schema."""
    return read_table(spark, source_dir, "payments")


def conform_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw payments file conformed to the declared payments schema."""
    return conform(spark.read.option("mergeSchema", "true").parquet(f"{source_dir}/payments.parquet"), PAYMENTS)


def write_report_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     output: str | None = None, **params) -> DataFrame:
    """The agent report written with its readers' headers; returns the
    written report."""
    from salesboard.sources.sinks import run_folder, write_report
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    path = output or run_folder(spark, "write_report")
    write_report(reports.agent_report(inputs, cfg), path, "parquet", LABELS)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- filters


def in_channel_job(spark: SparkSession, source_dir: str, channel: str = "Core Agency") -> DataFrame:
    """Every attributed payment whose seller belongs to the channel."""
    inputs = load_inputs(spark, source_dir)
    return in_channel(attribute_sales(inputs.payments, inputs.staff), channel).select(*ATTRIBUTED)


def current_month_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Attributed payments (every channel) of the reporting month."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return current_month(attribute_sales(inputs.payments, inputs.staff), cfg.as_of).select(*ATTRIBUTED)


def previous_month_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Attributed payments (every channel) of the month before."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return previous_month(attribute_sales(inputs.payments, inputs.staff), cfg.as_of, cfg.prev_month).select(*ATTRIBUTED)


def same_period_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Attributed payments of last month up to the reporting day's number."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return same_period(attribute_sales(inputs.payments, inputs.staff), cfg.as_of, cfg.prev_month).select(*ATTRIBUTED)


def agent_roster_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Roster rows with an agent title (DSA, Agency, BDM_DV), every director."""
    cfg = ReportConfig(as_of=dt.date.today(), **params)
    return agent_roster(load_inputs(spark, source_dir).staff, cfg)


def manager_roster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows whose title marks a manager."""
    return manager_roster(load_inputs(spark, source_dir).staff)


def has_director_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager rows that have a director."""
    return has_director(manager_roster(load_inputs(spark, source_dir).staff))


def under_directors_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """This month's agent totals of sellers under a director (every
    director but none)."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return under_directors(reports.month_agent_totals(inputs, cfg, "agent"), cfg.directors, cfg.no_director)


# ---------------------------------------------------------------- pricing steps


def month_priced_lines(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       **params) -> DataFrame:
    """This month's priced lines of the channel with every pricing column."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    lines = reports.month_lines(inputs, cfg, "agent")
    return lines.select("payment_id", "code", "paid_date", "product", "provider", "amount", "net_revenue",
                        "today_amount", "bonus_rate", "conversion_rate", "est_bonus", "converted_sales")


def _line_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("payment_id", "code", "paid_date", "product", "provider", "amount", *cols)


def net_revenue_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Net revenue of each of this month's channel lines."""
    return _line_columns(month_priced_lines(spark, source_dir, **params), "net_revenue")


def today_amount_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Each of this month's channel lines with its amount if paid on the
    reporting day."""
    return _line_columns(month_priced_lines(spark, source_dir, **params), "today_amount")


def attach_rates_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """This month's channel lines with the rates found for them."""
    return _line_columns(month_priced_lines(spark, source_dir, **params), "bonus_rate", "conversion_rate")


def est_bonus_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Estimated commission of each of this month's channel lines."""
    return _line_columns(month_priced_lines(spark, source_dir, **params), "net_revenue", "est_bonus")


def converted_sales_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """KPI credit of each of this month's channel lines."""
    return _line_columns(month_priced_lines(spark, source_dir, **params), "net_revenue", "converted_sales")


# ---------------------------------------------------------------- hierarchy steps


def team_totals_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Team sums per manager row (exact names), manager tax preset."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = reports.month_agent_totals(inputs, cfg, "manager")
    return team_totals(manager_rows(inputs.staff, cfg.manager_marker), totals)


def join_team_members_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          **params) -> DataFrame:
    """Distinct manager rows that somebody names exactly, with headcount and
    new hires."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    managers = manager_rows(inputs.staff, cfg.manager_marker).distinct()
    return managers.join(headcount_by_manager(inputs.staff, cfg), ["code", "name"], "inner")


def join_team_sellers_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          **params) -> DataFrame:
    """Distinct manager rows with headcount, new hires and active agents."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.manager_counts(inputs, cfg, reports.month_agent_totals(inputs, cfg, "manager"))


def join_prior_periods_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                           **params) -> DataFrame:
    """Manager rows with last month's and same-period amounts."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    from salesboard.operators.hierarchy import prior_period_amounts
    managers = manager_rows(inputs.staff, cfg.manager_marker).distinct()
    prior = prior_period_amounts(inputs.payments, inputs.staff, cfg.as_of, "manager", cfg.prev_month)
    return reports.join_prior_periods(managers, prior, "name")


def with_targets_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Manager rows with their counts and the three manager KPI targets."""
    return reports.with_targets(join_team_members_job(spark, source_dir, as_of, **params), MANAGER_TARGETS)


def new_hires_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """New hires of the hire window per manager that somebody names."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return headcount_by_manager(inputs.staff, cfg).select("code", "name", "new_hires")


def prev_month_amount_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Last month's raw amount per folded manager name."""
    from salesboard.plans.jobs import prior_period_amounts_job
    return prior_period_amounts_job(spark, source_dir, **params).select("key", "name", "prev_month_amount")


def same_period_amount_job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Same-period-last-month raw amount per folded manager name."""
    from salesboard.plans.jobs import prior_period_amounts_job
    return prior_period_amounts_job(spark, source_dir, **params).select("key", "name", "same_period_amount")


def director_sales_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """This month's money per folded director of the sellers (director
    tax preset)."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = reports.month_agent_totals(inputs, cfg, "director")
    return director_sales(totals, cfg.directors, cfg.no_director)


def director_counts_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Team counts per folded director of the managers."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = reports.month_agent_totals(inputs, cfg, "director")
    return director_counts(reports.manager_counts(inputs, cfg, totals))


def join_director_counts_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                             **params) -> DataFrame:
    """Directors present on both the money side and the count side."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = reports.month_agent_totals(inputs, cfg, "director")
    money = director_sales(totals, cfg.directors, cfg.no_director)
    counts = director_counts(reports.manager_counts(inputs, cfg, totals))
    return money.join(counts, "director_key", "inner")


# ---------------------------------------------------------------- scores


def _manager_scores(spark, source_dir, as_of, params, *cols) -> DataFrame:
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.manager_report(inputs, cfg).select("code", "name", *cols)


def sales_score_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each manager's weighted sales score."""
    return _manager_scores(spark, source_dir, as_of, params, "converted_sales", "sales_score")


def recruit_score_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each manager's weighted hiring score."""
    return _manager_scores(spark, source_dir, as_of, params, "new_hires", "recruit_score")


def activity_score_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each manager's activity score."""
    return _manager_scores(spark, source_dir, as_of, params, "headcount", "active_agents", "activity_score")


def additive_score_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each manager's three scores and their NULL-as-0 total."""
    return _manager_scores(spark, source_dir, as_of, params, "sales_score", "recruit_score", "activity_score",
                           "total_score")


# ---------------------------------------------------------------- scalar expressions over the tables


def text_upper_trim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster titles and channels upper-cased without surrounding spaces."""
    staff = load_inputs(spark, source_dir).staff
    return staff.select("code", "title", upper_trim("title").alias("title_key"),
                        "channel", upper_trim("channel").alias("channel_key"))


def text_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product name sold with the raw text tests the tax rules build on:
    contains the civil liability phrase, ends with the motor damage phrase,
    contains the motor code."""
    from salesboard.config import CIVIL_LIABILITY, MOTOR_CODE, MOTOR_DAMAGE
    products = load_inputs(spark, source_dir).payments.select("product").distinct()
    p = F.col("product")
    return products.select(
        "product",
        text_match(p, "contains", CIVIL_LIABILITY).alias("civil_liability"),
        text_match(p, "endswith", MOTOR_DAMAGE).alias("motor_damage"),
        text_match(p, "contains", MOTOR_CODE).alias("motor_code"),
    )


def fold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every manager value on the roster with its folded key."""
    staff = load_inputs(spark, source_dir).staff
    return staff.select("manager").distinct().select("manager", fold("manager").alias("manager_key"))


def as_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment's day."""
    payments = load_inputs(spark, source_dir).payments
    return payments.select("payment_id", "paid_at", as_date("paid_at").alias("paid_date"))


def date_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day number of each payment."""
    payments = load_inputs(spark, source_dir).payments
    return payments.select(
        "payment_id", "paid_at", F.year("paid_at").alias("year"), F.month("paid_at").alias("month"),
        F.dayofmonth("paid_at").alias("day"),
    )


def report_date_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """The reporting calendar of a run: the reporting day (the latest payment
    day by default), its month, last month and the same-period cut."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    prev = previous_month_start(cfg.as_of, cfg.prev_month)
    row = inputs.payments.agg(F.count(F.lit(1)).alias("payments"))
    return row.select(
        date_literal(cfg.as_of).alias("as_of"),
        date_literal(cfg.month_start).alias("month_start"),
        date_literal(add_months(cfg.month_start, 1) - dt.timedelta(days=1)).alias("month_end"),
        (date_literal(prev) if prev else F.lit(None).cast("date")).alias("prev_month_start"),
        date_literal(same_period_end(cfg.as_of)).alias("same_period_end"),
        "payments",
    )


def whole_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment's amount rounded to whole units, half away from zero."""
    payments = load_inputs(spark, source_dir).payments
    return payments.select("payment_id", "amount", whole_amount("amount").alias("whole_amount"))


def format_amount_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, separator: str = ".",
                      **params) -> DataFrame:
    """The detail report's money columns as text with thousands separators,
    the way exported reports show them."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    detail = reports.detail_report(inputs, cfg)
    money = ("amount", "net_revenue", "converted_sales", "est_bonus")
    return detail.select("code", "paid_date", "product",
                         *[format_amount(m, separator).alias(m) for m in money])


def capped_parts_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Director totals with each capped part of the score and the capped
    total (NULL stays NULL)."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    t, w = cfg.director_targets, cfg.weights
    rows = reports.director_report(inputs, cfg)
    return rows.select(
        "director", "new_hires", "active_agents", "converted_sales",
        S.part(F.col("new_hires"), t.hires, w.hires).alias("hire_part"),
        S.part(F.col("active_agents"), t.active, w.activity).alias("active_part"),
        S.part(F.col("converted_sales"), t.sales, w.sales).alias("sales_part"),
        "total_score",
    )
