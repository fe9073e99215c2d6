"""Runnable jobs: each takes a Spark session and the folder holding the
source tables, and returns the job's result as a lazy DataFrame.

Parameters default to what the daily schedule uses.  When no reporting day is
given, the jobs report as of the latest payment day in the feed (one
aggregate over the payment time column), so a rerun over the same feed
reports the same day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace as _replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.operators import explore
from salesboard.operators.hierarchy import active_agents, headcount_by_manager, prior_period_amounts
from salesboard.plans import corrections, diagnostics, history, reports, views
from salesboard.sources.tables import Inputs, conform_payments, conform_rates, conform_staff, load_inputs, read_table


def latest_paid_date(payments: DataFrame, today: dt.date | None = None, window_days: int = 45) -> dt.date | None:
    """The latest payment day in the feed.

    A daily run first looks only at the last ``window_days`` days: that range
    filter on the payment time lets the Parquet scan skip older row groups,
    and any row inside it bounds the maximum, so the answer is exact.  Only
    when the window is empty is the whole column aggregated."""
    today = today or dt.date.today()
    paid_day = F.max(F.col("paid_at").cast("date")).alias("d")
    cutoff = F.lit((today - dt.timedelta(days=window_days)).isoformat()).cast("timestamp_ntz")
    found = payments.where(F.col("paid_at") >= cutoff).select(paid_day).first()["d"]
    if found is not None:
        return found
    return payments.select(paid_day).first()["d"]


def report_config(inputs: Inputs, as_of: dt.date | None = None, **params) -> ReportConfig:
    """Configuration for a run; ``as_of`` defaults to the latest payment day."""
    if as_of is None:
        as_of = latest_paid_date(inputs.payments) or dt.date.today()
    return ReportConfig(as_of=as_of, **params)


def _setup(spark: SparkSession, source_dir: str, as_of, params) -> tuple[Inputs, ReportConfig]:
    inputs = load_inputs(spark, source_dir)
    return inputs, report_config(inputs, as_of, **params)


def materialized_month_sales(spark: SparkSession, inputs: Inputs, cfg: ReportConfig):
    """The month's per-phone sums, written once as a table in the shared work
    folder so every report level reads them instead of rescanning the feed."""
    from salesboard.sources.sinks import materialize
    sales = reports.report_month_sales(inputs, cfg)
    return _replace(sales, sums=materialize(spark, sales.sums, "month_sales"))


def detail_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """This month's priced sales of one staff channel."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.detail_report(inputs, cfg)


def agent_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """The agent roster with each agent's month totals."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.agent_report(inputs, cfg, materialized_month_sales(spark, inputs, cfg))


def manager_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Level-1 manager scorecard."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.manager_report(inputs, cfg, materialized_month_sales(spark, inputs, cfg))


def director_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Level-2 manager scorecard."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return reports.director_report(inputs, cfg, materialized_month_sales(spark, inputs, cfg))


def agent_month_totals(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       preset: str = "agent", **params) -> DataFrame:
    """One month's totals per selling agent of a channel."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = reports.month_agent_totals(inputs, cfg, preset)
    return totals.select(
        "code", "name", "title", "channel", "started_at", "manager", "director",
        "amount", "converted_sales", "net_revenue", "today_amount", "est_bonus",
    )


def conform_staff_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The roster read with its declared schema."""
    return conform_staff(read_table(spark, source_dir, "staff"))


def conform_payments_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments feed read with its declared schema, plus the payment day."""
    return conform_payments(read_table(spark, source_dir, "payments"))


def conform_rates_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The commission lookup with its folded join keys."""
    return conform_rates(read_table(spark, source_dir, "rates"))




def headcount_by_manager_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                             **params) -> DataFrame:
    """Counted agents and new hires per manager, from the roster alone."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return headcount_by_manager(inputs.staff, cfg)


def active_agents_by_manager(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                             **params) -> DataFrame:
    """Distinct selling agents this month per folded manager name."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return active_agents(reports.month_agent_totals(inputs, cfg, "agent"), cfg.manager_marker)


def prior_period_amounts_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                             level: str = "manager", **params) -> DataFrame:
    """Last month's and same-period amounts per manager (or director)."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return prior_period_amounts(inputs.payments, inputs.staff, cfg.as_of, level, cfg.prev_month)


def today_flash(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Today's sales per director and manager."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.today_flash(inputs, cfg)


def manager_sales_attainment(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                             **params) -> DataFrame:
    """Unweighted sales attainment per manager."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.manager_sales_attainment(inputs, cfg)


def manager_capped_score(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                         **params) -> DataFrame:
    """Capped KPI total per manager."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.manager_capped_score(inputs, cfg)


def manager_leaderboard(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                        **params) -> DataFrame:
    """Managers ranked within each director by total KPI score."""
    from salesboard.sources.sinks import materialize
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    managers = materialize(spark, reports.manager_report(inputs, cfg, materialized_month_sales(spark, inputs, cfg)),
                           "manager_report")
    return views.manager_leaderboard(managers)


def inactive_agents(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Roster agents without a sale this month."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.inactive_agents(inputs, cfg)


def top_agents_by_director(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, k: int = 10,
                           **params) -> DataFrame:
    """The month's k best agents per director by converted sales."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.top_agents_by_director(reports.month_agent_totals(inputs, cfg, "agent"), k)


def agent_rank_in_team(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each selling agent's rank and share within the manager's team."""
    from salesboard.sources.sinks import materialize
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    totals = materialize(spark, reports.month_agent_totals(inputs, cfg, "agent"), "agent_month_totals")
    return views.agent_rank_in_team(totals)


def director_daily_running_total(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                                 **params) -> DataFrame:
    """Daily and month-to-date amount per director."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.director_daily_running_total(inputs, cfg)


def month_end_pace(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Month-to-date amount per director against the same period last month."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.month_end_pace(inputs, cfg)


def agent_month_over_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                           **params) -> DataFrame:
    """Each agent's amount this month, last month and in the same period."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.agent_month_over_month(inputs, cfg)


def agent_commission_statement(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                               month: dt.date | None = None, preset: str = "agent", **params) -> DataFrame:
    """Estimated commission per agent for one month (default: as_of's)."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.agent_commission_statement(inputs, cfg, month, preset)


def unrated_sales(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Insurer and product combinations sold this month without a rate."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return views.unrated_sales(inputs, cfg)


def attributed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment attributed to its seller's roster rows."""
    return history.attributed_payments(load_inputs(spark, source_dir))


def priced_sales_history(spark: SparkSession, source_dir: str, preset: str = "agent",
                         output: str | None = None) -> DataFrame:
    """Every attributed sale priced once, written as a table partitioned by
    month; returns the written table."""
    from salesboard.sources.sinks import run_folder, write_partitioned
    priced = history.priced_sales_history(load_inputs(spark, source_dir), preset)
    path = output or run_folder(spark, "priced_sales_history")
    write_partitioned(priced.withColumn("month", F.trunc("paid_date", "month")), path, ["month"])
    return spark.read.parquet(path).select(*history.PRICED_COLUMNS)


def monthly_agent_totals(spark: SparkSession, source_dir: str, channel: str = "Core Agency",
                         preset: str = "agent", output: str | None = None) -> DataFrame:
    """Agent totals of every month, written with one partition per month."""
    from salesboard.sources.sinks import run_folder, write_partitioned
    totals = history.monthly_agent_totals(load_inputs(spark, source_dir), channel, preset)
    path = output or run_folder(spark, "monthly_agent_totals")
    write_partitioned(totals, path, ["month"])
    return spark.read.parquet(path).select(*totals.columns)


def channel_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per staff channel and sale channel."""
    return history.channel_month_summary(load_inputs(spark, source_dir))


def product_provider_month_mix(spark: SparkSession, source_dir: str, channel: str = "Core Agency",
                               preset: str = "agent") -> DataFrame:
    """Monthly sales mix per insurer and product."""
    return history.product_provider_month_mix(load_inputs(spark, source_dir), channel, preset)


def tax_preset_reconciliation(spark: SparkSession, source_dir: str, channel: str = "Core Agency") -> DataFrame:
    """Monthly net revenue under the three report tax presets."""
    return history.tax_preset_reconciliation(load_inputs(spark, source_dir), channel)


def late_payment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments loaded after their month closed, per paid month."""
    return history.late_payment_audit(load_inputs(spark, source_dir).payments)


def hire_cohort_activity(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Counted hires per hiring month that sold in each later month."""
    inputs = load_inputs(spark, source_dir)
    return history.hire_cohort_activity(inputs, ReportConfig(as_of=dt.date.today(), **params))


def _monthly_setup(spark, source_dir, params):
    """Inputs, configuration, the reduced feed written once to the shared work
    folder, and the months it covers."""
    from salesboard.sources.sinks import materialize
    inputs = load_inputs(spark, source_dir)
    cfg = ReportConfig(as_of=dt.date.today(), **params)
    sales = history.history_sales(inputs)
    sales = _replace(sales, sums=materialize(spark, sales.sums, "feed_sales"))
    return inputs, cfg, history.months_of(sales), sales


def monthly_manager_scorecards(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """The manager report for every month of the feed."""
    inputs, cfg, months, sales = _monthly_setup(spark, source_dir, params)
    return history.monthly_manager_scorecards(inputs, cfg, months, sales)


def monthly_director_scorecards(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """The director report for every month of the feed."""
    inputs, cfg, months, sales = _monthly_setup(spark, source_dir, params)
    return history.monthly_director_scorecards(inputs, cfg, months, sales)


def monthly_active_share(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    """Active sellers against headcount per manager and month."""
    inputs, cfg, months, sales = _monthly_setup(spark, source_dir, params)
    return history.monthly_active_share(history.monthly_manager_scorecards(inputs, cfg, months, sales), cfg)


def payments_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing payment rows per validation rule."""
    inputs = load_inputs(spark, source_dir)
    return diagnostics.payments_quality_checks(inputs.payments, inputs.staff)


def staff_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing roster rows per validation rule."""
    return diagnostics.staff_quality_checks(load_inputs(spark, source_dir).staff)


def rates_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurer and product pairs with more than one rates row."""
    return diagnostics.rates_conflicts(load_inputs(spark, source_dir).rates)


def roster_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes and phones on more than one roster row."""
    return diagnostics.roster_key_conflicts(load_inputs(spark, source_dir).staff)


def unattributed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments that match no roster phone, per month."""
    inputs = load_inputs(spark, source_dir)
    return diagnostics.unattributed_payments(inputs.payments, inputs.staff)


def seller_phone_near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown seller phones that match one person once normalised."""
    inputs = load_inputs(spark, source_dir)
    return diagnostics.seller_phone_near_misses(inputs.payments, inputs.staff)


def product_tax_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax divisor of each product under every report preset."""
    return diagnostics.product_tax_rules(load_inputs(spark, source_dir).payments)


def name_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names written in more than one way on the roster."""
    return diagnostics.name_spelling_variants(load_inputs(spark, source_dir).staff)


def unmatched_manager_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager values that name no manager exactly."""
    return diagnostics.unmatched_manager_names(load_inputs(spark, source_dir).staff)


def managers_without_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Managers missing from the manager report, with the reason."""
    return diagnostics.managers_without_reports(load_inputs(spark, source_dir).staff)


def director_split_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents whose director differs from their manager's director."""
    return diagnostics.director_split_teams(load_inputs(spark, source_dir).staff)


# Example filter of the detail report: health products between 1 and 5 million.
EXAMPLE_FILTER = (("product", "contains", "sức khỏe"), ("amount", "between", 1000000, 5000000))
# Example ordering of the agent report: best converted sales first, then by code.
EXAMPLE_ORDER = (("converted_sales", "desc"), ("code", "asc"))


def report_filter(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                  conditions=EXAMPLE_FILTER, **params) -> DataFrame:
    """The detail report filtered by reader conditions."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return explore.filter_report(reports.detail_report(inputs, cfg), *conditions)


def report_sort(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, by=EXAMPLE_ORDER,
                output: str | None = None, **params) -> DataFrame:
    """The agent report in the requested order, written as ordered files."""
    from salesboard.sources.sinks import materialize, run_folder, write_report
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    report = materialize(spark, reports.agent_report(inputs, cfg), "agent_report")
    ordered = explore.sort_report(report, list(by))
    write_report(ordered, output or run_folder(spark, "report_sort"), "parquet")
    return ordered


def report_grand_total(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       **params) -> DataFrame:
    """Footer totals of the detail report."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return explore.grand_total(reports.detail_report(inputs, cfg))


def report_subtotals(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     **params) -> DataFrame:
    """Agent report totals per director and manager, per director and overall."""
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    out = explore.subtotals(reports.agent_report(inputs, cfg), ["director", "manager"])
    return out.select(
        "director", "manager", "level", "rows",
        F.col("amount").cast("decimal(38,0)").alias("amount"),
        F.col("net_revenue").cast("decimal(38,0)").alias("net_revenue"),
        F.col("converted_sales").cast("decimal(38,6)").alias("converted_sales"),
        F.col("est_bonus").cast("decimal(38,6)").alias("est_bonus"),
    )



def payments_latest_versions(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Merge the feed into a stored table of one current row per payment id, with the number of versions seen."""
    from salesboard.operators.versions import CurrentPayments
    from salesboard.sources.sinks import run_folder
    current = CurrentPayments(spark, output or run_folder(spark, "payments_latest_versions"))
    current.load(load_inputs(spark, source_dir).payments)
    return current.read()


def _stream_job(spark: SparkSession, source_dir: str, name: str, run, read, with_staff: bool = True,
                work: str | None = None) -> DataFrame:
    from salesboard.sources.sinks import run_folder
    from salesboard.streaming.payments import StreamPaths, payments_stream
    paths = StreamPaths(work or run_folder(spark, name))
    stream = payments_stream(spark, source_dir)
    if with_staff:
        run(spark, stream, load_inputs(spark, source_dir).staff, paths)
    else:
        run(spark, stream, paths)
    return read(spark, paths)


def stream_agent_month_totals(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Per-agent month totals kept current from the payments stream."""
    from salesboard.streaming import payments as sp
    return _stream_job(spark, source_dir, "stream_agent_month_totals", sp.run_agent_month_totals,
                       sp.read_agent_month_totals, work=work)


def stream_daily_channel_totals(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Daily sales board per staff channel from the payments stream."""
    from salesboard.streaming import payments as sp
    return _stream_job(spark, source_dir, "stream_daily_channel_totals", sp.run_daily_channel_totals,
                       sp.read_daily_channel_totals, work=work)


def stream_payments_upsert(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Current version of every payment, merged continuously from the feed."""
    from salesboard.streaming import payments as sp
    return _stream_job(spark, source_dir, "stream_payments_upsert", sp.run_payments_upsert,
                       sp.read_payments_upsert, with_staff=False, work=work)


def stream_unattributed_alerts(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Alerts for arriving payments whose seller phone matches nobody."""
    from salesboard.streaming import payments as sp
    return _stream_job(spark, source_dir, "stream_unattributed_alerts", sp.run_unattributed_alerts,
                       sp.read_unattributed_alerts, work=work)


def daily_report_run(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                     output: str | None = None, **params) -> DataFrame:
    """Build and write the four reports for one day; returns what was written."""
    from salesboard.plans.daily_run import run_daily_reports
    from salesboard.sources.sinks import run_folder
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    sales = materialized_month_sales(spark, inputs, cfg)
    return run_daily_reports(spark, inputs, cfg, output or run_folder(spark, "daily_report_run"), sales=sales)


def approx_active_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct selling agents per manager and month."""
    from salesboard.plans import approx
    return approx.approx_active_sellers(load_inputs(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per product and month."""
    from salesboard.plans import approx
    return approx.approx_amount_quantiles(load_inputs(spark, source_dir).payments)


def approx_daily_distinct_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct seller phones per paid day."""
    from salesboard.plans import approx
    return approx.approx_daily_distinct_sellers(load_inputs(spark, source_dir).payments)


def payments_audit_sample(spark: SparkSession, source_dir: str, per_stratum: int = 20, seed: int = 2025) -> DataFrame:
    """Reproducible stratified audit sample per insurer and month."""
    from salesboard.plans import approx
    return approx.payments_audit_sample(load_inputs(spark, source_dir).payments, per_stratum, seed)


def reporting_chain_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top of each person's manager chain, through any number of levels."""
    from salesboard.operators.chains import resolve_chains
    from salesboard.session import work_dir
    work_dir(spark)
    return resolve_chains(load_inputs(spark, source_dir).staff)


def sales_forecast_next_month(spark: SparkSession, source_dir: str, window: int = 12, **params) -> DataFrame:
    """Trend forecast of each director's converted sales for the next month, from the last ``window`` months."""
    from salesboard.config import add_months
    from salesboard.functions.dates import month_starts, ts_literal
    from salesboard.plans.forecast import sales_forecast_next_month as forecast
    from salesboard.sources.sinks import materialize
    inputs = load_inputs(spark, source_dir)
    cfg = report_config(inputs, **params)
    since = max(add_months(cfg.month_start, 1 - window), history.SINCE)
    sales = history.history_sales(inputs, since)
    sales = _replace(sales, sums=materialize(spark, sales.sums, "recent_sales"))
    months = history.months_of(sales)
    if months and not inputs.payments.where((F.col("paid_at") >= ts_literal(history.SINCE)) & (F.col("paid_at") < ts_literal(since))).isEmpty():
        months = month_starts(since, months[-1])  # the feed is older, so a first month without sales counts as well
    return forecast(inputs, cfg, months, window, sales=sales)


def agent_tenure_productivity(spark: SparkSession, source_dir: str, channel: str = "Core Agency",
                              preset: str = "agent") -> DataFrame:
    """Converted sales by months since the agents' start."""
    return history.agent_tenure_productivity(load_inputs(spark, source_dir), channel, preset)


def rates_coverage_history(spark: SparkSession, source_dir: str, channel: str = "Core Agency",
                           preset: str = "agent") -> DataFrame:
    """Monthly share of net revenue per insurer that had no commission rate."""
    return history.rates_coverage_history(load_inputs(spark, source_dir), channel, preset)


def team_month_over_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, **params) -> DataFrame:
    """Each team's converted sales against last month."""
    from salesboard.plans.team_trends import team_month_over_month as trend
    inputs, cfg = _setup(spark, source_dir, as_of, params)
    return trend(inputs, cfg)


def reversals_by_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reversed payments per agent and month."""
    return corrections.reversals_by_agent(load_inputs(spark, source_dir))


def report_overstatement_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, why reported sales exceed real sales."""
    return corrections.report_overstatement_bridge(load_inputs(spark, source_dir))


def commission_true_up(spark: SparkSession, source_dir: str, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Commission known when each month closed against the commission due now."""
    return corrections.commission_true_up(load_inputs(spark, source_dir), channel, preset)


def trusted_sales_load(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Load the feed into the trusted sales table and the quarantine; returns both together."""
    from salesboard.plans.trusted import TrustedSales
    from salesboard.sources.sinks import run_folder
    store = TrustedSales(spark, output or run_folder(spark, "trusted_sales"))
    store.load(load_inputs(spark, source_dir))
    return store.all()


def mistyped_amounts(spark: SparkSession, source_dir: str, factor: int = 100) -> DataFrame:
    """Payments whose amount is far from what their product normally costs."""
    from salesboard.plans.mistyped import mistyped_amounts as mistyped
    return mistyped(spark, load_inputs(spark, source_dir).payments, factor)


def missing_feed_deliveries(spark: SparkSession, source_dir: str, share: float = 0.5) -> DataFrame:
    """Days on which a sales channel delivered far fewer payments than usual."""
    from salesboard.plans.feed_checks import missing_feed_deliveries as missing
    return missing(load_inputs(spark, source_dir).payments, share)


def missing_rate_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold without a commission rate, with the rated product that each one names."""
    from salesboard.plans.rate_proposals import missing_rate_proposals as proposals
    inputs = load_inputs(spark, source_dir)
    return proposals(inputs.payments, inputs.rates)


def trusted_roster_load(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Load the roster into the trusted roster and the quarantine; returns both together."""
    from salesboard.plans.trusted_roster import TrustedRoster
    from salesboard.sources.sinks import run_folder
    store = TrustedRoster(spark, output or run_folder(spark, "trusted_roster"))
    store.load(load_inputs(spark, source_dir).staff)
    return store.all()


def agent_lapse_risk(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each selling agent's risk of making no sale next month.

    By default that is the month of the latest payment, estimated from the months before it."""
    from salesboard.plans.lapse import agent_lapse_risk as risk
    inputs = load_inputs(spark, source_dir)
    if as_of is None:
        latest = latest_paid_date(inputs.payments) or dt.date.today()
        as_of = latest.replace(day=1) - dt.timedelta(days=1)
    return risk(spark, inputs, as_of)


def roster_export(spark: SparkSession, source_dir: str, output: str, as_of: dt.date | None = None) -> DataFrame:
    """Keep today's roster in the dated history under ``output``; returns the rows kept for each day."""
    from salesboard.operators.roster_history import RosterHistory
    history_table = RosterHistory(spark, output)
    history_table.add(load_inputs(spark, source_dir).staff, as_of or dt.date.today())
    return history_table.read().groupBy("taken_on").count()
