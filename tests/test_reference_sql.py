"""Every job that has reference SQL returns the same rows as DuckDB, on the
sf0.01 tables and on a small copy full of NULLs, repeats and repeated keys."""

import os

import pytest

from salesboard.plans import blocks, jobs
from salesboard.plans.reference_sql import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows

# The job each reference SQL file states.
JOBS = {
    "active_agents_by_manager": jobs.active_agents_by_manager,
    "activity_score": blocks.activity_score_job,
    "additive_score": blocks.additive_score_job,
    "agent_commission_statement": jobs.agent_commission_statement,
    "agent_month_over_month": jobs.agent_month_over_month,
    "agent_month_totals": jobs.agent_month_totals,
    "agent_rank_in_team": jobs.agent_rank_in_team,
    "agent_report": jobs.agent_report,
    "agent_tenure_productivity": jobs.agent_tenure_productivity,
    "agent_roster": blocks.agent_roster_job,
    "as_date": blocks.as_date_job,
    "attach_rates": blocks.attach_rates_job,
    "attributed_payments": jobs.attributed_payments,
    "capped_score": blocks.capped_parts_job,
    "channel_month_summary": jobs.channel_month_summary,
    "commission_true_up": jobs.commission_true_up,
    "conform": blocks.conform_job,
    "conform_payments": jobs.conform_payments_table,
    "conform_rates": jobs.conform_rates_table,
    "conform_staff": jobs.conform_staff_table,
    "converted_sales": blocks.converted_sales_job,
    "current_month": blocks.current_month_job,
    "daily_report_run": jobs.daily_report_run,
    "date_parts": blocks.date_parts_job,
    "detail_report": jobs.detail_report,
    "director_counts": blocks.director_counts_job,
    "director_daily_running_total": jobs.director_daily_running_total,
    "director_report": jobs.director_report,
    "director_sales": blocks.director_sales_job,
    "director_split_teams": jobs.director_split_teams,
    "est_bonus": blocks.est_bonus_job,
    "fold": blocks.fold_job,
    "has_director": blocks.has_director_job,
    "headcount_by_manager": jobs.headcount_by_manager_job,
    "hire_cohort_activity": jobs.hire_cohort_activity,
    "in_channel": blocks.in_channel_job,
    "inactive_agents": jobs.inactive_agents,
    "join_director_counts": blocks.join_director_counts_job,
    "join_prior_periods": blocks.join_prior_periods_job,
    "join_team_members": blocks.join_team_members_job,
    "join_team_sellers": blocks.join_team_sellers_job,
    "late_payment_audit": jobs.late_payment_audit,
    "manager_capped_score": jobs.manager_capped_score,
    "manager_leaderboard": jobs.manager_leaderboard,
    "manager_report": jobs.manager_report,
    "manager_roster": blocks.manager_roster_job,
    "manager_sales_attainment": jobs.manager_sales_attainment,
    "managers_without_reports": jobs.managers_without_reports,
    "missing_feed_deliveries": jobs.missing_feed_deliveries,
    "missing_rate_proposals": jobs.missing_rate_proposals,
    "mistyped_amounts": jobs.mistyped_amounts,
    "month_end_pace": jobs.month_end_pace,
    "monthly_agent_totals": jobs.monthly_agent_totals,
    "name_spelling_variants": jobs.name_spelling_variants,
    "net_revenue": blocks.net_revenue_job,
    "new_hires": blocks.new_hires_job,
    "payments_latest_versions": jobs.payments_latest_versions,
    "payments_quality_checks": jobs.payments_quality_checks,
    "prev_month_amount": blocks.prev_month_amount_job,
    "previous_month": blocks.previous_month_job,
    "priced_sales_history": jobs.priced_sales_history,
    "prior_period_amounts": jobs.prior_period_amounts_job,
    "product_provider_month_mix": jobs.product_provider_month_mix,
    "product_tax_rules": jobs.product_tax_rules,
    "rates_conflicts": jobs.rates_conflicts,
    "rates_coverage_history": jobs.rates_coverage_history,
    "read_table": blocks.read_table_job,
    "recruit_score": blocks.recruit_score_job,
    "report_date": blocks.report_date_job,
    "report_filter": jobs.report_filter,
    "report_grand_total": jobs.report_grand_total,
    "report_overstatement_bridge": jobs.report_overstatement_bridge,
    "report_sort": jobs.report_sort,
    "report_subtotals": jobs.report_subtotals,
    "reversals_by_agent": jobs.reversals_by_agent,
    "roster_key_conflicts": jobs.roster_key_conflicts,
    "sales_score": blocks.sales_score_job,
    "same_period": blocks.same_period_job,
    "same_period_amount": blocks.same_period_amount_job,
    "seller_phone_near_misses": jobs.seller_phone_near_misses,
    "staff_quality_checks": jobs.staff_quality_checks,
    "stream_agent_month_totals": jobs.stream_agent_month_totals,
    "stream_daily_channel_totals": jobs.stream_daily_channel_totals,
    "stream_payments_upsert": jobs.stream_payments_upsert,
    "stream_unattributed_alerts": jobs.stream_unattributed_alerts,
    "tax_preset_reconciliation": jobs.tax_preset_reconciliation,
    "team_totals": blocks.team_totals_job,
    "text_match": blocks.text_match_job,
    "text_upper_trim": blocks.text_upper_trim_job,
    "today_amount": blocks.today_amount_job,
    "today_flash": jobs.today_flash,
    "top_agents_by_director": jobs.top_agents_by_director,
    "trusted_roster_load": jobs.trusted_roster_load,
    "trusted_sales_load": jobs.trusted_sales_load,
    "unattributed_payments": jobs.unattributed_payments,
    "under_directors": blocks.under_directors_job,
    "unmatched_manager_names": jobs.unmatched_manager_names,
    "unrated_sales": jobs.unrated_sales,
    "whole_amount": blocks.whole_amount_job,
    "with_targets": blocks.with_targets_job,
    "write_report": blocks.write_report_job,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, name, tables):
    sf_dir = os.path.join(data_root, tables)
    assert_same_rows(JOBS[name](spark, sf_dir), sf_dir, reference_sql(name))
