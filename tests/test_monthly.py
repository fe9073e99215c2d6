"""Monthly backfills equal the single-day reports run as of each month end."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesboard.config import ReportConfig, month_window
from salesboard.plans import history, reports
from salesboard.sources.tables import load_inputs
from tests.oracle import multiset

MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 12, 1), dt.date(2025, 3, 1)]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def months(inputs):
    return history.month_range(inputs.payments)


def month_cfg(month):
    first, last = month_window(month)
    return ReportConfig(as_of=last, hire_window=(first, last))


@pytest.mark.parametrize("month", MONTHS)
def test_manager_scorecards_match_manager_report(inputs, months, month):
    cols = ["code", "name", "director", "converted_sales", "headcount", "new_hires", "active_agents",
            "prev_month_amount", "total_score"]
    monthly = history.monthly_manager_scorecards(inputs, ReportConfig(as_of=month), months)
    got = monthly.where(F.col("month") == F.lit(month.isoformat()).cast("date")).select(*cols)
    want = reports.manager_report(inputs, month_cfg(month)).select(*cols)
    assert multiset(got.collect()) == multiset(want.collect())


@pytest.mark.parametrize("month", MONTHS)
def test_director_scorecards_match_director_report(inputs, months, month):
    cols = ["director", "amount", "converted_sales", "headcount", "new_hires", "active_agents", "total_score"]
    monthly = history.monthly_director_scorecards(inputs, ReportConfig(as_of=month), months)
    got = monthly.where(F.col("month") == F.lit(month.isoformat()).cast("date")).select(*cols)
    want = reports.director_report(inputs, month_cfg(month)).select(*cols)
    assert multiset(got.collect()) == multiset(want.collect())


def test_months_cover_the_feed(months):
    assert months[0] == dt.date(2024, 1, 1)
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))


def test_active_share_follows_scorecards(inputs, months):
    cfg = ReportConfig(as_of=months[-1])
    cards = history.monthly_manager_scorecards(inputs, cfg, months)
    share = history.monthly_active_share(cards, cfg)
    rows = share.collect()
    assert len(rows) == cards.select("month", "code", "name").distinct().count()
    for r in rows:
        if r.headcount == 0:
            assert r.share is None
        else:
            assert r.share == pytest.approx(r.active_agents / r.headcount)
        if r.active_agents >= 20 or (r.share is not None and r.share >= 0.2):
            assert r.activity_score == pytest.approx(0.2)


@pytest.mark.parametrize("name", ["monthly_manager_scorecards", "monthly_director_scorecards", "monthly_active_share",
                                  "sales_forecast_next_month"])
def test_jobs_on_reduced_feed_equal_direct_plans(spark, data_root, inputs, months, name):
    from salesboard.plans import forecast, jobs
    cfg = ReportConfig(as_of=dt.date.today())
    direct = {
        "monthly_manager_scorecards": lambda: history.monthly_manager_scorecards(inputs, cfg, months),
        "monthly_director_scorecards": lambda: history.monthly_director_scorecards(inputs, cfg, months),
        "monthly_active_share": lambda: history.monthly_active_share(
            history.monthly_manager_scorecards(inputs, cfg, months), cfg),
        "sales_forecast_next_month": lambda: forecast.sales_forecast_next_month(inputs, cfg, months),
    }[name]()
    job = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    assert multiset(job.collect()) == multiset(direct.collect())
