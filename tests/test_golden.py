"""The four reports against hand-worked figures on a tiny roster and feed."""

import datetime as dt
from decimal import Decimal

import pytest

from salesboard.config import ReportConfig
from salesboard.plans import reports
from tests.fixtures import RATE_ROWS, golden_inputs

AS_OF = dt.date(2025, 4, 15)
APRIL = (dt.date(2025, 4, 1), dt.date(2025, 4, 30))
FEBRUARY = (dt.date(2025, 2, 1), dt.date(2025, 2, 28))


def cfg(**kw):
    base = dict(as_of=AS_OF, directors=("DIR A", "DIR B"))
    base.update(kw)
    return ReportConfig(**base)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_detail_report(spark):
    rows = reports.detail_report(golden_inputs(spark), cfg()).collect()
    got = sorted((r.code, r.amount, r.net_revenue, r.converted_sales, r.est_bonus) for r in rows)
    d = Decimal
    assert got == sorted([
        ("S1", d(11000000), d(10000000), d("10000000.000000"), d("1000000.000000")),
        ("S1", d(21000000), d(20000000), d("10000000.000000"), d("4000000.000000")),
        ("S2", d(22000000), d(22000000), d("22000000.000000"), d("1100000.000000")),
        ("S2", d(1100000), d(1000000), None, None),
        ("S3", d(1000000), d(1000000), d("2000000.000000"), d("300000.000000")),
        ("S6", d(2000000), d(2000000), d("4000000.000000"), d("600000.000000")),
    ], key=lambda t: (t[0], t[1]))
    df = reports.detail_report(golden_inputs(spark), cfg())
    assert tuple(df.columns) == reports.DETAIL_COLUMNS
    assert dict(df.dtypes)["amount"] == "decimal(18,0)"
    assert dict(df.dtypes)["est_bonus"] == "decimal(28,6)"


def test_agent_report(spark):
    rows = reports.agent_report(golden_inputs(spark), cfg()).collect()
    got = {r.code: (r.amount, r.converted_sales, r.net_revenue, r.today_amount, r.est_bonus) for r in rows}
    d = Decimal
    assert got == {
        "S1": (d(32000000), d(20000000), d(30000000), d(11000000), d(5000000)),
        "S2": (d(23100000), d(22000000), d(23000000), None, d(1100000)),
        "S3": (d(1000000), d(2000000), d(1000000), None, d(300000)),
        "S4": (None, None, None, None, None),
        "S5": (None, None, None, None, None),
    }


def test_manager_report(spark):
    rows = by(reports.manager_report(golden_inputs(spark), cfg(hire_window=APRIL)).collect(), "code")
    assert set(rows) == {"M1", "M2"}
    m1, m2 = rows["M1"], rows["M2"]
    assert (m1.amount, m1.net_revenue, m1.converted_sales, m1.est_bonus, m1.today_amount) == (
        55100000, 51100000, 40000000, 6000000, 11000000)
    assert (m1.headcount, m1.new_hires, m1.active_agents) == (3, 1, 3)
    assert m1.sales_score == pytest.approx(0.145455, abs=1e-6)
    assert m1.recruit_score == pytest.approx(0.02)
    assert m1.activity_score == pytest.approx(0.2)
    assert (m1.prev_month_amount, m1.same_period_amount) == (Decimal("7000000.50"), Decimal("3000000.50"))
    assert m1.total_score == pytest.approx(0.365455, abs=1e-6)
    assert (m2.amount, m2.net_revenue, m2.converted_sales, m2.today_amount) == (None, 0, None, None)
    assert (m2.headcount, m2.new_hires, m2.active_agents) == (1, 1, 0)
    assert m2.sales_score is None and m2.activity_score == 0
    assert m2.prev_month_amount is None
    assert m2.total_score == pytest.approx(0.02)


def test_director_report(spark):
    rows = reports.director_report(golden_inputs(spark), cfg(hire_window=FEBRUARY)).collect()
    assert [r.director for r in rows] == ["DIR A"]
    a = rows[0]
    assert (a.amount, a.converted_sales, a.net_revenue, a.est_bonus) == (56100000, 44000000, 54100000, 6400000)
    assert (a.prev_month_amount, a.same_period_amount) == (Decimal("7000000.50"), Decimal("3000000.50"))
    assert (a.new_hires, a.headcount, a.active_agents) == (1, 3, 3)
    assert a.total_score == pytest.approx(0.042)


def test_january_compares_with_december(spark):
    inputs = golden_inputs(spark)
    c = cfg(as_of=dt.date(2025, 1, 15))
    from salesboard.operators.hierarchy import prior_period_amounts
    prior = by(prior_period_amounts(inputs.payments, inputs.staff, c.as_of, "manager").collect(), "key")
    assert prior["mai thuy"].prev_month_amount == Decimal("6000000.00")
    same_year = prior_period_amounts(inputs.payments, inputs.staff, c.as_of, "manager", "same_year")
    assert same_year.count() == 0


def test_repeated_rate_row_multiplies(spark):
    inputs = golden_inputs(spark, RATE_ROWS + [RATE_ROWS[0]])
    rows = reports.detail_report(inputs, cfg()).collect()
    assert len(rows) == 7
    agents = by(reports.agent_report(inputs, cfg()).collect(), "code")
    assert agents["S1"].amount == 43000000


def test_empty_rates(spark):
    inputs = golden_inputs(spark, [])
    managers = by(reports.manager_report(inputs, cfg(hire_window=APRIL)).collect(), "code")
    assert managers["M1"].total_score == pytest.approx(0.22)
    directors = reports.director_report(inputs, cfg(hire_window=FEBRUARY)).collect()
    assert directors[0].total_score is None
