"""The audit sample, chain resolution and the forecast against simple
brute-force answers."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.operators.chains import resolve_chains
from salesboard.plans import approx, forecast, history
from salesboard.sources.tables import load_inputs
from tests.fixtures import staff_df
from tests.oracle import multiset


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "sf0.01"))


def test_sample_is_reproducible_and_stratified(inputs):
    a = approx.payments_audit_sample(inputs.payments, per_stratum=5)
    b = approx.payments_audit_sample(inputs.payments.repartition(7), per_stratum=5)
    rows = a.collect()
    assert multiset(rows) == multiset(b.collect())
    sizes = {(r.provider, r.month): r.n for r in inputs.payments.groupBy(
        "provider", F.trunc(F.col("paid_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    per = {}
    for r in rows:
        per.setdefault((r.provider, r.month), []).append(r)
    assert set(per) == set(sizes)
    for key, picked in per.items():
        assert len(picked) == min(5, sizes[key])
        assert all(r.stratum_rows == sizes[key] for r in picked)
        assert sorted(r.sample_rank for r in picked) == list(range(1, len(picked) + 1))


def brute_chain(rows):
    parent = {}
    for code, name, title, ch, phone, st, start, manager, director in rows:
        if name is not None and manager is not None and manager != name:
            parent[name] = min(parent.get(name, manager), manager)
    out = {}
    for code, name, title, ch, phone, st, start, manager, director in rows:
        if manager is None:
            out[code] = (None, 0, False)
            continue
        seen, cur, levels = set(), manager, 1
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, levels = parent[cur], levels + 1
        out[code] = (None, None, True) if cur in parent else (cur, levels, False)
    return out


def test_chains_match_brute_force(spark):
    # A made-up roster: a four-level chain, a loop and a manager nobody lists.
    rows = [
        ("A1", "Ann", "DSA", "c", "1", "A", None, "Bob", "0"),
        ("B1", "Bob", "BDM", "c", "2", "A", None, "Cat", "0"),
        ("C1", "Cat", "BDM", "c", "3", "A", None, "Dan", "0"),
        ("D1", "Dan", "BDD", "c", "4", "A", None, None, "0"),
        ("E1", "Eve", "DSA", "c", "5", "A", None, "Fay", "0"),
        ("F1", "Fay", "BDM", "c", "6", "A", None, "Gus", "0"),
        ("G1", "Gus", "BDM", "c", "7", "A", None, "Fay", "0"),
        ("H1", "Hal", "DSA", "c", "8", "A", None, "Nobody", "0"),
        ("I1", "Ivy", "DSA", "c", "9", "A", None, "Ann", "0"),
    ]
    got = {r.code: (r.top_manager, r.levels, r.cycle) for r in resolve_chains(staff_df(spark, rows)).collect()}
    assert got == brute_chain(rows)
    assert got["I1"] == ("Dan", 4, False)


def test_chains_on_roster(spark, inputs):
    rows = [tuple(r) for r in inputs.staff.collect()]
    got = {}
    for r in resolve_chains(inputs.staff).collect():
        got.setdefault(r.code, set()).add((r.top_manager, r.levels, r.cycle))
    want = brute_chain(rows)
    for code, answers in got.items():
        assert len(answers) == 1 or code in {c for c, *_ in rows if [x[0] for x in rows].count(c) > 1}


def test_forecast_matches_least_squares(inputs):
    months = history.month_range(inputs.payments)
    cfg = ReportConfig(as_of=months[-1])
    result = {r.director_key: r for r in forecast.sales_forecast_next_month(inputs, cfg, months).collect()}
    sales = forecast.director_month_sales(inputs, cfg).collect()
    window = months[-12:]
    for key, r in result.items():
        by_month = {s.month: float(s.converted_sales or 0) for s in sales if s.director_key == key}
        y = np.array([by_month.get(m, 0.0) for m in window])
        x = np.arange(len(window), dtype=float)
        slope, intercept = np.polyfit(x, y, 1)
        assert r.monthly_trend == pytest.approx(slope, rel=1e-6, abs=1e-3)
        assert r.forecast_converted_sales == pytest.approx(max(0.0, intercept + slope * len(window)), rel=1e-6, abs=1e-3)
        assert r.forecast_month == dt.date(2025, 7, 1)
