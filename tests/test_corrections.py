"""Reversals, the overstatement bridge and team trends on small tables whose
results were worked out by hand.  All payments are made up for the tests."""

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesboard.config import ReportConfig
from salesboard.plans import reports
from salesboard.plans.corrections import report_overstatement_bridge, reversals_by_agent
from salesboard.plans.team_trends import team_month_over_month
from salesboard.sources.tables import load_inputs
from tests.fixtures import STAFF_ROWS, golden_inputs, payments_df, staff_df


def test_reversals(spark):
    payments = payments_df(spark, [
        (1, "2025-01-10", "11", "X", "P1", "-100"), (2, "2025-01-11", "11", "X", "P1", "400"),
        (3, "2025-02-01", "12", "X", "P1", "-50"), (4, "2025-02-01", "13", "X", "P1", "50"),
        (5, None, "11", "X", "P1", "-7"), (6, "2025-02-01", None, "X", "P1", "-7"), (7, "2025-02-01", "12", "X", "P1", None),
    ]).withColumn("loaded_at", F.lit("2025-02-05").cast("timestamp_ntz"))
    rows = reversals_by_agent(replace(golden_inputs(spark), payments=payments)).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2025, 1, 1), "S1", 1, D(-100), D(400), 0.25, 1, D(-100)),
        (dt.date(2025, 2, 1), "S2", 1, D(-50), D(0), None, 0, D(0)),
    ]


def test_overstatement_bridge(spark):
    shared = ("S7", "Hà", "DSA", "Elite", "11", "A", "2024-06-01", None, None)
    payments = payments_df(spark, [
        (1, "2025-01-10 08:00:00", "11", "X", "P1", "100"), (1, "2025-01-10 08:00:00", "11", "X", "P1", "100"),
        (1, "2025-01-10 09:00:00", "11", "X", "P1", "70"), (2, "2025-01-12", "99", "X", "P1", "5"),
        (3, "2025-02-12", "12", "X", "P1", None),
    ])
    inputs = replace(golden_inputs(spark), payments=payments, staff=staff_df(spark, [*STAFF_ROWS, shared]))
    rows = report_overstatement_bridge(inputs).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2025, 1, 1), D(540), D(200), D(200), D(70), D(70)),
        (dt.date(2025, 2, 1), D(0), D(0), D(0), D(0), D(0)),
    ]


@pytest.mark.parametrize("day,same_period", [(20, D(8_000_000)), (15, None)])
def test_team_month_over_month(spark, day, same_period):
    rows = team_month_over_month(golden_inputs(spark), ReportConfig(as_of=dt.date(2025, 4, day))).orderBy("code").collect()
    assert [(r.code, r.this_month, r.prev_month, r.same_period, r.change) for r in rows] == [
        ("M1", D(40_000_000), D(8_000_000), same_period, D(32_000_000)), ("M2", None, None, None, None),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_team_months_equal_the_manager_report(spark, data_root, tables):
    inputs = load_inputs(spark, os.path.join(data_root, tables))
    trend = team_month_over_month(inputs, ReportConfig(as_of=dt.date(2025, 3, 30))).collect()
    for column, as_of in (("this_month", dt.date(2025, 3, 30)), ("prev_month", dt.date(2025, 2, 10))):
        report = reports.manager_report(inputs, ReportConfig(as_of=as_of)).collect()
        key = lambda r: (r.code, r.name, r.title, r.start_date, r.director)
        assert {key(r): r[column] for r in trend} == {key(r): r.converted_sales for r in report}
        assert len(trend) == len(report)
