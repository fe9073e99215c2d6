"""Trusted sales, commission settlement, dated teams, mistyped amounts and
lapse risk on small tables whose results were worked out by hand.  All
people, phones and payments are made up for the tests."""

import datetime as dt
import math
import os
import random
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesboard.operators.medians import lower_medians
from salesboard.operators.roster_history import RosterHistory
from salesboard.plans import jobs
from salesboard.plans.corrections import commission_true_up
from salesboard.plans.lapse import agent_lapse_risk
from salesboard.plans.mistyped import mistyped_amounts
from salesboard.plans.team_trends import team_sales_at_sale_date
from salesboard.plans.trusted import TrustedSales
from salesboard.sources.schemas import PAYMENTS
from salesboard.sources.tables import load_inputs
from tests.fixtures import golden_inputs, staff_df, ts


def feed(spark, rows):
    """Payments from (id, paid, phone, product, amount, loaded)."""
    rows = [(i, ts(paid) if paid else None, phone, product, "P1", None if amount is None else D(amount), "web", "TN", f"POL-{i}", ts(loaded))
            for i, paid, phone, product, amount, loaded in rows]
    return spark.createDataFrame(rows, PAYMENTS)


def member(code, phone, manager="Mai", channel="Core Agency"):
    return (code, f"Name {code}", "DSA", channel, phone, "A", "2024-06-01", manager, "DIR A")


def test_trusted_sales(spark, tmp_path):
    staff = staff_df(spark, [
        member("S1", "0901"), member("S1 ", "0901"), member("S2", "0902"), member("S3", "84902"), member("S4", "0904"), member("S5", "904"),
        member("S6", "none"), member("S7", None), member("S8", "0908"), member("S9", "0908"),
    ])
    first = [
        (1, "2025-01-05", "0901", "X", "10", "2025-01-05"), (1, "2025-01-05", "0901", "X", "10", "2025-01-05"),
        (2, "2025-01-05", "+84 902", "X", "-3", "2025-01-05"), (3, "2025-01-05", "0902", "X", "0", "2025-01-05"),
        (4, None, "0901", "X", None, "2025-01-05"), (5, "1900-01-01", "0901", "X", "1", "2025-01-05"),
        (6, "2025-01-06", "none", "X", None, "2025-01-06"), (7, "2025-01-06", "none", "X", "1", "2025-01-06"),
        (8, "2025-01-06", None, "X", "1", "2025-01-06"), (9, "2025-01-06", "+84904", "X", "1", "2025-01-06"),
        (10, "2025-01-06", "0904", "X", "1", "2025-01-06"), (11, "2025-01-06", "0908", "X", "1", "2025-01-06"),
    ]
    store = TrustedSales(spark, str(tmp_path / "sales"))
    inputs = replace(golden_inputs(spark), staff=staff, payments=feed(spark, first))
    expected = {
        1: ("S1", None), 2: (None, "several_sellers"), 3: ("S2", None), 4: ("S1", "no_date"), 5: ("S1", "no_date"), 6: (None, "no_amount"),
        7: (None, "no_seller"), 8: (None, "no_seller"), 9: (None, "several_sellers"), 10: ("S4", None), 11: (None, "several_sellers"),
    }
    outcome = lambda: {r.payment_id: (r.code, r.reason) for r in store.all().collect()}
    for _ in range(2):
        store.load(inputs)
        assert outcome() == expected and store.all().count() == len(expected)
    assert {r.payment_id: r.amount for r in store.sales().collect()} == {1: D(10), 3: D(0), 10: D(1)}
    assert store.quarantine().count() == len(expected) - 3

    later = feed(spark, [(6, "2025-01-06", "0901", "X", "5", "2025-02-01"), (1, "2025-01-05", "0902", "X", "9", "2025-01-04")])
    store.load(replace(inputs, payments=later))
    assert outcome() == {**expected, 6: ("S1", None)}


def test_commission_true_up(spark):
    payments = feed(spark, [
        (1, "2025-04-10", "11", "Sức khỏe", "1000", "2025-04-10"), (1, "2025-04-10", "11", "Sức khỏe", "1000", "2025-04-10"),
        # corrected within the month, and once more after it
        (2, "2025-04-11", "11", "Sức khỏe", "500", "2025-04-11"), (2, "2025-04-11", "11", "Sức khỏe", "100", "2025-04-30 23:59:59"),
        (2, "2025-04-11", "11", "Sức khỏe", "200", "2025-05-01"),
        (3, "2025-04-12", "12", "SỨC KHỎE", "10", "2025-05-02"),  # late
        (4, "2025-04-13", "11", "Sức khỏe", "70", "2025-04-13"), (4, "2025-05-13", "12", "Sức khỏe", "70", "2025-05-13"),  # moved on
        (5, "2025-04-14", "13", "No rate", "99", "2025-04-14"), (6, None, "11", "Sức khỏe", "5", "2025-04-14"),
        (7, "2025-04-14", "14", "Sức khỏe", "5", "2025-04-14"), (8, "2025-04-14", "99", "Sức khỏe", "5", "2025-04-14"),
    ])
    april, may = dt.date(2025, 4, 1), dt.date(2025, 5, 1)
    rows = commission_true_up(replace(golden_inputs(spark), payments=payments)).orderBy("month", "code").collect()
    # a rate of 0.30: closed 1000 + 100 + 70, due 1000 + 200
    assert [tuple(r) for r in rows] == [
        (april, "S1", D(351), D(360), D(9), 2), (april, "S2", D(0), D(3), D(3), 1), (april, "S3", D(0), D(0), D(0), 0),
        (may, "S2", D(21), D(21), D(0), 0),
    ]


def test_team_sales_at_sale_date(spark, tmp_path):
    history = RosterHistory(spark, str(tmp_path / "roster"))
    history.add(staff_df(spark, [member("S1", "11", "Old"), member("S2", "12", None)]), dt.date(2025, 1, 10))
    newer = staff_df(spark, [member("S1", "11", "New"), member("S2", "12", None), member("S3", "13", "New"), member("S3", "13", "New")])
    for _ in range(2):
        history.add(newer, dt.date(2025, 2, 15))
    assert history.read().count() == 6
    payments = feed(spark, [
        (1, "2024-12-31", "11", "X", "1", "2025-01-01"), (2, "2025-02-14 23:00:00", "11", "X", "10", "2025-02-15"),
        (3, "2025-02-15", "11", "X", "100", "2025-02-15"), (4, "2025-02-01", "12", "X", None, "2025-02-15"),
        (5, "2025-02-01", "13", "X", "7", "2025-02-15"), (6, None, "11", "X", "7", "2025-02-15"), (7, "2025-02-01", "99", "X", "7", "2025-02-15"),
    ])
    december, february = dt.date(2024, 12, 1), dt.date(2025, 2, 1)
    rows = {tuple(r) for r in team_sales_at_sale_date(payments, history.read()).collect()}
    assert rows == {(december, "Old", D(1), None), (december, "New", None, D(1)), (february, "Old", D(10), None),
                    (february, "New", D(100), D(124)), (february, None, None, None)}


def test_mistyped_amounts(spark):
    payments = feed(spark, [
        (1, "2025-01-01", "11", "Sức khỏe", "100", "2025-01-01"), (2, None, None, "SUC KHOE", "-300", "2025-01-01"),
        (3, "2025-01-01", "11", "Sức khỏe", "10000", "2025-01-01"), (3, "2025-01-01", "11", "Sức khỏe", "10000", "2025-01-01"),
        (3, "2025-01-01", "11", "Sức khỏe", "-1", "2025-01-02"), (4, "2025-01-01", "11", "Sức khỏe", "0", "2025-01-01"),
        (5, "2025-01-01", "11", None, "5", "2025-01-01"), (6, "2025-01-01", "11", None, None, "2025-01-01"), (7, "2025-01-01", "11", None, "499.99", "2025-01-01"),
    ])
    rows = mistyped_amounts(spark, payments).orderBy("amount").collect()
    assert [(r.payment_id, r.amount, r.typical_amount, r.ratio) for r in rows] == [(3, D(-1), D(100), 0.01), (3, D(10000), D(100), 100.0)]
    assert mistyped_amounts(spark, payments, 3).count() == 4


def test_medians_of_spread_groups(spark):
    chance = random.Random(4)
    rows = [(chance.choice(["a", "a", "a", "b", None]), chance.choice([7, chance.randint(0, 5000), None])) for _ in range(3000)] + [("one", 3), ("none", None)]
    found = lower_medians(spark, spark.createDataFrame(rows, "k string, v bigint"), "k", "v").collect()
    values = {k: sorted(v for key, v in rows if key == k and v is not None) for k in ("a", "b", None, "one")}
    assert {r.k: r["median"] for r in found} == {k: v[(len(v) - 1) // 2] for k, v in values.items()}


def test_lapse_risk_on_few_rows(spark):
    payments = feed(spark, [(1, "2025-04-10", "11", "X", "1", "2025-04-10"), (2, "2025-03-10", "11", "X", "1", "2025-04-10"),
                            (3, "2025-01-31", "12", "X", "1", "2025-04-10"), (4, "2025-04-30", "13", "X", "1", "2025-04-10"), (5, "2025-05-01", "13", "X", "1", "2025-05-10")])
    rows = agent_lapse_risk(spark, replace(golden_inputs(spark), payments=payments), dt.date(2025, 4, 1)).orderBy("code").collect()
    assert [(r.code, r.recent_payments, r.last_paid_date) for r in rows] == [("S1", 2, dt.date(2025, 4, 10)), ("S3", 1, dt.date(2025, 4, 30))]
    assert all(0 <= r.lapse_risk <= 1 for r in rows)


def ranked_right(pairs):
    """The share of (lapsed, other) pairs in which the lapsed agent has the higher score; ties count half."""
    lapsed, others = [s for s, gone in pairs if gone], [s for s, gone in pairs if not gone]
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in others) / len(lapsed) / len(others)


@pytest.mark.parametrize("as_of", [dt.date(2024, 3, 31), dt.date(2024, 10, 1), dt.date(2025, 5, 31)])
def test_lapse_risk_against_the_next_month(spark, data_root, as_of):
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    rows = agent_lapse_risk(spark, inputs, as_of).collect()
    month = F.trunc(F.col("paid_at").cast("date"), "month")
    sold = inputs.payments.where(month == F.add_months(F.trunc(F.lit(as_of), "month"), 1)).join(inputs.staff, F.col("phone") == F.col("seller_phone"))
    sold = {r.code for r in sold.select(F.trim("code").alias("code")).distinct().collect()}
    assert len(rows) > 500 and all(0 <= r.lapse_risk <= 1 for r in rows)
    share = sum(r.code not in sold for r in rows) / len(rows)
    assert math.isclose(sum(r.lapse_risk for r in rows) / len(rows), share, abs_tol=0.1)
    risk = ranked_right([(r.lapse_risk, r.code not in sold) for r in rows])
    assert risk >= ranked_right([(-r.recent_payments, r.code not in sold) for r in rows]) - 0.02

    unseen = replace(inputs, payments=inputs.payments.where(month <= F.trunc(F.lit(as_of), "month")))
    assert sorted(map(tuple, agent_lapse_risk(spark, unseen, as_of).select("code", F.round("lapse_risk", 6)).collect())) == sorted((r.code, round(r.lapse_risk, 6)) for r in rows)


def test_default_month_of_the_risk(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    latest = jobs.latest_paid_date(load_inputs(spark, folder).payments)
    last_days = jobs.agent_lapse_risk(spark, folder).agg(F.max("last_paid_date")).first()[0]
    assert last_days < latest.replace(day=1)
