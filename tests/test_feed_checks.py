"""Missing deliveries, insurers' statements, rate proposals and the trusted
roster on small tables whose results were worked out by hand.  All people,
insurers, policies and payments are made up for the tests."""

import datetime as dt
from decimal import Decimal as D
from salesboard.plans.rate_proposals import missing_rate_proposals
from salesboard.plans.trusted_roster import TrustedRoster
from salesboard.sources.schemas import PAYMENTS
from tests.fixtures import payments_df, rates_df, staff_df, ts


def loads(spark, rows):
    """Payments from (id, channel, day of January 2025 on which it was loaded)."""
    first = ts("2025-01-01")
    return spark.createDataFrame([(i, first, "11", "X", "P1", D(1), channel, "TN", f"POL-{i}", first + dt.timedelta(days=day - 1)) for i, channel, day in rows], PAYMENTS)


def test_rate_proposals(spark):
    rates = rates_df(spark, [("P-1", "Sức khỏe", "0.1", "1"), ("P 1", "sức-khỏe", "0.1", "2"), ("P2", "Sức khỏe vàng", "0.3", "1"), ("P1", "xe", None, "1"), ("P1", "--", "0.5", "1")])
    sales = payments_df(spark, [(i, "2025-01-01", "11", product, provider, amount) for i, (provider, product, amount) in enumerate([
        ("p/1", "Gói SỨC KHỎE (A)", "5"), ("p/1", "goi suc khoe (a)", None), ("P2", "sức khỏe vàng plus", "1"), ("P1", "xe", "1"),
        ("P1", "xe máy", None), ("P1", "xemay", "2"), (None, "xe", "1"), ("P1", "?", "3")])])
    found = {(r[0], r[1]): tuple(r)[2:] for r in missing_rate_proposals(sales, rates).collect()}
    assert found == {
        ("p/1", "goi suc khoe (a)"): (2, D(5), "suc khoe", D("0.1"), None), ("p2", "suc khoe vang plus"): (1, D(1), "suc khoe vang", D("0.3"), D(1)),
        ("p1", "xe may"): (1, None, "xe", None, D(1)), ("p1", "xemay"): (1, D(2), None, None, None), ("p1", "?"): (1, D(3), None, None, None),
    }
    assert all(r.named_product is None for r in missing_rate_proposals(sales, rates.limit(0)).collect())


def test_trusted_roster(spark, tmp_path):
    person = lambda code, title="DSA", manager="Mai", director="Hà", name=None: (code, name or code, title, "Core Agency", "01", "A", "2024-06-01", manager, director)
    staff = staff_df(spark, [
        person("M1", "BDM", None, name="Mai "), person("M2", "BDM", None, name="Nam"), person("M3", "Senior bdm", None, name="NAM"), person("D1", "BDD", None, None, "Hà"),
        person("A1", manager="MAI"), person("A1 ", manager="mai", name="a1"), person("A2"), person("A2", director=None), person("A3", manager=" "),
        person("A4", manager="Nobody"), person("A5", manager="Nam"), person("A6", director="Mai"), person("A7", "Other", None),
    ])
    store = TrustedRoster(spark, str(tmp_path / "roster"))
    for _ in range(2):
        store.load(staff)
        assert {r.code: (r.manager_code, r.director_code, r.reason) for r in store.all().collect()} == {
            "M1": (None, "D1", None), "M2": (None, "D1", None), "M3": (None, "D1", None), "D1": (None, None, None), "A1": ("M1", "D1", None),
            "A2": (None, None, "conflicting_rows"), "A3": (None, "D1", "no_manager"), "A4": (None, "D1", "unknown_manager"),
            "A5": (None, "D1", "several_managers"), "A6": ("M1", None, "no_director"), "A7": (None, "D1", None),
        }
    assert store.roster().count() + store.quarantine().count() == store.all().count() == 11
