"""Filtering, ordering and totalling reports, including empty input and NULLs."""

from decimal import Decimal

import pytest

from salesboard.operators.explore import filter_report, grand_total, sort_report, subtotals
from tests.oracle import multiset

ROWS = [
    # director, manager, product, amount, net_revenue, converted_sales, est_bonus
    ("D1", "M1", "Sức khỏe gia đình", Decimal(1000000), Decimal(1000000), Decimal("2.5"), Decimal("1.5")),
    ("D1", "M1", "SỨC KHỎE", Decimal(5000000), Decimal(4000000), None, None),
    ("D1", "M2", "Du lịch", Decimal(999999), None, Decimal("1"), Decimal("1")),
    ("D2", None, None, None, None, None, None),
    (None, "M3", "Sức khỏe", Decimal(7000000), Decimal(7000000), Decimal("3"), Decimal("0.5")),
]
SCHEMA = ("director string, manager string, product string, amount decimal(18,0), net_revenue decimal(18,0), "
          "converted_sales decimal(28,6), est_bonus decimal(28,6)")


@pytest.fixture(scope="module")
def report(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_filter_conditions(report):
    got = filter_report(report, ("product", "contains", "sức khỏe"), ("amount", "between", 1000000, 5000000))
    assert sorted(r.amount for r in got.collect()) == [1000000, 5000000]
    assert filter_report(report).count() == report.count()
    assert {r.director for r in filter_report(report, ("director", "in", ["D2"])).collect()} == {"D2"}
    assert [r.director for r in filter_report(report, ("manager", "is_null")).collect()] == ["D2"]
    # NULL fails every condition but is_null
    assert filter_report(report, ("product", "contains", "")).count() == 4


def test_sort_nulls(report):
    rows = sort_report(report, [("converted_sales", "desc"), ("amount", "asc")]).collect()
    assert [r.converted_sales for r in rows][:3] == [Decimal(3), Decimal("2.5"), Decimal(1)]
    assert [r.amount for r in rows[3:]] == [None, 5000000]


def test_grand_total_one_row_even_when_empty(spark, report):
    total = grand_total(report).collect()
    assert len(total) == 1 and total[0].rows == 5 and total[0].amount == 13999999
    empty = grand_total(report.where("false")).collect()
    assert len(empty) == 1 and empty[0].rows == 0 and empty[0].amount is None


def test_subtotals_levels(spark, report):
    rows = subtotals(report, ["director", "manager"]).collect()
    by = {(r.director, r.manager, r.level): r for r in rows}
    assert by[(None, None, 2)].rows == 5
    assert by[("D1", None, 1)].rows == 3
    assert by[("D2", None, 0)].rows == 1 and by[("D2", None, 1)].rows == 1
    assert by[(None, "M3", 0)].rows == 1 and by[(None, None, 1)].rows == 1
    assert subtotals(report.where("false"), ["director", "manager"]).count() == 0
    assert multiset(rows) == multiset(subtotals(report.repartition(3), ["director", "manager"]).collect())
