"""Scalar expressions: text keys, money, tax rules and KPI scores."""

import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.config import MANAGER_TARGETS, ScoreWeights
from salesboard.functions import scores as S
from salesboard.functions.money import net_revenue, whole_amount
from salesboard.functions.text import fold, fold_text, trimmed_fold


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


@pytest.mark.parametrize("text", ["Trách nhiệm Dân sự", "ĐỖ HỒNG UYÊN PHÚC", "Sức khỏe", "Bảo hiểm vật chất xe Ô tô"])
def test_fold_is_form_and_case_blind(spark, text):
    folded = {one(spark, fold("x"), unicodedata.normalize(form, v))
              for form in ("NFC", "NFD") for v in (text, text.upper(), text.lower())}
    assert len(folded) == 1
    assert folded.pop() == fold_text(text)


def test_fold_keeps_spaces_and_trimmed_fold_drops_them(spark):
    assert one(spark, fold("x"), " Mai Thùy ") == " mai thuy "
    assert one(spark, trimmed_fold("x"), " Mai Thùy ") == "mai thuy"
    assert fold_text("Đỗ") == "do"


@pytest.mark.parametrize("amount, whole", [("999999.50", 1000000), ("-2.50", -3), ("2.49", 2), (None, None)])
def test_whole_amount_rounds_half_away_from_zero(spark, amount, whole):
    value = Decimal(amount) if amount is not None else None
    got = one(spark, whole_amount("x"), value, "x decimal(20,2)")
    assert got == (Decimal(whole) if whole is not None else None)


@pytest.mark.parametrize("product, preset, net", [
    ("Trách nhiệm Dân sự xe máy", "agent", 10000000),
    ("Bảo hiểm vật chất xe Ô tô", "agent", 10000000),
    ("Bảo hiểm vật chất xe Ô tô", "manager", 11000000),
    ("BHVCOTO plus", "manager", 10000000),
    ("BHVCOTO plus", "director", 11000000),
    ("Gói BHVCOTO", "director", 10000000),
    ("Trách nhiệm sản phẩm", "director", 10476190),
    (None, "agent", 11000000),
])
def test_tax_rules(spark, product, preset, net):
    df = spark.createDataFrame([(product, Decimal(11000000))], "p string, a decimal(18,0)")
    got = df.select(net_revenue(F.col("a"), fold("p"), preset).alias("n")).first().n
    assert got == net


# converted_sales, new_hires, active_agents, headcount, additive, capped
BOUNDARIES = [
    (165000000, 10, 20, 200, 1.0, 1.0),
    (330000000, 11, 20, 200, 1.6, 1.0),
    (82500000, 9, 19, 100, 0.499, 0.67),
    (82500000, 9, 19, 95, 0.68, 0.67),
    (0, 0, 1, 0, 0.0, 0.01),
    (None, 5, 0, 10, 0.1, None),
]


@pytest.mark.parametrize("conv, hires, active, headcount, additive, capped", BOUNDARIES)
def test_score_boundaries(spark, conv, hires, active, headcount, additive, capped):
    df = spark.createDataFrame(
        [(Decimal(conv) if conv is not None else None, hires, active, headcount)],
        "c decimal(38,6), h bigint, a bigint, n bigint")
    t, w = MANAGER_TARGETS, ScoreWeights()
    row = df.select(
        S.additive_score(S.sales_score(F.col("c"), t, w), S.recruit_score(F.col("h"), t, w),
                         S.activity_score(F.col("a"), F.col("n"), t, w)).alias("add"),
        S.capped_score(F.col("h"), F.col("a"), F.col("c"), t, w).alias("cap"),
    ).first()
    assert row.add == pytest.approx(additive, abs=1e-9)
    if capped is None:
        assert row.cap is None
    else:
        assert row.cap == pytest.approx(capped, abs=1e-9)


def test_cap_keeps_null(spark):
    assert one(spark, S.cap(F.col("x")), None, "x double") is None


def test_format_amount_job_matches_python_formatting(spark, data_root):
    import os
    from decimal import ROUND_HALF_UP

    from salesboard.plans import blocks, jobs
    sf = os.path.join(data_root, "sf0.01")

    def text(value):
        if value is None:
            return None
        whole = int(value.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return f"{whole:,}".replace(",", ".")

    from tests.oracle import multiset
    detail = jobs.detail_report(spark, sf).collect()
    want = multiset((r.code, r.paid_date, r.product, text(r.amount), text(r.net_revenue),
                     text(r.converted_sales), text(r.est_bonus)) for r in detail)
    assert multiset(blocks.format_amount_job(spark, sf).collect()) == want
