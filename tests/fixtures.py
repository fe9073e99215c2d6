"""A small hand-built roster, feed and rate table with known report figures.

All people, phones, insurers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesboard.sources.schemas import PAYMENTS, RATES, STAFF
from salesboard.sources.tables import Inputs


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")


STAFF_ROWS = [
    # code, name, title, channel, phone, status, started_at, manager, director
    ("M1", "Mai Thùy", "BDM", "Core Agency", "01", "A", "2024-01-01", None, "DIR A"),
    ("M2", "Nam", "BDM", "Core Agency", "02", "A", "2024-01-01", None, "DIR B"),
    ("M3", "Oanh", "BDM", "Core Agency", "03", "A", "2024-01-01", None, "DIR A"),
    ("M4", "Phúc", "BDM", "Core Agency", "04", "A", "2024-01-01", None, "0"),
    ("S1", "An", "DSA", "Core Agency", "11", "A", "2025-04-01", "Mai Thùy", "DIR A"),
    ("S2", "Bình", "Agency", "Core Agency", "12", "P", "2025-02-28", "Mai Thùy", "DIR A"),
    ("S3", "Chi", "DSA", "Core Agency", "13", "T", "2024-06-01", "MAI THUY", "DIR A"),
    ("S4", "Dũng", "DSA", "Elite", "14", "A", "2024-06-01", "Mai Thùy", "DIR A"),
    ("S5", "Em", "DSA", "Core Agency", "15", "A", "2025-04-30", "Nam", "DIR B"),
    ("S6", "Giang", "DSA", "Core Agency", "16", "A", "2024-06-01", "Phúc", "0"),
]

SALES_ROWS = [
    # n, paid_at, seller_phone, product, provider, amount
    (1, "2025-04-15 09:00:00", "11", "Trách nhiệm Dân sự xe máy", "P1", "11000000"),
    (2, "2025-04-20", "11", "Trách nhiệm sản phẩm", "P1", "21000000"),
    (3, "2025-04-02", "12", "BHVCOTO plus", "P2", "22000000"),
    (4, "2025-04-03", "12", "Bảo hiểm vật chất xe Ô tô", "P2", "1100000"),
    (5, "2025-04-04", "13", "Sức khỏe", "P1", "999999.5"),
    (6, "2025-04-05", "14", "Sức khỏe", "P1", "5000000"),
    (7, "2025-03-15", "14", "Sức khỏe", "P1", "3000000.5"),
    (8, "2025-03-16", "11", "Sức khỏe", "P1", "4000000"),
    (9, "2025-04-06", "99", "Sức khỏe", "P1", "7000000"),
    (10, "2025-04-07", "16", "Sức khỏe", "P1", "2000000"),
    (11, "2024-12-10", "11", "Sức khỏe", "P1", "6000000"),
]

RATE_ROWS = [
    ("P1", "Trách nhiệm Dân sự xe máy", "0.10", "1.0"),
    ("P1", "Trách nhiệm sản phẩm", "0.20", "0.5"),
    ("P2", "bhvcoto PLUS", "0.05", "1.0"),
    ("P1", "SỨC KHỎE", "0.30", "2.0"),
]


def staff_df(spark, rows=STAFF_ROWS):
    data = [(c, n, t, ch, p, s, ts(st) if st else None, m, d) for c, n, t, ch, p, s, st, m, d in rows]
    return spark.createDataFrame(data, STAFF)


def payments_df(spark, rows=SALES_ROWS):
    data = [
        (n, ts(paid) if paid else None, phone, product, provider, Decimal(amount) if amount is not None else None,
         "web", "retail", f"POL-{n}", ts(paid) + dt.timedelta(hours=1) if paid else ts("2025-01-01"))
        for n, paid, phone, product, provider, amount in rows
    ]
    return spark.createDataFrame(data, PAYMENTS)


def rates_df(spark, rows=RATE_ROWS):
    data = [(p, pr, Decimal(b) if b is not None else None, Decimal(c) if c is not None else None)
            for p, pr, b, c in rows]
    return spark.createDataFrame(data, RATES)


def golden_inputs(spark, rates_rows=RATE_ROWS) -> Inputs:
    return Inputs(staff=staff_df(spark), payments=payments_df(spark), rates=rates_df(spark, rates_rows))
