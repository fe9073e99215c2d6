"""Sources are read with declared schemas: nothing inferred, malformed values
NULL, every row kept, text untouched."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from salesboard.sources.schemas import LABELS, PAYMENTS
from salesboard.sources.sinks import labelled
from salesboard.sources.tables import conform, read_table


def test_csv_payments_with_malformed_values(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    # Made-up feed rows; the second and third carry deliberately malformed values.
    lines = [
        "payment_id,paid_at,seller_phone,product,provider,amount,sales_channel,insurance_type,policy_no,loaded_at",
        "1,2025-04-01 10:00:00,0912345678,Sức khỏe ,P1,1500000.50,Online,TN,A/1,2025-04-01 11:00:00",
        "x2,not a time,0912345678,Du lịch,P2,12abc,App,BB,A/2,2025-04-02 11:00:00",
        "3,2025-04-03,,,,,,,,2025-04-03 09:00:00",
        "3,2025-04-03,,,,,,,,2025-04-03 09:00:00",
    ]
    with open(os.path.join(folder, "payments.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_table(spark, folder, "payments", fmt="csv")
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in PAYMENTS.fields]
    rows = df.orderBy("loaded_at").collect()
    assert len(rows) == 4
    assert rows[0].seller_phone == "0912345678" and rows[0].product == "Sức khỏe "
    assert rows[0].amount == Decimal("1500000.50") and rows[0].paid_at == dt.datetime(2025, 4, 1, 10)
    assert rows[1].payment_id is None and rows[1].paid_at is None and rows[1].amount is None
    assert rows[2].paid_at == dt.datetime(2025, 4, 3) and rows[2].seller_phone is None


def test_conform_missing_column_and_labels(spark):
    raw = spark.createDataFrame([("7", "2025-01-02 03:04:05")], "payment_id string, paid_at string")
    typed = conform(raw, PAYMENTS)
    row = typed.first()
    assert row.payment_id == 7 and row.paid_at == dt.datetime(2025, 1, 2, 3, 4, 5) and row.amount is None
    back = conform(labelled(typed, LABELS), PAYMENTS, {k: v for k, v in LABELS.items() if k in typed.columns})
    assert back.first() == row
