"""The risk that a selling agent makes no sale next month.

Each agent's last three months say how the next one went: the model learns
that from all earlier months of the feed and applies it to the latest three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.config import add_months, month_window
from salesboard.functions.dates import date_literal, ts_literal
from salesboard.sources.sinks import materialize
from salesboard.sources.tables import Inputs

MONTHS = 3
#: How many past months the model learns from: recent enough to reflect how often agents sell now.
LEARNED_MONTHS = 12


def agent_windows(inputs: Inputs, last: dt.date) -> DataFrame:
    """Per agent and month (``ends``) with a sale in it or in the two before:
    payments in each of the three (``n0`` is the latest), the last sale's day, and payments in the month after (``following``).

    Only payments up to the end of ``last``'s month are read, and none with the placeholder dates of unknown days."""
    first, end = month_window(last)
    p = inputs.payments.where((F.col("paid_at") >= ts_literal(dt.date(2000, 1, 1))) & (F.col("paid_at") < ts_literal(end + dt.timedelta(days=1))) & F.col("seller_phone").isNotNull())
    day = F.col("paid_at").cast("date")
    monthly = p.groupBy("seller_phone", F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.max(day).alias("last_day"))
    sellers = inputs.staff.select(F.col("phone").alias("seller_phone"), F.trim("code").alias("code"))
    sold = monthly.join(sellers, "seller_phone")
    # a month is the following one of the month before, and one of three for itself and the next two
    sold = sold.withColumn("age", F.explode(F.array(*[F.lit(age) for age in range(-1, MONTHS)])))
    sold = sold.withColumn("ends", F.add_months("month", F.col("age"))).where(F.col("ends") <= date_literal(first))
    payments = lambda age: F.sum(F.when(F.col("age") == age, F.col("n")).otherwise(0))
    windows = sold.groupBy("code", "ends").agg(
        *[payments(age).alias(f"n{age}") for age in range(MONTHS)], payments(-1).alias("following"),
        F.max(F.when(F.col("age") >= 0, F.col("last_day"))).alias("last_paid_date"))
    return windows.withColumn("recent_payments", F.expr(" + ".join(f"n{age}" for age in range(MONTHS)))).where("recent_payments > 0")


def with_signals(windows: DataFrame) -> DataFrame:
    """What the risk is estimated from, as one vector.

    ``exp(-n / 3)`` is the chance of a month without a sale for an agent who sells
    at random n times in three months."""
    recent = F.col("recent_payments")
    signals = {
        "random": F.exp(-recent / MONTHS),
        "frequent": F.log1p(recent),
        "latest": F.log1p("n0"),
        "middle": F.log1p("n1"),
        "active": F.expr(" + ".join(f"int(n{age} > 0)" for age in range(MONTHS))),
        "days": F.datediff(F.last_day("ends"), "last_paid_date"),
    }
    return VectorAssembler(inputCols=list(signals), outputCol="signals").transform(windows.withColumns(signals)).drop(*signals)


def agent_lapse_risk(spark: SparkSession, inputs: Inputs, as_of: dt.date) -> DataFrame:
    """Per agent with a sale in ``as_of``'s month or the two before: payments
    there, the last sale's day, and the estimated probability of no sale in the next month.

    The model learns from months that, with the two before, lie within the feed.
    Where there are none, agents are taken to sell at random
    at the rate of their last three months."""
    first, _ = month_window(as_of)
    windows = materialize(spark, with_signals(agent_windows(inputs, as_of)), "agent_windows")
    begins = windows.agg(F.min("ends")).first()[0] or first
    now = windows.where(F.col("ends") == date_literal(first))
    past = windows.where((F.col("ends") < date_literal(first)) & (F.col("ends") >= F.lit(max(add_months(begins, MONTHS - 1), add_months(first, -LEARNED_MONTHS)))))
    past = past.withColumn("lapsed", (F.col("following") == 0).cast("double"))
    if past.select("lapsed").distinct().count() == 2:
        model = LogisticRegression(featuresCol="signals", labelCol="lapsed", probabilityCol="chances", regParam=1e-4).fit(past)
        now = model.transform(now).withColumn("lapse_risk", vector_to_array("chances")[1])
    else:
        now = now.withColumn("lapse_risk", F.exp(-F.col("recent_payments") / MONTHS))
    return now.select("code", "recent_payments", "last_paid_date", "lapse_risk")
