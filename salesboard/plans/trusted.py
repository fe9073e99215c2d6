"""One trusted sales table: each payment once, with one seller.

Payments that miss a date, an amount or a clear seller are quarantined with
the reason instead of being dropped or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.functions.text import normalize_phone
from salesboard.operators.joins import spread_left_join
from salesboard.operators.keyed_table import Editions
from salesboard.operators.versions import CurrentPayments
from salesboard.sources.tables import Inputs

SETTLED = ("payment_id bigint, code string, paid_date date, product string, provider string, amount decimal(20,2), "
           "loaded_at timestamp_ntz, reason string, trusted boolean")


def phone_sellers(phones: DataFrame, staff: DataFrame) -> DataFrame:
    """phone, sellers (how many people it may be) and code (one of them) for
    the distinct phones in column ``phone`` of ``phones``.

    The roster rows with exactly this phone decide; only a phone that nobody
    has as written is compared by its digits."""
    people = staff.where(F.col("phone").rlike("[0-9]")).select("phone", F.trim("code").alias("code"))
    count = (F.count_distinct("code").alias("sellers"), F.min("code").alias("code"))
    exact = people.groupBy("phone").agg(*count)
    loose = people.groupBy(normalize_phone(F.col("phone")).alias("norm")).agg(*count)
    phones = phones.select("phone", normalize_phone(F.col("phone")).alias("norm")).where(F.col("phone").rlike("[0-9]")).distinct()
    found = phones.join(exact.select("phone", F.struct("sellers", "code").alias("exact")), "phone", "left")
    found = found.join(loose.select("norm", F.struct("sellers", "code").alias("loose")), "norm", "left")
    return found.select("phone", F.coalesce("exact", "loose").alias("who")).where("who is not null").select("phone", "who.*")


def quarantine_reason(sellers: Column) -> Column:
    """Why a payment with this number of possible sellers is not trusted; NULL if it is."""
    return (F.when(F.col("paid_at").isNull() | (F.year("paid_at") < 2000), "no_date")
            .when(F.col("amount").isNull(), "no_amount")
            .when(F.coalesce(sellers, F.lit(0)) == 0, "no_seller")
            .when(sellers > 1, "several_sellers"))


def settle(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Each row of ``payments`` with the code of its only seller, or the reason why it is not trusted.

    Phones are settled once each, so payments meet one row per phone at most,
    and a phone with many payments is dealt over many tasks."""
    sellers = phone_sellers(payments.select(F.col("seller_phone").alias("phone")), staff)
    known = spread_left_join(payments, sellers, "seller_phone", "phone")
    reason = quarantine_reason(F.col("sellers"))
    return known.select(
        "payment_id", F.when(F.col("sellers") == 1, F.col("code")).alias("code"), F.col("paid_at").cast("date").alias("paid_date"),
        "product", "provider", "amount", "loaded_at", reason.alias("reason"), reason.isNull().alias("trusted"))


class TrustedSales:
    """The trusted sales and the quarantine stored under ``path``.

    Both are written together as one edition, so a reader never sees a
    payment in both or in neither."""

    def __init__(self, spark: SparkSession, path: str):
        self.payments = CurrentPayments(spark, os.path.join(path, "payments"))
        self.settled = Editions(spark, os.path.join(path, "settled"), T.StructType.fromDDL(SETTLED))

    def load(self, inputs: Inputs) -> None:
        """Take in a delivery of payments and settle all payments by the roster as it is now."""
        self.payments.load(inputs.payments)
        self.settled.publish(settle(self.payments.read(), inputs.staff), partition_by=("trusted",))

    def sales(self) -> DataFrame:
        """The trusted sales."""
        return self.settled.read().where("trusted").drop("trusted", "reason")

    def quarantine(self) -> DataFrame:
        """The payments that are not trusted, each with its reason."""
        return self.settled.read().where("not trusted").drop("trusted")

    def all(self) -> DataFrame:
        """Both together; trusted sales have no reason."""
        return self.settled.read().drop("trusted")
