"""How reversals, repeats and corrections change sales that were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.config import tax_preset
from salesboard.operators.attribution import in_channel
from salesboard.operators.pricing import rated_payments
from salesboard.sources.tables import Inputs

MONEY, BONUS = "decimal(38,2)", "decimal(38,6)"


def reversals_by_agent(inputs: Inputs) -> DataFrame:
    """Per month and seller code: reversed payments, their amount and share of
    gross sales, and how many arrived after the month had closed.

    Payments are summed per phone before they meet the roster, so a phone
    with many payments is one row a month in the join."""
    month = F.trunc(F.col("paid_at").cast("date"), "month")
    reversal = F.col("amount") < 0
    late = reversal & (F.trunc(F.col("loaded_at").cast("date"), "month") > month)
    per_phone = inputs.payments.where("paid_at is not null").groupBy("seller_phone", month.alias("month")).agg(
        F.count_if(reversal).alias("reversals"),
        F.sum(F.when(reversal, F.col("amount"))).alias("reversal_amount"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("gross_amount"),
        F.count_if(late).alias("late_reversals"),
        F.sum(F.when(late, F.col("amount"))).alias("late_reversal_amount"),
    )
    sellers = inputs.staff.select(F.col("phone").alias("seller_phone"), F.trim("code").alias("code"))
    money = {c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY) for c in ("reversal_amount", "gross_amount", "late_reversal_amount")}
    sums = per_phone.join(sellers, "seller_phone").groupBy("month", "code").agg(
        F.sum("reversals").alias("reversals"), F.sum("late_reversals").alias("late_reversals"),
        *[total.alias(c) for c, total in money.items()],
    )
    share = -F.col("reversal_amount").cast("double") / F.nullif(F.col("gross_amount").cast("double"), F.lit(0.0))
    return sums.where("reversals > 0").select(
        "month", "code", "reversals", "reversal_amount", "gross_amount", share.alias("reversal_share"),
        "late_reversals", "late_reversal_amount",
    )


def report_overstatement_bridge(inputs: Inputs) -> DataFrame:
    """Per month, the steps from reported to real sales: repeated deliveries,
    then superseded versions, then further roster rows with the seller's phone.

    All versions of a payment are brought together once; what meets the
    roster is one row per phone and month."""
    amount = F.coalesce("amount", F.lit(0).cast("decimal(20,2)")).alias("amount")
    delivered = inputs.payments.select("payment_id", "loaded_at", "paid_at", "seller_phone", amount).repartition("payment_id")
    versions = delivered.groupBy("payment_id", "loaded_at").agg(
        F.first(F.struct("paid_at", "seller_phone", "amount")).alias("row"), F.count(F.lit(1)).alias("copies"),
    )
    latest = F.col("loaded_at") == F.max("loaded_at").over(Window.partitionBy("payment_id"))
    versions = versions.select("row.*", "copies", latest.alias("latest")).where("paid_at is not null")
    per_phone = versions.groupBy("seller_phone", F.trunc(F.col("paid_at").cast("date"), "month").alias("month")).agg(
        F.sum(F.col("amount") * F.col("copies")).alias("every"), F.sum("amount").alias("once"),
        F.sum(F.when(F.col("latest"), F.col("amount")).otherwise(0)).alias("current"),
    )
    matches = inputs.staff.groupBy(F.col("phone").alias("seller_phone")).agg(F.count(F.lit(1)).alias("matches"))
    total = lambda value: F.sum(value).cast(MONEY)
    return per_phone.join(matches, "seller_phone").groupBy("month").agg(
        total(F.col("every") * F.col("matches")).alias("reported_amount"),
        total((F.col("every") - F.col("once")) * F.col("matches")).alias("repeated_deliveries"),
        total((F.col("once") - F.col("current")) * F.col("matches")).alias("superseded_versions"),
        total(F.col("current") * (F.col("matches") - 1)).alias("repeated_matches"),
        total("current").alias("real_amount"),
    )


def commission_true_up(inputs: Inputs, channel: str = "Core Agency", preset: str = "agent") -> DataFrame:
    """Per agent and month, the commission known when the month closed, the
    commission due now, and the adjustment that settles the difference.

    A month closes at its end: then the current version of a payment was the
    last one loaded before.  All versions of a payment are brought together
    once.  Versions that count in both states are summed per phone before they
    meet the roster; only the few that count in one keep their payment_id."""
    delivered = inputs.payments.where("loaded_at is not null").select("payment_id", "loaded_at", "paid_at", "seller_phone", "provider", "product", "amount")
    versions = delivered.repartition("payment_id").groupBy("payment_id", "loaded_at").agg(
        F.first(F.struct("paid_at", "seller_phone", "provider", "product", "amount")).alias("row"))
    month = F.trunc(F.col("row.paid_at").cast("date"), "month")
    closing = F.add_months(month, 1).cast("timestamp_ntz")
    following = F.lead("loaded_at").over(Window.partitionBy("payment_id").orderBy("loaded_at"))
    versions = versions.select(
        "payment_id", "row.*", month.alias("month"), following.isNull().alias("due"),
        ((F.col("loaded_at") < closing) & F.coalesce(following >= closing, F.lit(True))).alias("closed"))
    counted = versions.where("month is not null and seller_phone is not null and (due or closed)")

    tax = tax_preset(preset)
    priced = rated_payments(counted, inputs.rates, (tax,))
    bonus = F.col("bonus_rate_sum") * F.col(f"net_{tax.name}")
    changed = F.when(F.col("due") != F.col("closed"), F.col("payment_id"))
    per_phone = priced.groupBy("seller_phone", "month", changed.alias("changed_id")).agg(
        F.sum(F.when(F.col("closed"), bonus)).alias("closed_bonus"), F.sum(F.when(F.col("due"), bonus)).alias("due_bonus"))
    sellers = in_channel(inputs.staff, channel).select(F.col("phone").alias("seller_phone"), F.trim("code").alias("code"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(BONUS).alias(c)
    sums = per_phone.join(sellers, "seller_phone").groupBy("month", "code").agg(
        total("closed_bonus"), total("due_bonus"), F.count_distinct("changed_id").alias("changed_payments"))
    return sums.select("month", "code", "closed_bonus", "due_bonus",
                       (F.col("due_bonus") - F.col("closed_bonus")).cast(BONUS).alias("adjustment"), "changed_payments")
