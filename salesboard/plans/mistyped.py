"""Payments whose amount was probably mistyped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.functions.text import fold
from salesboard.operators.medians import lower_medians

AMOUNT = "decimal(20,2)"


def mistyped_amounts(spark: SparkSession, payments: DataFrame, factor: int = 100) -> DataFrame:
    """Payment versions whose amount, without its sign, is ``factor`` times
    the median of their product or more, or that much smaller.

    Products are compared without case and accents, NULL being one of them.
    Repeated deliveries count once; NULL and zero amounts do not count."""
    sized = payments.where("amount <> 0").withColumns({"product_key": fold("product"), "size": F.abs("amount")})
    once = sized.groupBy("payment_id", "loaded_at").agg(F.first(F.struct("product_key", "size")).alias("row")).select("row.*")
    typical = lower_medians(spark, once, "product_key", "size").select(F.col("product_key").alias("typical_key"), F.col("median").cast(AMOUNT).alias("typical_amount"))
    far = sized.join(typical, F.col("product_key").eqNullSafe(F.col("typical_key")))
    size, usual, times = (c.cast("decimal(28,2)") for c in (F.col("size"), F.col("typical_amount"), F.lit(factor)))
    far = far.where((size >= usual * times) | (size * times <= usual)).dropDuplicates(["payment_id", "loaded_at"])
    return far.select("payment_id", "loaded_at", "paid_at", "seller_phone", "product", "amount", "typical_amount",
                      (F.col("size").cast("double") / F.col("typical_amount").cast("double")).alias("ratio"))
