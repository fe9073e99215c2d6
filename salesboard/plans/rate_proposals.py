"""Commission rates for products whose name in the feed has no rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.text import fold


def words(text: Column | str) -> Column:
    """``fold`` with one space for everything between letters and digits."""
    return F.trim(F.regexp_replace(fold(text), r"[^\p{L}\p{N}]+", " "))


def common(column: str) -> Column:
    """The value that all rows of a group have; NULL if they differ."""
    return F.when((F.min(column) == F.max(column)) & (F.count(column) == F.count(F.lit(1))), F.min(column)).alias(column)


def named_products(sold: DataFrame, rated: DataFrame) -> DataFrame:
    """product_key and named_product: the longest of the names in ``rated``
    (name) that stands in the product as whole words; of equally long ones the first.

    A product's runs of words are looked up by equality, so no product is
    compared with every name; runs are no longer than the longest name."""
    longest = rated.agg(F.max(F.size(F.split("name", " ")))).scalar()
    product = sold.select("product_key", F.split(words("product_key"), " ").alias("parts"), longest.alias("longest")).distinct()
    starts = product.where("longest is not null").select("*", F.posexplode("parts").alias("start", "part"))
    lengths = F.sequence(F.lit(1), F.least("longest", F.size("parts") - F.col("start")))
    runs = starts.select("product_key", "parts", "start", F.explode(lengths).alias("length"))
    runs = runs.select("product_key", F.array_join(F.slice("parts", F.col("start") + 1, F.col("length")), " ").alias("name"))
    best = F.min(F.struct((-F.length("name")).alias("shorter"), "name"))["name"]
    return runs.join(rated, "name").groupBy("product_key").agg(best.alias("named_product"))


def missing_rate_proposals(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Every insurer and product sold without a commission rate, with the
    rated product that its name contains and that product's rates at the same insurer.

    Any insurer's products can be named.  A rate on which the insurer's rows
    disagree is NULL, as is one that the insurer does not have."""
    keys = ["provider_key", "product_key"]
    folded = lambda rows: rows.withColumns({"provider_key": fold("provider"), "product_key": fold("product")})
    sold = folded(payments.where("provider is not null and product is not null")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
    unrated = sold.join(folded(rates).select(*keys), keys, "left_anti")

    names = rates.select(words("product").alias("name")).where("name <> ''").distinct()
    known = rates.groupBy(words("provider").alias("insurer"), words("product").alias("named_product")).agg(common("bonus_rate"), common("conversion_rate"))
    found = unrated.join(named_products(unrated, names), "product_key", "left").withColumn("insurer", words("provider_key"))
    return found.join(known, ["insurer", "named_product"], "left").select(
        *keys, "payment_rows", "amount", "named_product", "bonus_rate", "conversion_rate")
