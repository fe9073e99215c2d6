"""Exact medians of groups of any size.

``percentile`` would gather all values of a group in one task.  Here equal
values are counted first, Spark sorts the counts over all tasks, and only the
stretch that holds the middle value is searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize


def lower_medians(spark: SparkSession, rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median``: the middle ``value`` of each key, of an even
    number the smaller of the two.  NULL is a key of its own; NULL values do not count."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    # each stretch of the sorted counts is one task's; writing it fixes where the stretches end
    counts = materialize(spark, counts.repartitionByRange("key", "value").withColumn("stretch", F.spark_partition_id()), "value_counts")
    stretches = counts.groupBy("key", "stretch").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("key").orderBy("stretch")) - F.col("n")
    middle = F.expr("(total + 1) div 2 - before")  # its position in the stretch that holds it
    stretches = stretches.withColumns({"before": before, "total": F.sum("n").over(Window.partitionBy("key"))}).withColumn("position", middle)
    stretches = stretches.where("position between 1 and n").select(F.col("key").alias("in_key"), F.col("stretch").alias("in_stretch"), "position")
    near = counts.join(stretches, F.col("key").eqNullSafe(F.col("in_key")) & (F.col("stretch") == F.col("in_stretch")))
    reached = F.sum("n").over(Window.partitionBy("key", "stretch").orderBy("value"))
    return near.withColumn("reached", reached).where("reached >= position").groupBy(F.col("key").alias(key)).agg(F.min("value").alias("median"))
