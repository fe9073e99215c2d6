"""Connected components of a graph of links, as a distributed job.

Every round, each node learns the smallest id among its neighbours' labels
and then follows its label once more (pointer jumping), which shortens long
chains by half.  Rounds are written to the shared work folder, so the plan
stays short and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (the smallest id that links reach) of every node in ``links`` (a, b)."""
    edges = materialize(spark, links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(spark, edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("up"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        new = lower.join(jump, "up").select("node", F.least("up", "top").alias("component"), (F.least("up", "top") < F.col("old")).alias("changed"))
        new = materialize(spark, new, "labels")
        if new.where("changed").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
