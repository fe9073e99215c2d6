"""Ranking within groups matches rank() over a window, also when one group
holds most rows and values tie across slices."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesboard.operators.ranking import rank_within
from tests.oracle import multiset


@pytest.mark.parametrize("buckets", [1, 3, 32])
def test_rank_within_matches_window_rank(spark, buckets):
    rng = random.Random(buckets)
    rows = []
    for i in range(2000):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        score = None if rng.random() < 0.05 else float(rng.randint(0, 40))
        rows.append((i, group, score))
    df = spark.createDataFrame(rows, "id int, g string, s double")
    got = rank_within(df, F.col("g"), "s", buckets=buckets)
    w = Window.partitionBy("g").orderBy(F.col("s").desc_nulls_last())
    want = df.withColumn("rank", F.rank().over(w).cast("int"))
    assert multiset(got.select("id", "g", "s", "rank").collect()) == multiset(want.collect())
