"""Comparing all members of a group in bounded units of work.

A group's members are dealt into blocks; each pair of blocks (and each block
with itself) is one unit, so that no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_blocks(members: DataFrame, group: list[str], member: str, block: int) -> DataFrame:
    """Rows of groups with two members or more, once for every unit (``low``,
    ``high``) that their block ``own`` takes part in, gathered by unit."""
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(member), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("n", "blocks", "other")
    unit = [*group, "low", "high"]
    return dealt.repartition(*unit).sortWithinPartitions(*unit)


def units(batches: Iterator[pa.RecordBatch], unit: list[str], columns: list[str]) -> Iterator[list[tuple]]:
    """The rows (``columns``) of each unit with two rows or more; array columns stay Arrow scalars."""
    at, rows = None, []
    for batch in batches:
        keys = zip(*(batch[c].to_pylist() for c in unit))
        values = (batch[c] if pa.types.is_list(batch[c].type) else batch[c].to_pylist() for c in columns)
        for key, row in zip(keys, zip(*values)):
            if key != at:
                if len(rows) > 1:
                    yield rows
                at, rows = key, []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest id that links between positions ``a`` and ``b`` reach."""
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    return root
