"""Following manager links upward through any number of levels.

The roster names each person's manager by name.  ``resolve_chains`` finds,
for every person, the top of the chain above them by pointer jumping: each
round joins the link table with itself so that every pointer skips twice as
many levels as before, so a chain of length L resolves in about log2(L)
rounds, each one distributed equi-join.  Lineage is cut after every round
with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor never replays earlier rounds.  Chains that loop never reach a top;
they are reported as cycles once the round limit for the roster size is hit.

A name shared by several roster rows is one node; its manager is the
smallest manager value among those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def manager_links(staff: DataFrame) -> DataFrame:
    """One link per named person: ``node`` (a name) to ``parent`` (the
    smallest manager value of that name's rows), self-links ignored."""
    return (
        staff.where(F.col("name").isNotNull() & F.col("manager").isNotNull() & (F.col("manager") != F.col("name")))
        .groupBy(F.col("name").alias("node"))
        .agg(F.min("manager").alias("parent"))
    )


def resolve_chains(staff: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per roster row: its manager, the top of its chain, the number of
    links followed to get there, and whether the chain loops."""
    links = manager_links(staff)
    state = links.select("node", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("dist"),
                         F.lit(False).alias("done"))
    nodes = links.count()
    rounds = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(nodes + 1)) + 1)
    for _ in range(rounds):
        nxt = state.select(F.col("node").alias("_n"), F.col("ptr").alias("_p"), F.col("dist").alias("_d"))
        step = state.join(nxt, state["ptr"] == nxt["_n"], "left")
        state = step.select(
            "node",
            F.coalesce("_p", "ptr").alias("ptr"),
            (F.col("dist") + F.coalesce("_d", F.lit(0))).alias("dist"),
            F.col("_n").isNull().alias("done"),
        ).checkpoint()
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    first = staff.select("code", "name", "manager")
    joined = first.join(state, first["manager"] == state["node"], "left")
    top = F.when(F.col("manager").isNull(), F.lit(None)).when(F.col("node").isNull(), F.col("manager")).when(
        F.col("done"), F.col("ptr"))
    levels = F.when(F.col("manager").isNull(), F.lit(0)).when(F.col("node").isNull(), F.lit(1)).when(
        F.col("done"), F.col("dist") + 1)
    cycle = F.coalesce(~F.col("done"), F.lit(False)) & F.col("manager").isNotNull()
    return joined.select(
        "code", "name", "manager", top.alias("top_manager"), levels.cast("int").alias("levels"), cycle.alias("cycle")
    )
