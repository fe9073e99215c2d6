"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's set holds its distinct five-word shingles under one hash
function; its sketch is the ``SKETCH`` smallest hashes.  The steps:

1. Equal sets collapse to one, named by the smallest doc_id.
2. Inverted lists: sets that retain the same three values in a row meet in a
   list.  Two sets with a similarity of 80% or more miss each other in all of
   ``LISTS`` lists with a probability below one in a million.  Sets of four
   and five shingles can have four in common and no three of them in a row,
   so sets of up to ``FEW`` shingles also meet by two values in a row.
3. Each list has a pivot, its smallest id.  Every other member is compared
   with the pivot, so a large group of copies costs one comparison a member.
4. Most members that did not link with their pivot belong to its group by
   links in other lists.  Those that do not may still link with a member: with
   one that links with the pivot only if they are fairly similar to the pivot
   themselves (the distance of two sets is a metric), and with another one that
   did not link.  These few are compared, in blocks and on their full sets,
   with the members of other groups.

A comparison with a pivot first estimates the similarity from the union of
two sketches, against a bound more than four standard deviations below the
threshold, and then confirms it on the full sets.

Components of the confirmed links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm.blocks import smallest_reached, units
from salesboard.llm.components import components
from salesboard.llm.words import mix, shingle_hashes
from salesboard.sources.sinks import materialize

SKETCH, LISTS, RUN = 128, 40, 3
FEW = 5
#: Members of a list that are compared with each other at a time.
BLOCK = 256
#: Shingles in one step of a block's matrix product.
COLUMNS = 1 << 14
SET = ["n_shingles", "set_a", "set_b"]
UNIT = ["pivot", "kind", "seekers", "others"]


def signature(text: Column) -> Column:
    """Size of each text's set, a 128-bit digest of it, and its sketch."""

    @F.arrow_udf("struct<n_shingles: bigint, set_a: bigint, set_b: bigint, sketch: array<int>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, a, b, kept = [], [], [], [np.empty(0, np.int32)]
        for value in texts:
            found = shingle_hashes(value.as_py())
            sizes.append(len(found))
            a.append(found.sum(dtype=np.uint64))
            b.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            kept.append((found[:SKETCH] >> np.uint64(33)).astype(np.int32))
        ends = pa.array(np.cumsum([*map(len, kept)]), pa.int32())
        digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
        sketches = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(kept)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *digests, sketches], [*SET, "sketch"])

    return sign(text)


def least_estimate(percent: int) -> float:
    """Estimates below this belong to pairs under the threshold (4.5 standard deviations)."""
    share = max(percent, 0) / 100
    return share - 4.5 * (share * (1 - share) / SKETCH) ** 0.5


def estimate(a: str, b: str) -> Column:
    """Similarity of two sets from their sketches: the share of the union's smallest values that both retain."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    @F.arrow_udf("boolean")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        full = lru_cache(maxsize=16)(shingle_hashes)  # a pivot meets many texts in a row
        found = []
        for x, y in zip(one, other):
            x, y = full(x.as_py()), full(y.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    side = [texts.select(F.col("doc_id").alias(i), F.col("text").alias(f"text_{i}")) for i in ("a", "b")]
    return pairs.select("a", "b").join(side[1], "b").join(side[0], "a").where(alike("text_a", "text_b")).select("a", "b").distinct()


def apart_from_pivots(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Who still has to be compared after the links with pivots.

    ``members`` has pivot, id, linked and near (similar enough to the pivot for a
    link with one that is linked); ``groups`` the node and component of all linked ids.
    Returns pivot, kind, id, component and seeks: within a pivot and kind, each row that
    seeks is to be compared with every other row that does not."""
    component = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    known = members.join(component("id"), "id", "left").join(component("pivot"), "pivot", "left")
    known = known.select("pivot", "id", "linked", "near", F.coalesce("id_component", "id").alias("component"), F.coalesce("pivot_component", "pivot").alias("of_pivot"))
    row = lambda rows, kind, seeks: rows.select("pivot", F.lit(kind).alias("kind"), "id", "component", F.lit(seeks).alias("seeks"))
    strangers = known.where("not linked and near and component <> of_pivot")
    # of those that did not link, all but the largest group seek
    rest = known.where("not linked")
    largest = rest.groupBy("pivot", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("pivot").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rest = rest.join(largest, "pivot")
    return (row(strangers, 0, True).unionByName(row(known.where("linked"), 0, False))
            .unionByName(row(rest.where("component <> largest"), 1, True)).unionByName(row(rest, 1, False)))


def deal_across(rows: DataFrame) -> DataFrame:
    """The rows of ``apart_from_pivots`` dealt into units (pivot, kind, seekers, others) of
    at most about ``BLOCK`` rows that seek and as many that do not; each row is in every unit that needs it.

    Where most of those that did not link seek, all of them are compared with
    each other instead, which takes half the rows."""
    blocks = lambda seeks: F.ceil(F.count(F.when(F.col("seeks") == seeks, 1)) / BLOCK).cast("int")
    sizes = rows.groupBy("pivot", "kind").agg(blocks(True).alias("seeking"), blocks(False).alias("sought")).where("seeking > 0 and sought > 0")
    most = (F.col("kind") == 1) & (2 * F.col("seeking") >= F.col("sought"))
    dealt = rows.join(sizes.withColumn("most", most), ["pivot", "kind"]).where("not (most and seeks)")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("seeks"), F.col("seeking")).otherwise(F.col("sought"))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.when(F.col("seeks") | F.col("most"), F.col("sought")).otherwise(F.col("seeking")) - 1))
    dealt = dealt.withColumn("own", own).withColumn("other", every)
    unit = {
        "seekers": F.when(F.col("most"), F.least("own", "other")).when(F.col("seeks"), F.col("own")).otherwise(F.col("other")),
        "others": F.when(F.col("most"), F.greatest("own", "other")).when(F.col("seeks"), F.col("other")).otherwise(F.col("own")),
    }
    return dealt.select("pivot", "kind", *[block.alias(name) for name, block in unit.items()], "id", "component")


def links_across(dealt: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the rows of a unit that belong to different components.

    The full sets of a unit are intersected at once, as a product of 0/1
    matrices over the shingles that several of them have.  What leaves a
    unit is one link a row at most, to the smallest id that its links reach."""

    def link(unit: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        ids, component, texts = zip(*unit)
        ids, component, sets = np.array(ids), np.array(component), [shingle_hashes(text) for text in texts]
        size = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        new = np.append(True, values[order][1:] != values[order][:-1])
        column, row = np.cumsum(new) - 1, np.repeat(np.arange(len(ids)), size)[order]
        several = np.bincount(column)[column] > 1
        column, row = column[several], row[several]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, (start, start + COLUMNS))
            table = np.zeros((len(ids), COLUMNS), np.float32)
            table[row[low:high], column[low:high] - start] = 1
            common += table @ table.T
        close = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        close &= component[:, None] != component[None, :]
        root = smallest_reached(ids, *np.nonzero(close))
        return root[root < ids], ids[root < ids]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, UNIT, ["id", "component", "text"]):
            yield pa.RecordBatch.from_arrays([*map(pa.array, link(unit))], ["a", "b"])

    gathered = dealt.join(texts.withColumnRenamed("doc_id", "id"), "id").repartition(*UNIT).sortWithinPartitions(*UNIT)
    return gathered.mapInArrow(compare, "a bigint, b bigint").distinct()


def inverted_lists(sets: DataFrame, run: int) -> DataFrame:
    """key and id: the lists of each set, one for every ``run`` values in a row among the first of its sketch."""
    last = F.least(F.size("sketch") - run, F.lit(LISTS - 1))
    runs = sets.where(F.size("sketch") >= run).select("id", "sketch", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return runs.select(F.xxhash64(*[F.get("sketch", F.col("at") + k) for k in range(run)]).alias("key"), "id")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``
    (doc_id, text), linking sets with 100 * intersection >= percent * union.

    component_id is the smallest doc_id that links reach; kept marks it.
    Documents without words link with nothing.  A row without doc_id links
    with nothing either, has no component and is kept."""
    docs = docs.select("doc_id", "text")
    signed = materialize(spark, docs.select("doc_id", signature(F.col("text")).alias("s")).select("doc_id", "s.*"), "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    sets = materialize(spark, named.groupBy(*SET).agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "shingle_sets")

    lists = inverted_lists(sets, RUN).unionByName(inverted_lists(sets.where(F.col("n_shingles") <= FEW), RUN - 1))
    pivots = lists.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    members = materialize(spark, lists.join(pivots, "key").where("id > pivot").select("pivot", "id").distinct(), "list_members")

    # written first: only then does Spark know how few ids they are, and need not shuffle every text to find theirs
    involved = materialize(spark, members.select("id").union(members.select("pivot")).distinct().withColumnRenamed("id", "doc_id"), "compared_ids")
    texts = materialize(spark, docs.join(involved, "doc_id", "left_semi"), "compared_texts")
    about = sets.select("id", "n_shingles", "sketch")
    pivot = about.toDF("pivot", "pivot_shingles", "pivot_sketch")
    fairly = 2 * percent - 100  # the least similarity with a pivot of what links with something linked to it
    alike = lambda least: similar_sizes("n_shingles", "pivot_shingles", least) & (F.col("estimate") >= least_estimate(least))
    pairs = members.join(about, "id").join(pivot, "pivot").withColumn("estimate", estimate("sketch", "pivot_sketch"))
    pairs = materialize(spark, pairs.select("pivot", "id", alike(percent).alias("likely"), alike(fairly).alias("near")), "pivot_pairs")
    links = materialize(spark, confirmed(pairs.where("likely").select(F.col("pivot").alias("a"), F.col("id").alias("b")), texts, percent), "pivot_links")
    groups = components(spark, links)

    linked = links.select(F.col("a").alias("pivot"), F.col("b").alias("id"), F.lit(True).alias("linked"))
    pairs = pairs.join(linked, ["pivot", "id"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    apart = materialize(spark, deal_across(apart_from_pivots(pairs, groups)), "compared_again")
    if not apart.isEmpty():
        more = materialize(spark, links_across(apart, texts, percent), "more_links")
        groups = components(spark, groups.select(F.col("component").alias("a"), F.col("node").alias("b")).where("a <> b").unionByName(more))
    groups = groups.withColumnRenamed("node", "id")
    of_set = sets.drop("sketch").join(groups, "id", "left").select(*SET, F.coalesce("component", "id").alias("component"))
    found = signed.drop("sketch").join(of_set, SET, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
