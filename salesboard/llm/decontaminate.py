"""Documents that contain passages of a benchmark, also with some words
replaced.

Spaced seeds: each fixed mask picks ``1`` positions out of a short window of
words and ignores the others, so a replaced word in an ignored position
leaves the hash as it is.  Hashes of the benchmark's windows are looked up at
every position of every document.  Around a hit the two word sequences are
compared position by position, and only an overlap of ``WINDOW`` words of
which at most ``WINDOW - MIN_EQUAL`` differ counts.

The benchmark's hashes are broadcast in blocks of at most ``BLOCK_ROWS``
rows: a benchmark of any size is a series of lookups, each with a table of
known size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize

#: Any 13 words with up to 2 replaced, and any 8 with up to 1, hold a window that one of the masks matches.
MASKS = ("1111101", "11001111", "10110111")
WINDOW, MIN_EQUAL = 13, 11
#: Items too short for the masks are looked for whole, by their first words.
SHORT_MASK = "11111"
#: Words of the shortest item that is looked for with a word replaced.
SHORTEST = 8
BLOCK_ROWS = 500_000


def words(text: Column) -> Column:
    """Lower-cased words between white space; an empty text has one empty word."""
    return F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\v\f\r")), r"\s+")


def seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row for each position ``at`` and mask that fits there, with the
    hash of the words under the mask's ones."""
    last = F.greatest(F.lit(0), F.size("words") - min(map(len, masks)))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    made = [F.when(F.col("at") + len(mask) <= F.size("words"),
                   F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"]))
            for mask in masks]
    return rows.select("*", F.explode(F.array(*made)).alias("hash")).where("hash is not null")


def context() -> tuple[Column, Column]:
    """Number of words before ``at`` that are kept, and the words around it."""
    before = F.least(F.lit(WINDOW - 1), "at")
    return before, F.slice("words", F.col("at") - before + 1, 3 * WINDOW)


def best_overlap() -> Column:
    """Most equal words in any window of a hit's two aligned stretches."""
    before = F.least("before", "item_before")
    a, b = (F.slice(w, F.col(n) - before + 1, 3 * WINDOW) for w, n in (("around", "before"), ("item_around", "item_before")))
    size = F.least(F.size(a), F.size(b))
    equal = F.zip_with(F.slice(a, F.lit(1), size), F.slice(b, F.lit(1), size), lambda x, y: (x == y).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), size - WINDOW + 1))
    return F.array_max(F.transform(starts, lambda i: F.aggregate(F.slice(equal, i, WINDOW), F.lit(0), lambda x, y: x + y)))


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and n_equal (equal words in the best window of
    ``WINDOW``) of every document and benchmark item that share a passage.

    Of an item shorter than ``WINDOW`` words all words but one must be found,
    and of one shorter than ``SHORTEST`` words all.  Items of fewer than five
    words, which stand in many texts by chance, NULL texts and empty texts match nothing.  Rows that repeat a doc_id or item_id give one result together."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words"))
    short = items.where(F.size("words").between(len(SHORT_MASK), SHORTEST - 1))
    items, masks = seeds(items.where(F.size("words") >= SHORTEST), MASKS), MASKS
    if not short.isEmpty():
        items, masks = items.unionByName(seeds(short, (SHORT_MASK,)).where("at = 0")), (*MASKS, SHORT_MASK)
    before, around = context()
    items = items.select("hash", "item_id", before.alias("item_before"), around.alias("item_around"), F.least(F.size("words"), F.lit(WINDOW)).alias("item_size"))
    items = materialize(spark, items, "leak_seeds")
    n_blocks = max(1, -(-items.count() // BLOCK_ROWS))
    at = seeds(docs.select("doc_id", words(F.col("text")).alias("words")), masks)
    blocks = [at.join(F.broadcast(items.where(F.pmod("hash", F.lit(n_blocks)) == b)), "hash") for b in range(n_blocks)]
    hits = reduce(DataFrame.unionByName, blocks)
    # only the words around a hit leave the lookup; the comparison runs after them, where the result is grouped
    hits = hits.select("doc_id", "item_id", "item_before", "item_around", "item_size", before.alias("before"), around.alias("around")).repartition("doc_id", "item_id")
    size = F.col("item_size")
    least = F.when(size < SHORTEST, size).when(size < WINDOW, size - 1).otherwise(MIN_EQUAL)
    best = F.max(F.struct((best_overlap() - least).alias("spare"), least.alias("least"))).alias("best")
    # a condition on the maximum stays above the lookup, whose generated code may only hold plain expressions
    return hits.groupBy("doc_id", "item_id").agg(best).where("best.spare >= 0").select("doc_id", "item_id", F.expr("best.spare + best.least").alias("n_equal"))
