"""Removal of lines that many documents share, against an index of line
hashes kept as levelled sorted runs.

The index (``LineRuns``) grows batch by batch.  A batch of documents is
reduced to one row per line key, merge-anti-joined with the runs so that
keys already known to be repeated are not stored again, and added as a new
sorted run.  When a level holds ``FAN_IN`` runs they are merged into one run
of the next level, so a key is rewritten a logarithmic number of times.
Everything is DataFrame functions; runs are Parquet tables under the
session's shared work folder.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys are stored as two independent 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.sources.sinks import materialize

FAN_IN = 4
#: Texts of this size are one batch; from there on, each doubling adds one, so that documents are read a few times only.
BATCH_BYTES = 64 << 20
MIN_CHARS, MIN_DOCS = 20, 3
KEY = ["key_a", "key_b"]


def lines(text: Column) -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The key of a line, as bytes read as Latin-1.

    Read so, ``lower`` turns A-Z into a-z and maps the bytes of other
    characters one to one (no two UTF-8 texts that differ beyond A-Z meet),
    at a fraction of the cost of ``translate``."""
    return F.lower(F.decode(F.encode(F.trim(line, F.lit(" \t\n\v\f\r")), "UTF-8"), "ISO-8859-1"))


def line_hashes(docs: DataFrame, distinct: bool, min_chars: int) -> DataFrame:
    """doc_id, row_hash, pos, key_a, key_b of every line whose key has at
    least ``min_chars`` characters; with ``distinct`` each key once a document, without pos."""
    long_enough = F.char_length(F.trim(F.col("line"), F.lit(" \t\n\v\f\r"))) >= min_chars
    row = docs.select("doc_id", F.xxhash64("text").alias("row_hash"), F.posexplode(lines(F.col("text"))).alias("pos", "line"))
    keyed = row.where(long_enough).withColumn("key", line_key(F.col("line")))
    hashed = keyed.select("doc_id", "row_hash", "pos", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"))
    return hashed.drop("row_hash", "pos") if distinct else hashed


class LineRuns:
    """Sorted runs of (key, n_docs, last_doc) by level."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS):
        self.spark, self.min_docs, self.min_chars = spark, min_docs, min_chars
        self.levels: list[list[DataFrame]] = [[]]

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        """One row per key over several runs."""
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far, with the largest doc_id that holds each."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("n_docs") >= self.min_docs).select(*KEY, "last_doc")

    def add(self, docs: DataFrame) -> None:
        """Add the lines of a batch of documents.

        Batches come in falling order of doc_id: once a key is settled (in
        ``min_docs`` documents of one run), later batches cannot change its
        last document, and their rows of it are left out of the new run."""
        each = line_hashes(docs, True, self.min_chars).groupBy(*KEY, "doc_id").agg(F.lit(1).alias("n"))
        batch = each.groupBy(*KEY).agg(F.sum("n").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("n_docs") >= self.min_docs).select(*KEY)
            batch = batch.join(settled.hint("merge"), KEY, "left_anti")
        self.levels[0].append(self.write(batch))
        for depth, level in enumerate(self.levels):
            if len(level) >= FAN_IN:
                self.levels[depth] = []
                self.levels += [[]] * (depth + 2 - len(self.levels))
                self.levels[depth + 1] = [*self.levels[depth + 1], self.write(self.merged(level))]

    def write(self, rows: DataFrame) -> DataFrame:
        return materialize(self.spark, rows.sortWithinPartitions(*KEY), "line_runs")


def batches(docs: DataFrame, count: int | None = None) -> list[DataFrame]:
    """``docs`` in ``count`` ranges of doc_id of about equal size, largest ids
    first; NULL ids come last.  By default the count follows the size of the texts."""
    if count is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        count = 1 + (size // BATCH_BYTES).bit_length()
    cuts = docs.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)], 1000)).first()[0] if count > 1 else None
    edges = [None, *sorted(set(cuts or [])), None]
    doc_id = F.col("doc_id")
    found = []
    for low, high in reversed(list(zip(edges, edges[1:]))):
        inside = F.lit(True) if low is None else doc_id > low
        found.append(docs.where(inside if high is None else inside & (doc_id <= high)))
    if len(found) > 1:
        found[-1] = docs.where((doc_id <= edges[1]) | doc_id.isNull())
    return found


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        n_batches: int | None = None) -> DataFrame:
    """``docs`` with each text replaced by its kept lines, and columns
    n_lines (before) and n_dropped.

    A key of at least ``min_chars`` characters in at least ``min_docs``
    documents keeps its lines only in the largest doc_id that holds it.
    Other columns stay as they are, whatever their names; one called n_lines
    or n_dropped is replaced.  Rows that repeat a doc_id count as one document.  A NULL
    doc_id counts as no document of its own and is smaller than any other.
    Empty and NULL texts become one empty line."""
    runs = LineRuns(spark, min_docs, min_chars)
    texts = docs.select("doc_id", "text")
    for batch in batches(texts, n_batches):
        runs.add(batch)
    found = line_hashes(texts, False, min_chars).join(runs.repeated(), KEY)
    lost = found.where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last_doc")))
    lost = lost.groupBy("doc_id", "row_hash").agg(F.array_sort(F.collect_list("pos")).alias("lost"))
    # whole rows are one column here, so that no name of theirs meets one of ours
    rows = docs.select(F.struct("*").alias("row"))
    row = lambda name: F.col("row").getField(name)
    joined = rows.join(lost, row("doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(row("text")) == F.col("row_hash")), "left")
    kept = joined.select("row", "lost", lines(row("text")).alias("lines"))
    counts = {"n_lines": F.size("lines").cast("bigint"), "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("bigint")}
    others = [(kept_text() if name == "text" else row(name)).alias(name) for name in docs.columns if name not in counts]
    return kept.select(*others, *[count.alias(name) for name, count in counts.items()])


def kept_text() -> Column:
    """``lines`` without those whose sorted numbers are in ``lost``: the slices between them stay."""
    lost = F.coalesce("lost", F.array().cast("array<int>"))
    ends = F.concat(lost, F.array(F.size("lines")))
    starts = F.concat(F.array(F.lit(-1)), lost)
    pieces = F.zip_with(starts, ends, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1))
    return F.array_join(F.flatten(pieces), "\n")
