"""Removal of passages that repeat an earlier document, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller doc_id.  All suffixes of a corpus are too many to
exchange, so only sampled ones are: in every string of ``LENGTH`` bytes the
grams of ``GRAM`` bytes with the smallest hash are anchors, and equal strings
have equal anchors.

1. Every document reports its anchors; those seen in one document only are
   dropped.  Hashes travel packed, by ranges of the hash; many ranges are
   reached through levels of wider ones.
2. Documents with repeated anchors make sorted runs of the suffixes that
   start there, front-coded, with the bytes before the anchor as a tail.  Of
   equal suffixes in a run only those of the smallest doc_id are sent; the
   others are settled at once, so a passage in a third of all documents
   sends one suffix a run.
3. Ranges of suffixes are merged by loser trees, level by level.  Where neighbours share an
   anchor, the strings around it are settled by the smallest doc_id that has each.
4. The settled spans are cut out of the texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm.suffix_runs import front_code, merge_runs
from salesboard.llm.words import MULTIPLIER, mix
from salesboard.sources.sinks import materialize

LENGTH, GRAM = 50, 16
BEFORE = LENGTH - GRAM
KEY_BYTES = 5 + LENGTH + BEFORE + 2
#: Bytes of text whose anchors or suffixes form one run, and that one range of hashes stands for.
RUN_BYTES, RANGE_BYTES = 8 << 20, 12 << 20
#: Rows that a run or task sends at each level of an exchange.
FAN = 256
#: Settled spans in one row, and suffixes that are settled at once.
STEP = 30_000
LOW = np.uint64((1 << 40) - 1)
SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if width > size else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in ``data``: grams with the smallest hash of some string of ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    grams = mix(eights[:-8] * MULTIPLIER + mix(eights[8:]))
    width = LENGTH - GRAM + 1
    least = sliding(grams, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero(sliding(padded, width, np.maximum) == grams)
    return at, grams[at]


def text_runs(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[list[tuple]]:
    """Rows (text as bytes first) in lists of about ``RUN_BYTES`` of text."""
    rows, size = [], 0
    for batch in batches:
        for text, *others in zip(batch["text"], *(batch[c] for c in columns)):
            data = (text.as_py() or "").encode()
            rows.append((data, *(x.as_py() for x in others)))
            size += len(data)
            if size > RUN_BYTES:
                yield rows
                rows, size = [], 0
    yield rows


def widths(ranges: int) -> list[int]:
    """How many ranges a row stands for at each level of an exchange, down to one.

    A task sends at most about ``FAN`` rows a level, so that rows grow in
    proportion to the text and not with the product of runs and ranges."""
    depth = 1
    while FAN**depth < ranges:
        depth += 1
    fan = next(fan for fan in range(1, FAN + 1) if fan**depth >= ranges)
    return [fan**level for level in reversed(range(depth))]


def deal(place: np.ndarray, width: int, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """The task to send to and the positions in ``place`` (a range each) for every group of ``width`` ranges.

    The tasks of a group's ranges share its rows: each sending task uses one of them."""
    group = place // width
    order = np.argsort(group, kind="stable")
    turn = TaskContext.get().partitionId()
    for mine in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
        first = int(group[mine[0]]) * width
        yield first + turn % min(width, ranges - first), mine


def one_holder(grams: np.ndarray, docs: np.ndarray, several: np.ndarray) -> tuple[tuple, tuple]:
    """Each gram with its smallest doc_id and whether it has several (``several``
    says so of what was left out before), and the pairs of gram and doc_id beyond that."""
    order = np.lexsort((docs, grams))
    grams, docs, several = grams[order], docs[order], several[order]
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    starts = np.flatnonzero(new)
    if not len(starts):
        return (grams, docs, several), (grams, docs)
    first = np.repeat(docs[starts], np.diff(np.append(starts, len(grams))))
    more = docs > first
    more[1:] &= (docs[1:] != docs[:-1]) | new[1:]
    return (grams[starts], docs[starts], np.logical_or.reduceat(several | more, starts)), (grams[more], docs[more])


def repeated_anchors(docs: DataFrame, ranges: int) -> DataFrame:
    """doc_id and grams (the low 40 bits of each hash, packed by ``squeeze``) of anchors found in two documents or more.

    Of the documents that share an anchor in one run, or in one task of a
    later level, only the first goes on to be compared; the others are known
    to repeat it.  So no task holds all documents of an anchor."""
    levels = widths(ranges)
    kind = "part int, grams binary, ids binary, several binary"

    def row(part: int, grams: np.ndarray, docs: np.ndarray, several: np.ndarray | None = None) -> pa.RecordBatch:
        values = squeeze(grams), squeeze(docs), None if several is None else squeeze(several)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([v], pa.binary()) for v in values)], ["part", "grams", "ids", "several"])

    def send(width: int, grams: np.ndarray, docs: np.ndarray, several: np.ndarray) -> Iterator[pa.RecordBatch]:
        (grams, docs, several), (known, holders) = one_holder(grams, docs, several)
        if len(known):
            yield row(int(holders[0] % ranges), known & LOW, holders)
        for part, mine in deal(((grams >> np.uint64(40)) % np.uint64(ranges)).astype(np.int64), width, ranges):
            yield row(part, grams[mine] if width > 1 else grams[mine] & LOW, docs[mine], several[mine])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(None, text_runs(batches, ["doc_id"])):
            found = [anchors(data)[1] for data, _ in rows]
            grams = np.concatenate(found)
            yield from send(levels[0], grams, np.repeat(np.array([doc for _, doc in rows], np.int64), [*map(len, found)]), np.zeros(len(grams), bool))

    def received(batches: Iterator[pa.RecordBatch], waiting: list[tuple]) -> Iterator[tuple]:
        """The pairs known to be repeated; the others are added to ``waiting``."""
        for grams, ids, several in (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("grams", "ids", "several")))):
            pairs = expand(grams, np.uint64), expand(ids, np.int64)
            if several is None:
                yield pairs
            else:
                waiting.append((*pairs, expand(several, bool)))

    def forward(width: int) -> Callable:
        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting = []
            for pairs in received(batches, waiting):
                yield row(TaskContext.get().partitionId(), *pairs)
            if waiting:
                yield from send(width, *map(np.concatenate, zip(*waiting)))

        return combine

    def by_document(width: int, grams: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part, mine in deal((mix(docs.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64), width, ranges):
            mine = mine[np.argsort(docs[mine], kind="stable")]
            yield row(part, grams[mine], docs[mine])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for pairs in received(batches, waiting):
            yield from by_document(levels[0], *pairs)
        if waiting:
            (grams, docs, several), more = one_holder(*map(np.concatenate, zip(*waiting)))
            yield from by_document(levels[0], *map(np.concatenate, zip((grams[several], docs[several]), more)))

    def regroup(width: int) -> Callable:
        def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = list(received(batches, []))
            if rows:
                yield from by_document(width, *map(np.concatenate, zip(*rows)))

        return pass_on

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(received(batches, []))
        if not rows:
            return
        grams, docs = map(np.concatenate, zip(*rows))
        order = np.argsort(docs, kind="stable")
        ids, at = np.unique(docs[order], return_index=True)
        grams, at = grams[order], np.append(at, len(docs))
        for i in range(0, len(ids), 10_000):
            ends = at[i : i + 10_001]
            yield pa.RecordBatch.from_arrays([pa.array(ids[i : i + 10_000]), pa.array([squeeze(grams[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "grams"])

    # in a fixed order, so that a task that runs again makes the same runs
    rows = docs.sortWithinPartitions("doc_id").mapInArrow(report, kind)
    for step in [*map(forward, levels[1:]), compare, *map(regroup, levels[1:])]:
        rows = rows.repartitionById(ranges, "part").mapInArrow(step, kind)
    return rows.repartitionById(ranges, "part").mapInArrow(gather, "doc_id bigint, grams binary")


def squeeze(values: np.ndarray) -> bytes:
    """``values`` compressed, with the bytes of equal weight side by side; suffixes are the bulk of what is exchanged."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T), 3)


def expand(packed: bytes, kind: type) -> np.ndarray:
    """The values that ``squeeze`` packed, in one dimension."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def around_anchors(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (a row of bytes each), doc_ids and places of the wanted anchors in ``rows`` (bytes, doc_id, grams), sorted by key.

    A place is a position in a text, with half the text's CRC-32 in the upper
    32 bits: it tells apart texts that share a doc_id.

    A key has the anchor's hash, the bytes from the anchor on, those before
    it from right to left, and the numbers of both that the text really has."""
    texts, docs, grams = zip(*rows)
    found = [anchors(data) for data in texts]
    row = np.repeat(np.arange(len(rows)), [len(at) for at, _ in found])
    at, gram = (np.concatenate(x) for x in zip(*found))
    tag = np.arange(len(rows), dtype=np.uint64) << np.uint64(40)
    wanted = [expand(g, np.uint64) for g in grams]
    mine = np.isin(tag[row] | gram & LOW, np.repeat(tag, [*map(len, wanted)]) | np.concatenate(wanted))
    row, at, gram = row[mine], at[mine], mix(gram[mine])  # anchors have small hashes; mixed again they fill all ranges evenly

    size = np.array([*map(len, texts)])
    start = np.cumsum(size + LENGTH) - size - LENGTH
    padded = np.frombuffer(bytes(BEFORE) + b"".join(data + bytes(LENGTH) for data in texts), np.uint8)
    near = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + LENGTH)[start[row] + at]
    counts = np.stack([np.minimum(at, BEFORE), np.minimum(size[row] - at, LENGTH)], axis=1).astype(np.uint8)
    keys = np.concatenate([gram.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5], near[:, BEFORE:], near[:, :BEFORE][:, ::-1], counts], axis=1)
    order = np.argsort(keys.view(f"S{KEY_BYTES}").ravel(), kind="stable")
    text = np.array([zlib.crc32(data) >> 1 for data in texts]) << 32
    return keys[order], np.array(docs, np.int64)[row[order]], (text[row] + at)[order]


def first_holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, where each distinct one starts and the smallest doc_id that has it."""
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    return starts, np.minimum.reduceat(docs, starts)


def suffix_spans(texts: DataFrame, ranges: int) -> DataFrame:
    """doc_id, start and end (places) of bytes to remove from ``texts`` (doc_id, text, grams); spans may overlap."""
    names, levels = ["part", "shared", "rest", "ids", "places"], widths(ranges)

    def pack(part: int, *columns: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([x if x is None else squeeze(x)], pa.binary()) for x in columns)], names)

    def send(width: int, keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sorted suffixes by their ranges, without those that an earlier document has as well."""
        starts, first = first_holders(keys, docs)
        first = np.repeat(first, np.diff(np.append(starts, len(keys))))
        before, after = keys[:, -2].astype(np.int64), keys[:, -1].astype(np.int64)
        known = (docs > first) & (before + after >= LENGTH)
        spans = np.stack([at - before, at + after], axis=1)[known]
        for i in range(0, len(spans), STEP):  # settled here; the merge only passes them on
            yield pack(int(docs[known][i] % ranges), None, None, docs[known][i : i + STEP], spans[i : i + STEP])

        keys, docs, at = (x[docs == first] for x in (keys, docs, at))
        top = np.concatenate([np.zeros((len(keys), 3), np.uint8), keys[:, :5]], axis=1).view(">u8").ravel().astype(np.uint64)
        for part, mine in deal((top * np.uint64(ranges) >> np.uint64(40)).astype(np.int64), width, ranges):
            yield pack(part, *front_code(keys[mine]), docs[mine], at[mine])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(None, text_runs(batches, ["doc_id", "grams"])):
            found = around_anchors(rows)
            if len(found[0]):
                yield from send(levels[0], *found)

    def received(batches: Iterator[pa.RecordBatch], runs: list[tuple]) -> Iterator[tuple]:
        """doc_ids and places of the settled spans; runs of suffixes are added to ``runs``."""
        for shared, rest, ids, places in (row for b in batches for row in zip(*(b[c].to_pylist() for c in names[1:]))):
            ids, places = expand(ids, np.int64), expand(places, np.int64)
            if shared is None:
                yield ids, places.reshape(-1, 2)
            else:
                runs.append((expand(shared, np.uint8).tobytes(), expand(rest, np.uint8).tobytes(), ids, places))

    def merged(runs: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys, what each shares with the one before, doc_ids and places of all runs in one order."""
        keys, source, shared = zip(*merge_runs([(s, r) for s, r, _, _ in runs], KEY_BYTES))
        keys, shared = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, KEY_BYTES), np.array(shared)
        order = np.empty(len(keys), np.int64)
        order[np.argsort(source, kind="stable")] = np.arange(len(keys))
        docs, at = (np.concatenate([r[i] for r in runs])[order] for i in (2, 3))
        return keys, shared, docs, at

    def longer_runs(width: int) -> Callable:
        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs = []
            for ids, places in received(batches, runs):
                yield pack(TaskContext.get().partitionId(), None, None, ids, places)
            if runs:
                keys, _, docs, at = merged(runs)
                yield from send(width, keys, docs, at)

        return combine

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for ids, places in received(batches, runs):
            yield as_spans(ids, *places.T)
        if runs:
            keys, shared, docs, at = merged(runs)
            # whole anchors at a time, about STEP suffixes
            edges = np.append(np.flatnonzero(shared < 5 + GRAM), len(keys))
            edges = np.unique(edges[np.searchsorted(edges, np.append(np.arange(0, len(keys), STEP), len(keys)))])
            for a, b in zip(edges, edges[1:]):
                yield settle(keys[a:b], shared[a:b], docs[a:b], at[a:b])

    kind = "part int, shared binary, rest binary, ids binary, places binary"
    rows = texts.sortWithinPartitions("doc_id").mapInArrow(sort, kind)
    for step in map(longer_runs, levels[1:]):
        rows = rows.repartitionById(ranges, "part").mapInArrow(step, kind)
    return rows.repartitionById(ranges, "part").mapInArrow(merge, "doc_id bigint, start bigint, end bigint")


def as_spans(docs: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (docs, start, end)], schema=SPAN)


def settle(keys: np.ndarray, shared: np.ndarray, docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Spans of the strings that a smaller doc_id has around the same anchor.

    ``keys`` are sorted; ``shared`` is the length of each one's common prefix
    with the key before it.  All strings of ``LENGTH`` bytes that start the
    same number of bytes before an anchor are compared at once, by 64-bit hashes."""
    starts, first = first_holders(keys, docs)
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    before, after = keys[:, -2].astype(np.int64), keys[:, -1].astype(np.int64)

    anchor = np.cumsum(shared[starts] < 5 + GRAM) - 1
    alone = np.bincount(anchor)[anchor] == 1
    some = np.flatnonzero(~alone)
    one, holder, key = starts[some], first[some], keys[starts[some]]
    hashes = [mix(anchor[some].astype(np.uint64) + MULTIPLIER)]
    for k in range(5 + GRAM, 5 + LENGTH):
        hashes.append(mix(hashes[-1] * MULTIPLIER + key[:, k].astype(np.uint64)))
    left = np.zeros(len(some), np.uint64)
    low, high = np.full(len(starts), LENGTH), np.full(len(starts), -1)
    for back in range(BEFORE + 1):
        if back:
            left = mix(left * MULTIPLIER + key[:, 4 + LENGTH + back].astype(np.uint64) + np.uint64(1))
        there = np.flatnonzero((before[one] >= back) & (after[one] >= LENGTH - back))
        if len(there):
            string = (hashes[BEFORE - back] ^ left)[there]
            order = np.argsort(string)
            string, there = string[order], there[order]
            new = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
            least = np.repeat(np.minimum.reduceat(holder[there], new), np.diff(np.append(new, len(there))))
            later = some[there[holder[there] > least]]
            low[later], high[later] = np.minimum(low[later], back), back

    copy = docs > first[of]
    gone = np.where(copy, before + after >= LENGTH, high[of] >= 0)
    start, end = np.where(copy, at - before, at - high[of]), np.where(copy, at + after, at - low[of] + LENGTH)
    return as_spans(docs[gone], start[gone], end[gone])


def cut_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row of
    ``docs`` (doc_id, text) without the passages of earlier documents.

    NULL texts are empty.  Rows that repeat a doc_id are one document with
    several texts: none removes bytes from another.  A row without doc_id
    is left as it is, and removes nothing from others."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    about = materialize(spark, docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256")), "text_digests")
    ranges = max(1, (about.agg(F.sum("n_bytes")).first()[0] or 0) // RANGE_BYTES)
    long = about.where(f"doc_id is not null and n_bytes >= {LENGTH}")
    first = long.groupBy("sha256").agg(F.min("doc_id").alias("first"))
    long = materialize(spark, long.join(first, "sha256").select("doc_id", "sha256", (F.col("doc_id") > F.col("first")).alias("copy")), "copied_texts")
    copied = long.where("copy").select("doc_id", "sha256").distinct()
    done = long.groupBy("doc_id").agg(F.bool_and("copy").alias("done")).where("done").select("doc_id")

    shared = repeated_anchors(docs.where("doc_id is not null"), ranges).join(done, "doc_id", "left_anti")
    spans = suffix_spans(docs.join(shared, "doc_id"), ranges)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept_sha256: string, sha256: string>")
    def cut(values: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(values, lists):
            data, kept, end, count = value.as_py().encode(), [], 0, 0
            places = np.stack([found.values.field(c).to_numpy() for c in ("start", "end")], axis=1)
            own = places[places[:, 0] >> 32 == zlib.crc32(data) >> 1] & 0xFFFFFFFF
            for span in own[np.argsort(own[:, 0])].tolist():
                if span[0] > end or not count:
                    kept.append(data[end : span[0]])
                    count += 1
                end = max(end, span[1])
            kept = b"".join([*kept, data[end:]])
            rows.append({"n_removed": len(data) - len(kept), "n_spans": count, "kept_sha256": hashlib.sha256(kept).hexdigest(), "sha256": hashlib.sha256(data).hexdigest()})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("sha256", pa.string())]))

    # the same columns and key as in the join above: the texts are shuffled once for both
    results = docs.join(spans, "doc_id").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
    whole = copied.select("doc_id", F.col("sha256"), F.lit(None).cast("bigint").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    found = about.join(results.unionByName(whole).dropDuplicates(["doc_id", "sha256"]), ["doc_id", "sha256"], "left")
    removed = F.when(F.col("n_spans").isNull(), 0).otherwise(F.coalesce("n_removed", "n_bytes")).cast("bigint")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))
