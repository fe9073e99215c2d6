"""WARC archives of crawled pages: a deterministic, sharded writer and its reader.

Pages are range-partitioned by page_id into shards of about equal size and
sorted inside them.  Each shard streams its records into files that roll over
at ``file_bytes`` of compressed data; every record is a gzip member of its
own with regenerated headers and digests.  A file is written under a
temporary name and renamed when it is complete, and its content depends on
the pages alone, so a repeated task replaces a file by the same bytes.  The
manifest, written last, names the files of the archive; without it there is
no archive.

Of pages with equal payloads of at least ``MIN_REVISIT`` bytes only the one
with the largest page_id stores its payload; the others become ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT = 1000
FILE_BYTES, SHARD_BYTES = 256 << 20, 1 << 30
HISTOGRAM, SPLIT = 4096, 64
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no capture time, and the time of writing would change the bytes
MANIFEST = "file string, shard int, records bigint, bytes bigint, sha256 string"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a page with a larger id repeats."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= MIN_REVISIT)
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return digests.join(last, "digest").where("page_id < refers_to or page_id is null").select("page_id", "digest", "refers_to").distinct()


def shard_bounds(pages: DataFrame, shard_bytes: int) -> tuple[int, list[int]]:
    """Number of shards for pages without an id, and the smallest page_id of
    every other shard but the first.

    Cut from a histogram of payload bytes over equal ranges of page_id, which
    is the same in every run.  Ranges with more than ``shard_bytes`` are
    divided by ``SPLIT`` until none is left, so ids may be spread unevenly."""
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    low, high = low or 0, high or 0
    rows = pages.select("page_id", (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size"), F.lit(low).cast("bigint").alias("start"))
    width, sizes = (high - low) // HISTOGRAM + 1, {}
    while True:
        rows = rows.withColumn("start", F.expr(f"start + (page_id - start) div {width}L * {width}L"))
        found = dict(map(tuple, rows.groupBy("start").agg(F.sum("size")).collect()))
        full = [(start,) for start, size in found.items() if start is not None and size > shard_bytes and width > 1]
        sizes |= found
        if not full:
            break
        for start, in full:
            del sizes[start]
        rows = rows.join(F.broadcast(pages.sparkSession.createDataFrame(full, "start bigint")), "start", "left_semi")
        width = (width - 1) // SPLIT + 1
    without_id = -(-sizes.pop(None, 0) // shard_bytes)
    bounds, filled = [], 0
    for start, size in sorted(sizes.items()):
        if filled and filled + size > shard_bytes:
            bounds.append(start)
            filled = 0
        filled += size
    return without_id, bounds


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member."""
    digest = hashlib.sha1(payload).digest()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {CAPTURED}", "WARC-Payload-Digest: sha1:" + base64.b32encode(digest).decode(), f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.splitlines()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = payload if refers_to is None else b""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n") + squeeze.flush()


def write_archives(spark: SparkSession, pages: DataFrame, location: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to a new folder ``location``, a
    path or URI that all executors share and pyarrow can open.

    NULL html is an empty payload; rows that repeat a page_id get a record
    each; pages without an id come first, in shards of their own by a hash of the payload."""
    pages = pages.select("page_id", "url", "html")
    without_id, bounds = shard_bounds(pages, shard_bytes)
    found = pages.withColumn("digest", F.lit(None).cast("string")).withColumn("refers_to", F.lit(None).cast("bigint"))
    earlier = revisits(pages).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to")
    starts = spark.sparkContext.broadcast(np.array(bounds, np.int64))  # eight bytes a shard, and none of them in the plan

    @F.arrow_udf("int")
    def shard(page_ids: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(starts.value, page_ids.fill_null(0).to_numpy(), side="right") + without_id).astype(np.int32))

    payload = F.coalesce("digest", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")))
    loose = F.pmod(F.xxhash64(payload), F.lit(max(1, without_id)))
    rows = earlier.unionByName(found).withColumn("shard", F.when(F.col("page_id").isNull(), loose).otherwise(shard("page_id")).cast("int"))
    # a revisit's row comes just before its page, so the writer needs no join of payloads
    rows = rows.repartitionById(without_id + len(bounds) + 1, "shard").sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), "url", F.xxhash64("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        at, files = object(), RollingFiles(location, file_bytes)
        for batch in batches:
            for row in (dict(zip(batch.schema.names, values)) for values in zip(*(c.to_pylist() for c in batch.columns))):
                if row["page_id"] != at:
                    at, known = row["page_id"], {}
                if row["digest"]:
                    known[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                files.add(row["shard"], record(at, row["url"], payload, known.get(hashlib.sha1(payload).hexdigest()) if known else None))
        yield files.manifest()

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{location}/manifest")


class RollingFiles:
    """The files of one task: shard-<number>-<sequence>.warc.gz."""

    def __init__(self, location: str, file_bytes: int):
        self.files, self.path = fs.FileSystem.from_uri(location) if ":/" in location else (fs.LocalFileSystem(), location)
        self.files.create_dir(self.path, recursive=True)
        self.file_bytes, self.done, self.out, self.shard = file_bytes, [], None, None

    def add(self, shard: int, member: bytes) -> None:
        if self.out and (shard != self.shard or self.size + len(member) > self.file_bytes):
            self.close()
        if not self.out:
            self.sequence = self.sequence + 1 if shard == self.shard else 0
            self.shard, self.size, self.count, self.digest = shard, 0, 0, hashlib.sha256()
            self.name = f"shard-{shard:06d}-{self.sequence:05d}.warc.gz"
            self.temporary = f"{self.path}/_{self.name}.{id(self)}-{hashlib.sha256(member).hexdigest()[:8]}.tmp"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.out.write(member)
        self.digest.update(member)
        self.size, self.count = self.size + len(member), self.count + 1

    def close(self) -> None:
        self.out.close()
        self.files.move(self.temporary, f"{self.path}/{self.name}")
        self.done.append((self.name, self.shard, self.count, self.size, self.digest.hexdigest()))
        self.out = None

    def manifest(self) -> pa.RecordBatch:
        if self.out:
            self.close()
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in self.done], k) for i, k in enumerate(kinds)], ["file", "shard", "records", "bytes", "sha256"])


def parse(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive file, in the order of ``RECORDS``."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        payload = stream.read(int(head["Content-Length"]))
        number = lambda name: int(head[name][len("<urn:page:"):-1] or -1) if head.get(name, "<urn:page:>") != "<urn:page:>" else None
        size, digest = int(head["X-Payload-Length"]), base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
        stored = head["WARC-Type"] == "response"
        if stored and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
            raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
        yield (number("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], number("WARC-Refers-To"), size, digest.hex(), payload if stored else None)


def read_archives(spark: SparkSession, location: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the archive that the manifest at ``location`` names.

    payload is NULL for revisits; payload_bytes and payload_digest (hex SHA-1) always describe the full payload."""
    names = RECORDS.replace(",", "").split()[::2]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: Iterable[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(location) if ":/" in location else (fs.LocalFileSystem(), location)
        for name in (name for b in batches for name in b["file"].to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{path}/{name}", compression="gzip", buffer_size=1 << 20) as stream:
                for row in parse(io.BufferedReader(stream, 1 << 20)):
                    rows.append(row)
                    size += 200 + len(row[-1] or b"")
                    if size > batch_bytes:
                        yield batch(rows)
                        rows, size = [], 0
            yield batch(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{location}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)
