"""The queries on small tables that the tests build, and on empty ones."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from salesboard.llm import archives, queries
from salesboard.llm.corpus import SCHEMAS
from salesboard.llm.decontaminate import find_leaks

QUERIES = [queries.archived_pages, queries.piece_counts, queries.near_duplicates, queries.toxicity_scores, queries.embedding_duplicates, queries.shard_assignment,
           queries.token_digests, queries.benchmark_leaks, queries.repeated_lines, queries.repeated_passages, queries.packed_documents]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_toxicity_learns_without_held_out_labels(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    scored = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held_out = {i for i in scored if zlib.crc32(str(i).encode()) % 3 == 1}
    assert all(r.held_out == (i in held_out) and r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for i, r in scored.items())
    known = [(scored[i].score, toxic) for i, toxic in labels.items() if i in held_out and i in scored]
    toxic, clean = [s for s, t in known if t], [s for s, t in known if not t]
    assert sum((a > b) + (a == b) / 2 for a in toxic for b in clean) > 0.9 * len(toxic) * len(clean) > 0

    # held-out labels turned around: no score may change
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        if name == "labels":
            table = table.withColumn("toxic", F.when(F.col("doc_id").isin(held_out), 1 - F.col("toxic")).otherwise(F.col("toxic")).cast("int"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    again = {r.doc_id: r.score for r in queries.toxicity_scores(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in scored.items()})


def test_digests_of_token_ids(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.token_digests(spark, folder).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def plain_leaks(docs, items):
    """Most equal words in any two aligned windows of 13 words, or of a shorter item's length, where enough are equal."""
    found = {}
    for d, text in docs:
        for i, item in items:
            a, b = text.lower().split(), item.lower().split()
            size = min(13, len(b))
            least = 11 if size == 13 else size - (size >= 8)
            best = max((sum(x == y for x, y in zip(a[p : p + size], b[q : q + size])) for p in range(len(a) - size + 1) for q in range(len(b) - size + 1)), default=0)
            if size >= 5 and best >= least:
                found[d, i] = best
    return found


def test_leaks_equal_a_plain_search(spark, documents):
    chance = random.Random(3)
    item = lambda n: [f"w{chance.randint(0, 5000)}" for _ in range(n)]
    items = [(n, item(n)) for n in (1, 4, 5, 6, 7, 8, 10, 13, 14, 30, 60)]
    docs = []
    for i in range(120):
        text = item(chance.randint(0, 30))
        for _ in range(chance.randint(0, 2)):
            part = list(chance.choice(items)[1])
            start = chance.randint(0, max(0, len(part) - 13))
            part = part[start:]
            for _ in range(chance.choice([0, 0, 1, 2, 3])):
                part[chance.randrange(len(part))] = "replaced"
            text += part + item(chance.randint(0, 9))
        docs.append((i, " ".join(text)))
    items = [(i, " ".join(words)) for i, words in items]
    found = find_leaks(spark, documents(docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    expected = plain_leaks(docs, items)
    assert {(r.doc_id, r.item_id) for r in found} == set(expected) and len(expected) > 40
    assert all(r.n_equal == expected[r.doc_id, r.item_id] for r in found)


def test_the_plan_does_not_grow_with_the_shards(spark, tmp_path, monkeypatch):
    sizes = []
    spark.conf.set("spark.sql.debug.maxToStringFields", 100_000)
    pages = spark.createDataFrame([(i, "u", f"{i} " * 20) for i in range(3000)], "page_id bigint, url string, html string")
    for shard_bytes in (1 << 20, 3000):
        bounds = archives.shard_bounds(pages, shard_bytes)[1]
        plans = []
        repartition = type(pages).repartitionById
        monkeypatch.setattr(type(pages), "repartitionById", lambda df, n, *c: plans.append(df._jdf.queryExecution().analyzed().toString()) or repartition(df, n, *c))
        archives.write_archives(spark, pages, str(tmp_path / str(shard_bytes)), shard_bytes=shard_bytes)
        monkeypatch.undo()
        sizes.append((len(bounds), len(plans[0])))
        assert archives.read_archives(spark, str(tmp_path / str(shard_bytes))).count() == 3000
    assert sizes[0][0] < 5 and sizes[1][0] > 400 and abs(sizes[1][1] - sizes[0][1]) < 100


def test_a_damaged_payload_is_noticed():
    import gzip
    import io
    member = gzip.decompress(archives.record(7, "http://a", b"a page", None))
    assert [r[0] for r in archives.parse(io.BytesIO(member))] == [7]
    with pytest.raises(ValueError, match="urn:page:7"):
        list(archives.parse(io.BytesIO(member.replace(b"a page", b"a pagE"))))
