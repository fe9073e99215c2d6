"""Levels of line runs fill and are merged, and the documents' own columns stay."""

import random

from pyspark.sql import functions as F

from salesboard.llm import line_runs
from salesboard.llm.line_runs import LineRuns, batches, drop_repeated_lines


def made_documents(count):
    chance = random.Random(7)
    line = lambda: f"line number {chance.randint(0, 60):09d} of some documents"
    return [(i, "\n".join(line() for _ in range(chance.randint(0, 6)))) for i in range(count)]


def test_levels_are_merged(spark, documents):
    docs = documents(made_documents(200))
    runs = LineRuns(spark)
    for batch in batches(docs.select("doc_id", "text"), 9):
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 2]
    once = LineRuns(spark)
    once.add(docs)
    assert sorted(runs.repeated().collect()) == sorted(once.repeated().collect()) != []


def test_more_text_makes_more_batches(documents, monkeypatch):
    docs = documents(made_documents(200))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    counts = []
    for share in (2, 1, 1 / 4, 1 / 64):
        monkeypatch.setattr(line_runs, "BATCH_BYTES", int(size * share))
        found = batches(docs)
        counts.append(len(found))
        assert sum(batch.count() for batch in found) == 200
    assert counts == [1, 2, 4, 8]


def test_columns_of_any_name_stay(spark, documents):
    names = ["all_lines", "kept_pieces", "lost", "lost_id", "lost_hash", "row", "row_hash", "lines", "line", "n", "n_docs", "key_a", "last_doc", "a.b"]
    docs = documents(made_documents(60))
    more = docs.withColumns({name: F.lit(name) for name in names})
    found = drop_repeated_lines(spark, more)
    assert found.columns == [*more.columns, "n_lines", "n_dropped"]
    assert all(list(r[-len(names) - 2 : -2]) == names for r in found.collect())
    plain = drop_repeated_lines(spark, docs)
    assert sorted(found.select("doc_id", "text", "n_dropped").collect()) == sorted(plain.select("doc_id", "text", "n_dropped").collect())
