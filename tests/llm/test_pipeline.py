import os

import corpus_pipeline


def test_stages_keep_columns_and_odd_rows(spark, data_root):
    """Every stage but the last returns the columns of documents; the whole runs on the odd tables."""
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, folder), name)
        after = docs.count()
        assert docs.columns == columns and before * 0.5 < after <= before, name
        before = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == before and tokens.where("n_tokens > 0").count() > 0
    decoded = tokens.select("doc_id", tokens.decoded.cast("string").alias("text"))
    assert decoded.exceptAll(docs.selectExpr("doc_id", "coalesce(text, '')")).count() == 0


def test_each_stage_removes_what_it_is_for(spark, data_root):
    """Made-up documents with a shared line, a near copy or a benchmark passage, among those of a small corpus."""
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    own = lambda i: " ".join(f"part{i}x{k} of the text" for k in range(40))
    line = "This made-up line stands in five documents"
    made = [(10**6 + i, f"{own(i)}\n{line}") for i in range(5)]
    made += [(10**6 + 10, own(10)), (10**6 + 11, own(10) + " end"), (10**6 + 12, own(10)), (10**6 + 20, f"{own(20)} {passage} {own(21)}")]
    rows = spark.createDataFrame([(i, text, "en", "made", len(text)) for i, text in made], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.unionByName(rows.select(*docs.columns))

    left = [{r.doc_id: r.text for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, folder), name)
        left.append({r.doc_id: r.text for r in docs.collect()})
    source, clean, unrepeated, single, unleaked = left
    share = lambda toxic: sum(i not in clean for i in labels if labels[i] == toxic and i in source) / sum(labels[i] == toxic for i in labels if i in source)
    assert share(1) > 0.4 and share(0) < 0.02
    ids = [i for i, _ in made]
    assert all(i in clean for i in ids)
    assert [line in unrepeated[i] for i in ids[:5]] == [False] * 4 + [True] and unrepeated[ids[0]] == own(0)
    assert [i in single for i in ids] == [True] * 6 + [False] * 2 + [True]
    assert [i in unleaked for i in ids] == [True] * 6 + [False] * 3
