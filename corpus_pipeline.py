"""From raw documents to token ids in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, folder
of tables) and returns a DataFrame.  ``run`` applies them in order to the
documents of a folder.  Between two stages the documents are written as
Parquet and read again, so a lost executor never recomputes earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm.bpe import Tokenizer, tokenize
from salesboard.llm.corpus import read_corpus
from salesboard.llm.decontaminate import find_leaks
from salesboard.llm.line_runs import drop_repeated_lines
from salesboard.llm.minhash import near_duplicate_groups
from salesboard.llm.queries import TOXIC_SCORE, vocabulary_file
from salesboard.llm.toxicity import fit
from salesboard.sources.sinks import materialize

SIMILARITY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; the model is trained on the folder's labels."""
    model = fit(docs, read_corpus(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them repeat.

    n_chars is set to the new length; a document that loses every line goes."""
    kept = drop_repeated_lines(spark, docs)
    changed = F.col("n_dropped") > 0
    kept = kept.where(~changed | (F.trim("text") != "")).withColumn("n_chars", F.when(changed, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near-duplicates."""
    groups = near_duplicate_groups(spark, docs, SIMILARITY_PERCENT)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = find_leaks(spark, docs, read_corpus(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, and the bytes that they give back."""
    tokens = tokenize(docs, Tokenizer(spark, vocabulary_file()), "lang", "source")
    return tokens.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages applied to the documents table in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, folder), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, folder)
