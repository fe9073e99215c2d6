"""The operators with production parameters over a folder of corpus tables.

Each function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm.archives import read_archives, write_archives
from salesboard.llm.bpe import Tokenizer
from salesboard.llm.corpus import read_corpus
from salesboard.llm.decontaminate import find_leaks
from salesboard.llm.embeddings import link_embeddings
from salesboard.llm.line_runs import drop_repeated_lines
from salesboard.llm.minhash import near_duplicate_groups
from salesboard.llm.packing import pack_documents
from salesboard.llm.passages import cut_passages
from salesboard.llm.periodic import periodic_runs
from salesboard.llm.sharding import assign_shards
from salesboard.llm.toxicity import fit
from salesboard.llm.wordpiece import count_pieces
from salesboard.sources.sinks import run_folder

SHARD_BYTES = 64 << 20
TOXIC_SCORE = 0.7
SIMILAR_PERCENT = 85
LEAST_COSINE = 0.93
SEQUENCE_TOKENS = 1024
ARCHIVE_FILE_BYTES, ARCHIVE_SHARD_BYTES = 8 << 20, 16 << 20


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens (greedy longest-match pieces) of every document."""
    counts = count_pieces(spark, vocabulary_file(tokenizer_dir), F.col("text"))
    return read_corpus(spark, folder, "documents").select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Documents whose crc32(doc_id) leaves remainder 1 by 3 are held out:
    their labels are never seen in training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus(spark, folder, "documents")
    model = fit(docs, read_corpus(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each shard."""
    return assign_shards(spark, read_corpus(spark, folder, "documents"), SHARD_BYTES)


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens and digests of the token ids and of the decoded bytes of every document."""
    tokenizer = Tokenizer(spark, vocabulary_file(tokenizer_dir))
    summary = tokenizer.digests(tokenizer.encode(F.col("text"))).alias("summary")
    return read_corpus(spark, folder, "documents").select("doc_id", summary).select("doc_id", "summary.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that share a passage, with the number of equal words in the best window."""
    return find_leaks(spark, read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_lines, n_dropped and the digest of the kept lines of every document."""
    kept = drop_repeated_lines(spark, read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write every page to WARC archives and return what reading them back
    gives: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Without ``location`` the archives go to a new folder under the session's shared work folder."""
    location = location or run_folder(spark, "archives")
    write_archives(spark, read_corpus(spark, folder, "pages"), location, file_bytes=ARCHIVE_FILE_BYTES, shard_bytes=ARCHIVE_SHARD_BYTES)
    return read_archives(spark, location).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which 85% of all five-word shingles are shared."""
    return near_duplicate_groups(spark, read_corpus(spark, folder, "documents"), SIMILAR_PERCENT)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return link_embeddings(spark, read_corpus(spark, folder, "embeddings"), LEAST_COSINE)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    return cut_passages(spark, read_corpus(spark, folder, "documents"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of periodic runs, the longest of
    them, and digests of all runs and of the text with each run cut to one period."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumns({"longest": longest, "lines": F.array_join(lines, "")})
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_corpus(spark, folder, "documents"), Tokenizer(spark, vocabulary_file(tokenizer_dir)), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
