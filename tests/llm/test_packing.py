"""Packed pieces hold every token once, with the ids that the tokenizer's own library gives."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from salesboard.llm import packing
from salesboard.llm.bpe import Tokenizer
from salesboard.llm.packing import pack, pack_documents
from salesboard.llm.queries import packed_documents, vocabulary_file


def reference_tokenizer():
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    return coder


def check(rows, texts, size, checksum):
    coder = reference_tokenizer()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert checksum(r) == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size and not at & (at - 1)
    return sequences


def test_documents(spark, documents):
    texts = {0: None, 1: "", 2: "a", 3: "word " * 5000, 4: "<|endoftext|> x", 5: "Số tiền\n\n  dài\t" * 40, **{i: "some more text " * (i % 37) for i in range(6, 400)}}
    docs = documents(texts.items()).repartition(3)
    rows = pack_documents(docs, Tokenizer(spark, vocabulary_file()), 64).collect()
    sequences = check(rows, texts, 64, lambda r: zlib.crc32(r.ids))
    assert sum(len(s) == 1 or sum(r.length for r in s) == 64 for s in sequences.values()) >= len(sequences) - 3 * 6


def test_query(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    check(packed_documents(spark, folder).collect(), texts, 1024, lambda r: r.ids_crc32)


def test_no_documents(spark, documents):
    assert pack_documents(documents([]), Tokenizer(spark, vocabulary_file())).collect() == []


def test_window_size(spark, documents):
    with pytest.raises(ValueError):
        pack_documents(documents([]), Tokenizer(spark, vocabulary_file()), 1000)


def test_documents_that_never_match_leave_few_windows_open(monkeypatch):
    monkeypatch.setattr(packing, "MOST_OPEN", 8)
    windows = list(pack(((i, np.full(40, i)) for i in range(1000)), 64))
    assert sum(packing.tokens_in(w) for w in windows) == 40_000
    assert len(windows) == 625 and all(packing.tokens_in(w) == 64 for w in windows)


def test_the_share_of_cut_documents_falls():
    """Only what is open at the end is cut, and that grows more slowly than the number of documents."""
    lengths = np.random.default_rng(1).integers(1, 64, 40_000)
    cuts = [sum(map(len, pack(((i, np.full(n, i)) for i, n in enumerate(lengths[:count])), 64))) - count for count in (5000, 40_000)]
    assert cuts[0] < 0.05 * 5000 and cuts[1] < 4 * cuts[0]
