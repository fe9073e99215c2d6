"""Periodic runs against a plain search of every period at every place."""

import hashlib
import random

import pytest

from salesboard.llm import periodic
from salesboard.llm.queries import periodic_passages


def plain_runs(words):
    """Every maximal stretch of four periods and six words or more, by start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_text(chance):
    """Made-up words: blocks that repeat one to nine times, some with a few different words only."""
    words = []
    for _ in range(chance.randint(0, 5)):
        kinds = chance.choice([1, 2, 5, 1000])
        block = [str(chance.randint(0, kinds)) for _ in range(chance.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 64]))]
        words += block * chance.choice([1, 2, 3, 4, 5, 9]) + block[: chance.randint(0, len(block))]
    return words


def test_runs_of_many_texts_together():
    chance = random.Random(1)
    for _ in range(80):
        texts = [[w.encode() for w in made_text(chance)] for _ in range(chance.randint(1, 6))]
        assert periodic.texts_runs(texts) == [plain_runs(words) for words in texts]


@pytest.mark.parametrize("chunk", [1, periodic.CHUNK_WORDS])
def test_query(spark, documents, monkeypatch, chunk):
    chance = random.Random(2)
    texts = [None, "", " \n\t ", "a b", "a a a a a", "a a a a a a", "A a A a A a A a x", " a b  a b  a b  a b "]
    texts += ["\r\n".join(made_text(chance)) for _ in range(40)] + ["long word " * 30_000]
    monkeypatch.setattr(periodic, "CHUNK_WORDS", chunk)
    found = {r.doc_id: r for r in periodic_passages(documents(enumerate(texts))).collect()}
    assert len(found) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 60_000, 2)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(found[i]) == (
            i, len(runs), start, length, period, 1000 * length // period if runs else None,
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(w for at, w in enumerate(words) if at not in dropped)))


def test_no_documents(documents):
    assert periodic_passages(documents([])).collect() == []
