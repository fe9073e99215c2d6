"""Large groups of near copies: the same groups as by comparing all pairs, at a cost that grows with their number."""

import random

import pytest
from pyspark.sql import functions as F

from salesboard.llm import minhash


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def plain_groups(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for b in range(len(texts)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def edited(words, chance, edits):
    words = list(words)
    for at in chance.sample(range(len(words)), edits):
        words[at] = f"new{chance.randint(0, 9999)}"
    return words


@pytest.mark.parametrize("seed,block", [(1, 128), (2, 3), (3, 3)])
def test_chains_of_edits(spark, documents, monkeypatch, seed, block):
    """Made-up texts, each with a few more edits than one before, so that many link with others than their pivot."""
    monkeypatch.setattr(minhash, "BLOCK", block)
    chance = random.Random(seed)
    texts = [[f"w{chance.randint(0, 999)}" for _ in range(150)] for _ in range(3)]
    texts += [texts[0][:100] + texts[1][:50], texts[1][:110] + texts[2][:40]]
    while len(texts) < 150:
        texts.append(edited(chance.choice(texts), chance, chance.randint(0, 4)))
    chance.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(spark, documents(enumerate(texts)), 80).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(texts, 80)


def test_comparisons_grow_with_the_copies(spark):
    """One member that links with nothing, and a group that is far from the pivot's."""
    def rows(copies):
        members = [(0, i, True, True) for i in range(1, copies)] + [(0, copies, False, True)] + [(0, copies + i, False, False) for i in range(1, copies)]
        groups = [(i, 0) for i in range(copies)] + [(copies + i, copies + 1) for i in range(1, copies)]
        apart = minhash.apart_from_pivots(spark.createDataFrame(members, "pivot bigint, id bigint, linked boolean, near boolean"),
                                          spark.createDataFrame(groups, "node bigint, component bigint"))
        seeking = [r.id for r in apart.where("seeks").select("id").distinct().collect()]
        assert seeking == [copies]
        return minhash.deal_across(apart).count()
    assert rows(4000) < 4.5 * rows(1000) < 4.5 * 2100


def test_copies_and_an_unlinked_text(spark, documents, monkeypatch):
    """A text that shares a passage with a thousand near copies is compared with each of them once at most."""
    chance, dealt = random.Random(5), []
    base = [f"w{chance.randint(0, 999)}" for _ in range(200)]
    texts = [" ".join(edited(base, chance, 1)) for _ in range(1000)] + [" ".join(base[:150] + [f"x{i}" for i in range(50)])]
    deal = minhash.deal_across
    monkeypatch.setattr(minhash, "deal_across", lambda rows: dealt.append(deal(rows)) or dealt[-1])
    found = minhash.near_duplicate_groups(spark, documents(enumerate(texts)), 85)
    assert found.groupBy("component_id").count().orderBy(F.desc("count")).collect() == [(0, 1000), (1000, 1)]
    per_pivot = dealt[0].groupBy("pivot").count().agg(F.max("count")).first()[0] or 0
    assert per_pivot <= 1100
