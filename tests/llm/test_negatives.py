"""Hard negatives against a plain comparison of every anchor with every row."""

import numpy as np
import pytest

from salesboard.llm import negatives
from salesboard.llm.negatives import hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<float>, label int, score int, bound string"


def plain(rows, every):
    """The same answer with Python integers."""
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, v, label in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for positive, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(-n, k) for n, k, other in scored if other != label and 30 * positive >= 100 * n >= 90 * positive]
            out |= {(i, j, rank, k, -positive, n) for rank, (n, k) in enumerate(fits[:10], 1)}
    return out


def vectors(count, size, groups=6, copies=30, seed=3):
    """Made-up unit vectors around a few directions, with copies of one vector among them."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(groups, size))
    rows = centres[chance.integers(0, groups, count)] + chance.normal(size=(count, size)) * 0.7
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[5 : 5 + copies] = rows[5]
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(rows, chance.integers(0, 4, count)))]


@pytest.mark.parametrize("limits", [{}, {"PACK_ANCHORS": 3, "SLICE_ROWS": 200, "BLOCK_SCORES": 64}])
def test_equals_a_plain_search(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    rows = vectors(600, 8)
    rows += [(601, None, 1), (602, [1.0] * 8, None), (605, [float("nan")] * 8, 1), (610, [None] * 8, 1), (615, [0.0] * 8, 2),
             (620, [0.5, 0.5], 1), (625, [float("inf")] * 8, 0), (None, [1.0] * 8, 1), (630, [], 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = hard_negatives(spark, table, F.col("vec_id") % 15 == 0).collect()
    assert len(found) > 500
    assert sorted(map(tuple, found)) == sorted(plain(rows, 15))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_few_rows(spark, rows):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives(spark, table, F.col("vec_id") % 15 == 0).collect() == []
