"""Vector search against sorting all products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfshare.llm import blocks, topk


@pytest.mark.parametrize("block", [8192, 60])
def test_best_products_with_ties_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", block)
    monkeypatch.setattr(blocks, "QUERY_ROWS", block // 4)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.26, 1.0]) for _ in range(4)]) for i in range(400)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4), (None, [1.0] * 4), (404, [9.0]), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").select("vec_id", blocks.whole(F.col("embedding")).alias("vector"))
    got = topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    floors = {-1.0: -64, -0.3: -20, 0.0: 0, 0.26: 16, 1.0: 64}
    want = []
    for q, own in rows[::20]:
        scores = sorted((-sum(floors[a] * floors[b] for a, b in zip(own, v)), i) for i, v in rows if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(vectors.limit(0), vectors).count() == 0


def test_bounds_rule_out_most_rows():
    rng = np.random.default_rng(4)
    rows = np.floor(64 * rng.normal(size=(6000, 64)) / 8)
    ids = np.arange(len(rows))
    q, found, score, needed = topk.search(rows, ids, rows[:40], ids[:40], 20)
    exact = rows[:40] @ rows.T
    exact[np.arange(40), np.arange(40)] = -np.inf
    want = [sorted(zip(-s, ids))[:20] for s in exact]
    assert [(-s, i) for s, i in zip(score, found)] == [x for one in want for x in one]
    assert needed < 0.1 * exact.size


def test_equal_and_zero_vectors():
    rows = np.zeros((300, 8))
    rows[100:] = 3
    q, found, score, _ = topk.search(rows, np.arange(300), rows[[0, 200]], np.array([0, 200]), 3)
    assert found.tolist() == [1, 2, 3, 100, 101, 102]
    assert score.tolist() == [0, 0, 0, 72, 72, 72]
