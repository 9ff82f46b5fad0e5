"""Hard negatives against sorting all scores."""

import random

import numpy as np
import pytest

from shelfshare.llm import blocks, hard_negatives


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((1, 5), (3, 1 << 20), (64, 256), (700, 3000)):
        a, b = (rng.integers(-size, size + 1, (n, width)) for n in (7, 9))
        assert (hard_negatives.products(a.astype(float), b.astype(float)) == a @ b.T).all()
        same = np.full((2, width), size)
        assert (hard_negatives.products(same.astype(float), -same.astype(float)) == -same @ same.T).all()


def plain(rows, anchors, k=5):
    out = []
    for a, label, own in anchors:
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in rows if len(v) == len(own))
        for p, i, _ in [s for s in scores if s[2] == label and s[1] != a][:k]:
            fit = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("size", [8192, 50])
def test_negatives_with_ties_and_odd_rows(spark, monkeypatch, size):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", size)
    monkeypatch.setattr(blocks, "QUERY_ROWS", size // 10)
    rng = random.Random(2)
    # A third of the rows share one label.
    rows = [(i, rng.choice([0, 0, 1, 2, 3]), [rng.randint(-9, 9) for _ in range(3)]) for i in range(300)] + [(300, 8, [5, 5, 5]), (310, 1, [4, 4])]
    odd = [(None, 1, [1, 1, 1]), (301, None, [9, 9, 9]), (302, 1, None), (303, 1, []), rows[4]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, score string")
    got = hard_negatives.mine(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain(rows, [r for r in rows if r[0] % 10 == 0])
    assert hard_negatives.mine(table.limit(0), table).count() == 0
