"""Near copies by shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pytest

from shelfshare.llm import shingle_sketch


def plain_set(text, width):
    words = (text or "").encode().lower().split()
    runs = [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    return set(runs)


def plain(docs, width, percent):
    sets, root = {i: plain_set(t, width) for i, t in docs}, {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in root:
        for j in root:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in root}


def made_up_texts(rng, n):
    """Chains and crowds of copies with some words replaced, and texts that share half their words."""
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [[word() for _ in range(rng.choice([1, 2, 3, 12, 60]))] for _ in range(n // 8)]
    hot = [word() for _ in range(80)]
    while len(texts) < n:
        copy = list(hot if rng.random() < 0.4 else rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 3, 8])):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy)
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("width, block", [(2, 1024), (5, 1024), (2, 7)])
def test_groups_are_those_of_all_pairs(spark, width, block):
    texts = made_up_texts(random.Random(width + block), 260)
    texts += [None, "", " \n", "One two", "one\ttwo", "two one", "long " * 40000, "é É", "é é"]
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, i, b"x") for i, t in docs], "doc_id long, text string, node int, digest binary")
    got = {r.doc_id: tuple(r)[1:] for r in shingle_sketch.near_duplicates(table, width, block_rows=block).collect()}
    assert got == plain(docs, width, 80)


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, map(tuple, shingle_sketch.near_duplicates(docs, 2).collect())))
    assert got == sorted(map(str, [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 2, None, True), (None, 0, None, True)]))
    assert shingle_sketch.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40, 3000):
        assert shingle_sketch.sketch(rng.integers(0, 2**63, size, dtype=np.uint64)).max() < np.iinfo(np.uint64).max
    for size in (5, 50, 1000):
        agree = []
        for _ in range(200):
            items = rng.integers(0, 2**63, size, dtype=np.uint64)
            agree.append((shingle_sketch.sketch(items) == shingle_sketch.sketch(items[: size * 4 // 5])).mean())
        assert abs(np.mean(agree) - 0.8) < 0.02


def test_most_texts_that_are_no_candidates_are_left_out_early(spark):
    docs = spark.range(-500, 50_000).withColumnRenamed("id", "node")
    nodes = docs.where("node % 5 = 0")
    left = shingle_sketch._likely(docs, nodes, nodes.count())
    assert left.where("node % 5 = 0").count() == nodes.count()
    assert left.count() < 1.4 * nodes.count()
