"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from shelfshare.llm import spelling


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain(counts, ratio=10):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        top = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top is not None and counts[top] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(out)


@pytest.mark.parametrize("letters, low", [("ab", 1), ("abcdeé", 4), ("xyzÿ𝒳", 3)])
def test_variants_are_those_of_all_pairs(spark, letters, low):
    rng = random.Random(low)
    words = {"".join(rng.choices(letters, k=rng.randint(low, low + 5))) for _ in range(300)}
    counts = {w: rng.choice([1, 2, 9, 10, 11, 100, 150, 5000]) for w in words}
    table = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 5, "x")], "word string, n long, other string")
    assert sorted(map(tuple, spelling.variants(table).collect())) == plain(counts)


def test_words_are_runs_of_letters(spark):
    texts = ["Reading READING, reading! ÀÉîreading×÷ reading7reading", None, "", "чтение readingчreading\nabcdefg abcdef", "ABCDEFG " * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    want = {w: n for w, n in Counter(runs).items() if len(w) >= 7 and n >= 2}
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == want
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
