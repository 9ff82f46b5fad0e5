"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from shelfshare.llm import simhash
from shelfshare.llm.components import components


def plain_print(text, width=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, distance=4):
    """Smallest index reachable over all close pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def near_words(rng, n):
    """Made-up fingerprints in chains and clusters of up to four changed bits."""
    out = [rng.getrandbits(64) for _ in range(n // 3)] + [0]
    while len(out) < n:
        word = rng.choice(out)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            word ^= 1 << bit
        out.append(word)
    return out


def test_two_close_fingerprints_always_share_a_key():
    rng = random.Random(5)
    for _ in range(3000):
        one = rng.getrandbits(64)
        two = one
        for bit in rng.sample(range(64), 4):
            two ^= 1 << bit
        keys, rows = simhash.bucket_keys(np.array([one, two], dtype=np.uint64).view(np.int64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


@pytest.mark.parametrize("group_size", [2048, 3])
def test_links_reach_what_all_pairs_reach(spark, group_size):
    prints = sorted(set(near_words(random.Random(group_size), 150)))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "doc_id long, print long")
    got = {r["print"]: r["component_id"] for r in simhash.groups(rows, group_size=group_size).collect()}
    assert [got[p] for p in signed] == plain_groups(prints)


def test_odd_texts_and_clashing_columns(spark):
    long_text = "word " * 30000 + "end"
    texts = ["A b c d e", "a B\tc\nd e", None, "", " \n ", "one two", "ONE  two", long_text, long_text + " x", "é É ß"]
    docs = spark.createDataFrame([(i, t, i, "k") for i, t in enumerate(texts)], "doc_id long, text string, print int, root string")
    got = {r.doc_id: (r["print"] % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_print(t) for t in texts]
    assert [got[i] for i in range(len(texts))] == list(zip(prints, plain_groups(prints)))


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "same text here now"), (2, "same text here now"), (1, "same text here now"), (None, "same text here now"), (None, None), (None, ""), (7, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [1, 7]
    assert sum(r.doc_id is None for r in got) == 1
    assert simhash.one_per_group(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (1, 0)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
