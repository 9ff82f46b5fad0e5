"""Benchmark overlaps against a plain search for every window."""

import random
import re

import pytest

from shelfshare.llm import decontaminate

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain(text, items):
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        test = words(item)
        size = min(10, len(test))
        for j in range(len(test) - size + 1 if test else 0):
            for i in range(len(have) - size + 1):
                if have[i : i + size] == test[j : j + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
    return len(have), len(hit), sorted(found)


def cases(short):
    rng = random.Random(short)
    vocabulary = ["the", "Of", "ÉTÉ", "été", "x1", "İn", "i̇n", "word", "a", "b", "c", "Ünd", "9"]
    write = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "!"]) for _ in range(n))
    items = [(i, write(rng.randint(short, 30))) for i in range(8)] + [(100, None), (101, "?!"), (102, "")]
    items += [(103, items[0][1]), (9, items[0][1].upper())]
    docs = []
    for i in range(40):
        parts = [write(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            test = rng.choice(items)[1] or ""
            cut = test.split(" ")
            a = rng.randint(0, max(0, len(cut) - 5))
            parts += [" ".join(cut[a : a + rng.randint(5, 25)]), write(rng.randint(0, 5))]
        docs.append((i, " ".join(parts)))
    return docs + [(41, None), (42, ""), (43, docs[3][1]), (3, docs[3][1]), (None, docs[4][1]), (44, "x " * 3000 + docs[5][1])], items


@pytest.mark.parametrize("short", [1, 12])
def test_every_shared_window_is_found(spark, short):
    docs, items = cases(short)
    got = decontaminate.overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in got.collect())
    assert got == sorted((d or -1, *plain(t, items)) for d, t in docs)


def test_clean_texts_stay(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "so " + passage, 5), (2, passage[:20], 6), (2, passage[:20], 6), (3, None, 7)], "doc_id long, text string, key int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate.clean(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert decontaminate.clean(docs, items.limit(0)).count() == 4
    assert decontaminate.overlaps(docs.limit(0), items).count() == 0
