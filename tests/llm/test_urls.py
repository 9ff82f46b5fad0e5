"""URL rules, and verdicts from the words in a URL."""

import math
import random
from itertools import combinations

from shelfshare.llm import urls
from shelfshare.llm.urls import Rule

RULES = (Rule("allow", "com"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/"))


def test_rules_and_words(spark):
    title = "<title>green garden tools and river news</title>"
    good = [(i, f"http://{h}.org/de/{i}", title) for i, h in enumerate(["rivernews", "greentools", "gardennews", "rivertools"] * 10)]
    bad = [(100 + i, f"https://www.{h}.org/win/{i}", None) for i, h in enumerate(["greencasino", "casinobonus", "pokerbonus"] * 5)]
    odd = [(200, "HTTP://x.WWW.A.com/en/y?q#f", None), (201, "http://a.com/en/", None), (202, "http://b.com", None), (203, "no url", None), (204, None, None), (None, "://ba.com/en/", None), (205, "http://bonus.org/", None)]
    pages = spark.createDataFrame(good + bad + odd, "page_id long, url string, html string")
    got = {r.page_id: r for r in urls.judged(pages, RULES).collect()}
    assert len(got) == len(good + bad + odd)
    assert all(got[i].verdict == "allow" for i, _, _ in good) and all(got[i].verdict == "block" for i, _, _ in bad)
    assert [got[i].rule for i in (200, 201, 202, 203, 204, None)] == ["www.a.com/en/", "a.com/en/", None, None, None, "com/"]
    assert (got[200].host, got[200].path) == ("x.www.a.com", "/en/y") and (got[204].host, got[204].path) == ("", "")
    assert got[205].verdict == "block"  # a word that is seen with unwanted ones only
    assert urls.judged(pages.limit(0), RULES).count() == 0


def test_names_are_cut_into_words():
    assert urls._cut("greengardentools", {"green": 5, "garden": 4, "tools": 3, "gar": 1, "den": 1, "to": 9}, 100) == ["green", "garden", "tools"]


def test_cuts_are_the_best_of_all(spark):
    # Made-up words of few letters, so that most names can be cut in several ways.
    rnd = random.Random(4)
    word = lambda low, high: "".join(rnd.choice("ab") for _ in range(rnd.randint(low, high)))
    counts = {word(1, 4): rnd.randint(1, 50) for _ in range(12)}
    names, total = sorted({word(1, 10) for _ in range(60)}), sum(counts.values())

    def cost(words):
        return sum(math.log(total / counts[w]) if w in counts else math.log(total) + 4.0 * len(w) for w in words)

    def cuts(name):
        for n in range(len(name)):
            for at in combinations(range(1, len(name)), n):
                yield [name[a:b] for a, b in zip((0, *at), (*at, len(name)))]

    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.name: r.words for r in urls.segmented(spark.createDataFrame([(n,) for n in names], "name string"), table).collect()}
    assert sorted(got) == names
    for name, words in got.items():
        assert "".join(words) == name and math.isclose(cost(words), min(map(cost, cuts(name))))


def test_a_very_long_name(spark):
    name = "greentools" * 10_000 + "q"
    words = spark.createDataFrame([("green", 5), ("tools", 5)], "word string, n long")
    got = urls.segmented(spark.createDataFrame([(name,), (name,)], "name string"), words).collect()
    assert [r.words for r in got] == [["green", "tools"] * 10_000 + ["q"]]
