"""Judging URLs by rules, and otherwise by the words in them.

Names in a URL are often several words written together. A unigram model cuts
each name into its most probable words (Viterbi), and multinomial naive Bayes
scores the words of host and path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_WORD = 24
BLOCK = 64  # letters of a name that are cut into pieces at a time
SEED_SHARE = 0.001  # of all words counted, how often each seed word counts as seen besides
# Words that make a host an example of unwanted sites.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "payday", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains and the start of the path, and the verdict on them."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """The part after the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest becomes the outermost
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _cut(name: str, parts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``; unknown ones cost more the longer they are."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = parts.get(name[start:end])
            cost = math.log(total / seen) if seen else math.log(total) + 4.0 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct ``name`` with its ``words``.

    ``counts`` has word and n. Only the pieces of a name that are known words
    reach the task that cuts it, so the vocabulary may be of any size. Pieces
    carry a digest of their name, so they grow with its length and no faster.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = names.select("name").distinct().withColumn("id", F.unhex(F.md5("name")))
    block = F.transform(F.sequence(F.lit(1), F.length("name"), F.lit(BLOCK)), lambda at: F.substring("name", at, F.lit(BLOCK + LONGEST_WORD - 1)))
    starts = names.select("id", F.explode(block).alias("block")).withColumn("start", F.explode(F.sequence(F.lit(1), F.least(F.lit(BLOCK), F.length("block")))))
    size = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("block") - F.col("start") + 1))
    pieces = starts.withColumn("size", F.explode(size)).select("id", F.substring("block", F.col("start"), F.col("size")).alias("word"))
    parts = pieces.distinct().join(counts, "word").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("parts"))
    known = names.join(parts, "id", "left").withColumn("parts", F.coalesce("parts", F.create_map().cast(parts.schema["parts"].dataType)))

    @F.pandas_udf("array<string>")
    def viterbi(name: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([_cut(n, dict(p), total) for n, p in zip(name, parts)])

    return known.select("name", viterbi("name", "parts").alias("words"))


def judged(pages: DataFrame, rules: tuple[Rule, ...] = ()) -> DataFrame:
    """Every page's page_id, host, path, rule, verdict and ``odds`` of being unwanted.

    The word model counts the words of all page titles, and gives each seed
    word a fixed share of them besides, so a name is cut alike at every size.
    Hosts that contain an UNWANTED word are the examples to block, all others
    those to allow; naive Bayes then weighs every word of host and path, so
    words that keep such company count as well. ``odds`` is the logarithm; a
    URL without words, or NULL, is judged by the classes' sizes alone.
    """
    located = pages.select("page_id", host(pages["url"]).alias("host"), path(pages["url"]).alias("path"), F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1).alias("title"))
    words = located.select(F.explode(F.regexp_extract_all(F.lower("title"), F.lit(r"\p{L}{1,%d}" % LONGEST_WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    often = max(1, round(SEED_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)))
    seeds = pages.sparkSession.createDataFrame([(w, often) for w in UNWANTED], "word string, n long")
    counts = counts.union(seeds).groupBy("word").agg(F.sum("n").alias("n"))

    sites = located.groupBy("host", "path").agg(F.count("*").alias("pages"))
    named = lambda c, place: F.transform(F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), F.lit(0)), lambda n: F.struct(F.lit(place).alias("place"), n.alias("name")))
    tokens = sites.withColumn("t", F.explode(F.concat(named("host", "host"), named("path", "path")))).select("host", "path", "pages", "t.place", "t.name")
    split = segmented(tokens, counts)
    tokens = tokens.join(split, "name").select("host", "path", "pages", "place", F.explode("words").alias("word"))
    unwanted = tokens.groupBy("host", "path").agg(F.max((F.col("place") == "host") & F.col("word").isin(*UNWANTED)).alias("unwanted"))
    labelled = tokens.join(unwanted, ["host", "path"])
    weight = F.col("pages") * F.col("unwanted").cast("int")
    seen = labelled.groupBy("place", "word").agg(F.sum(weight).alias("bad"), F.sum(F.col("pages") - weight).alias("good"))
    size = seen.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    bad, good = (sites.join(unwanted, ["host", "path"], "left").agg(F.coalesce(F.sum(F.when(c, F.col("pages"))), F.lit(0))).first()[0] for c in (F.col("unwanted"), ~F.coalesce("unwanted", F.lit(False))))
    prior = math.log((bad + 1) / (good + 1))
    ratio = F.log((F.col("bad") + 1) / F.lit(float(size[0] + size[2]))) - F.log((F.col("good") + 1) / F.lit(float(size[1] + size[2])))
    scores = tokens.join(seen.withColumn("ratio", ratio), ["place", "word"]).groupBy("host", "path").agg((F.sum("ratio") + prior).alias("odds"))

    out = located.drop("title").join(scores, ["host", "path"], "left").withColumn("odds", F.coalesce("odds", F.lit(prior)))
    out = out.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("odds") > 0, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "odds")
