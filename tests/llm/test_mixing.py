"""Weights and repeats of source mixtures."""

import math

import pytest
from pyspark.sql import functions as F

from shelfshare.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150}
    rows = [(i, "some words here " * 3, s, 1) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")


def used(mixed):
    return dict(mixed.groupBy("source").count().collect())


def test_repetition_limit_is_met(docs):
    mixed = mixing.mixture(docs, budget=1.0, max_repeats=2.0).cache()
    got = used(mixed)
    assert abs(sum(got.values()) - 3750) < 40
    assert abs(got["small"] - 300) <= 8  # the smallest source is what the limit binds
    power = math.log(2.0 * 150 / 3750 / (got["big"] / 3750)) / math.log(150 / 3000)
    assert abs(600**power / 3000**power - got["mid"] / got["big"]) < 0.02
    counts = mixed.groupBy("source", "doc_id").count().groupBy("source").agg(F.max("count"), F.min("count")).collect()
    assert all(most - least <= 1 for _, most, least in counts)
    early = used(mixed.where("position < 0.5"))
    assert all(abs(early[s] / got[s] - 0.5) < 0.05 for s in got)
    assert mixed.columns == ["doc_id", "text", "source", "epoch", "position"]


def test_entropy_target_is_met(docs):
    got = used(mixing.mixture(docs, max_repeats=None, entropy=0.9))
    shares = [n / sum(got.values()) for n in got.values()]
    assert abs(-sum(p * math.log(p) for p in shares) - 0.9 * math.log(3)) < 0.01


def test_natural_weights_use_every_row_once(docs):
    got = mixing.mixture(docs, max_repeats=1.0)
    assert got.count() == 3750 and got.select("source", "doc_id").distinct().count() == 3750


def test_every_row_is_used_by_default(spark):
    sizes = {"large": 1900, **{f"s{i}": 200 for i in range(19)}}
    docs = spark.createDataFrame([(f"{s}-{i}", "some words here", s) for s, n in sizes.items() for i in range(n)], "doc_id string, text string, source string")
    uses = mixing.mixture(docs).groupBy("source", "doc_id").count().groupBy("source").agg(F.count("*").alias("rows"), F.sum("count").alias("uses"), F.max("count").alias("most")).collect()
    assert {r.source: r.rows for r in uses} == sizes
    assert all(r.most <= 4 for r in uses) and all(r.uses == 1900 if r.source == "large" else abs(r.uses - 800) <= 4 for r in uses)


def test_odd_rows(spark, docs):
    rows = [(1, None, "a"), (None, "x y", None), (2, "x", "b"), (2, "x", "b"), (3, "", "")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixture(odd, max_repeats=1.0).collect()
    assert sorted((r.doc_id or 0, r.source) for r in got if r.text) == sorted([(0, None), (2, "b"), (2, "b")], key=str) or len([r for r in got if r.text]) == 3
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert mixing.mixture(odd.where("text is null")).count() == 0
