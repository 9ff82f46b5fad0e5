"""Languages of held-out texts and of texts that mix two languages."""

import random

from pyspark.sql import functions as F

from shelfshare.llm import language

WORDS = {
    "en": "the of and that with this from which there have would their about should through where".split(),
    "de": "der die und nicht eine werden auch nach schon durch gegen zwischen über können müssen während".split(),
    "es": "el los que una para como pero donde cuando siempre también después entre ningún señor mañana".split(),
}


def write(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_held_out_texts_and_mixtures(spark):
    rng = random.Random(1)
    known = [(i, write(rng, lang, 60), lang) for i, lang in enumerate(list(WORDS) * 20)]
    model = language.learn(spark.createDataFrame(known + [(99, None, "fr"), (98, "no label", None)], "doc_id long, text string, lang string"))
    assert list(model.columns) == ["de", "en", "es"]
    texts = [write(rng, lang, n) for lang in WORDS for n in (3, 10, 200)]
    texts += [write(rng, "en", 120) + " " + write(rng, "es", 60), "1234 !?", "", None, write(rng, "de", 9).upper(), "字", write(rng, "es", 60000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = docs.select("doc_id", language.identify(F.col("text"), model).alias("r")).orderBy("doc_id").collect()
    assert [r.r.lang_pred for r in got[:9]] == ["en"] * 3 + ["de"] * 3 + ["es"] * 3
    assert set(got[9].r.languages) == {"en", "es"} and abs(got[9].r.languages["en"] - 2 / 3) < 0.1
    assert all(len(r.r.languages) == 1 for r in got[:9])
    assert [r.r.lang_pred for r in got[10:14]] == ["und", "und", "und", "de"]
    assert got[14].r.lang_pred in WORDS and got[15].r.lang_pred == "es"
    assert all(0 <= r.r.score <= 1 for r in got)


def test_texts_without_a_language_go(spark):
    docs = spark.createDataFrame([(1, "the word", "en"), (2, "12", "en"), (3, None, "en"), (4, "Wort", None)], "doc_id long, text string, lang string")
    kept = language.determined(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert language.determined(docs.limit(0)).count() == 0
