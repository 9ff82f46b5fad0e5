"""Language identification as a mixture over the whole text.

A text is seen as spans of a few words. Each span's likelihood under every
language comes from letter n-grams counted over all labelled documents, and
expectation-maximisation finds the share of each language in the text.
Languages are then dropped one by one, and the set with the best likelihood
after a penalty per language wins, so a text in one language is not credited
with traces of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
NGRAM_SLOTS = 1 << 16
SPAN_WORDS = 4
STEPS = 8
PENALTY = 3.0  # log-likelihood that one more language must gain, besides its share of log(spans)
CHUNK_BYTES = 1 << 21
# ASCII characters that are no letters become spaces.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram slots of some texts, their places, and where each text starts."""
    parts = [b"  " + t.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) for t in texts]
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    data = np.frombuffer(b"".join(parts) + b"  ", np.uint8)
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    at = np.nonzero(data[1:-1] != 32)[0]
    return (code[at] * np.uint32(2654435761)) >> np.uint32(16), at, starts


def _chunks(texts: list[str]) -> Iterator[slice]:
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def learn(docs: DataFrame) -> pd.DataFrame:
    """Log-probability of each n-gram slot per language: a column per language.

    Counts every document with a text and a ``lang``. The result has
    NGRAM_SLOTS rows and is all that reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                texts = group["text"].tolist()
                for part in _chunks(texts):
                    found = np.bincount(_grams(texts[part])[0], minlength=NGRAM_SLOTS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, counts in totals.items():
            slots = np.nonzero(counts)[0]
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": counts[slots]})

    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = labelled.mapInPandas(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    table = counts.pivot(index="slot", columns="lang", values="n").reindex(range(NGRAM_SLOTS)).fillna(0) + 0.5
    return np.log(table / table.sum()).astype("float32")


def _mixture(like: np.ndarray, owner: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text, and the log-likelihood they reach."""
    sizes = np.diff(np.append(first, len(owner)))[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = like * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / sizes
    return share, np.add.reduceat(np.log((like * share[owner]).sum(axis=1)), first)


def _infer(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares within the selected set of languages, and within all languages."""
    slots, at, starts = _grams(texts)
    log_like = table[slots]
    new_word = np.append(True, np.diff(at) > 1)
    text_of = np.searchsorted(starts, at, side="right") - 1
    new_text = np.append(True, np.diff(text_of) > 0)
    word = np.cumsum(new_word) - 1
    word_in_text = word - word[np.maximum.accumulate(np.where(new_text, np.arange(len(at)), 0))]
    begins = np.nonzero(new_text | new_word & (word_in_text % SPAN_WORDS == 0))[0]
    spans = np.add.reduceat(log_like, begins, axis=0).astype(np.float64)
    like = np.maximum(np.exp(spans - spans.max(axis=1, keepdims=True)), 1e-30)
    first = np.nonzero(new_text[begins])[0]
    owner = np.cumsum(new_text[begins]) - 1
    count = np.diff(np.append(first, len(begins)))
    allowed = np.ones((len(first), table.shape[1]))
    every, best, best_score = None, None, None
    for size in range(table.shape[1], 0, -1):
        share, reached = _mixture(like, owner, first, allowed)
        score = reached - (size - 1) * (PENALTY + 0.5 * np.log(count))
        if every is None:
            every, best, best_score = share, share.copy(), score
        else:
            better = score >= best_score
            best[better], best_score = share[better], np.maximum(score, best_score)
        least = np.where(allowed > 0, share, np.inf).argmin(axis=1)
        allowed[np.arange(len(allowed)), least] = 0
    return best, every


def identify(text: Column, model: pd.DataFrame) -> Column:
    """Struct of lang_pred, score and languages (the selected set with shares).

    ``lang_pred`` is the language with the largest share, ties going to the
    first in alphabetical order, and ``score`` its share when every language
    may take part. A NULL text, a text without a letter, or a model learned
    from no document give ``und`` and 0.
    """
    table, names = model.to_numpy(), list(model.columns)

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def mixture(texts: pd.Series) -> pd.DataFrame:
        out = [(UNDETERMINED, 0.0, {})] * len(texts)
        known = [i for i, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
        values = [texts.iloc[i] for i in known]
        for part in _chunks(values):
            chosen, every = _infer(values[part], table)
            top = chosen.argmax(axis=1)
            for i, k, own, share in zip(known[part], top, chosen, every[np.arange(len(top)), top]):
                out[i] = names[k], float(min(share, 1.0)), {names[j]: float(own[j]) for j in np.nonzero(own > 0)[0]}
        return pd.DataFrame(out, columns=["lang_pred", "score", "languages"])

    return mixture(text)


def determined(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language: NULL or without a letter."""
    found = "__language"
    model = learn(docs)
    return docs.withColumn(found, identify(docs["text"], model)["lang_pred"]).where(F.col(found) != UNDETERMINED).drop(found)
