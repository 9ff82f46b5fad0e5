"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, computed with fast
single-precision matrix products in a residue number system. The components
are reduced modulo several small primes, so small that no sum in a product
exceeds the whole numbers that single precision holds exactly; the Chinese
remainder theorem then gives back the signed scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.blocks import best, compared, matrix
from shelfshare.llm.storage import materialised

EXACT = 1 << 24  # single precision holds all whole numbers up to this one
TILE = 1 << 22  # scores held at once


def moduli(width: int, largest: int) -> list[int]:
    """Primes whose products of ``width`` terms stay exact and that together tell apart all scores up to ``largest``."""
    found, span = [], 1
    p = min(2 * int((EXACT / width) ** 0.5), 1 << 12) + 1
    while span <= 2 * largest:
        p -= 1
        if p < 3:
            raise ValueError(f"vectors of {width} components are too wide for scores up to {largest}")
        if p % 2 and width * (p // 2) ** 2 <= EXACT and all(p % d for d in range(3, int(p**0.5) + 1, 2)):
            found.append(p)
            span *= p
    if span >= 1 << 62:
        raise ValueError(f"scores up to {largest} exceed 64-bit numbers")
    return found


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T for matrices of whole numbers, exactly, as 64-bit integers."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    near_zero = lambda m, p: (np.mod(m + p // 2, p) - p // 2).astype(np.float32)
    value, span = np.zeros((len(left), len(right)), np.int64), 1
    for p in moduli(left.shape[1], largest):
        residue = (near_zero(left, p) @ near_zero(right, p).T).astype(np.int64)
        value += np.mod((residue - value) % p * pow(span, -1, p), p) * span
        span *= p
    return np.where(value > span // 2, value - span, value)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        kept = np.nonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])[0]
        return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]
    return np.lexsort((ids, -scores))


def _per_query(rows: pd.DataFrame, asked: pd.DataFrame):
    """(place of the query in ``asked``, its scores with all rows), a tile of scores at a time."""
    right, left = matrix(rows), matrix(asked)
    step = max(1, TILE // len(rows))
    for at in range(0, len(asked), step):
        yield from enumerate(products(left[at : at + step], right), at)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a score window.

    Both tables have ``vec_id``, ``vector`` (an array of whole numbers) and
    ``label``. An anchor's positives are the ``positives`` rows of its label with
    the highest scores, itself left out. A negative has another label and a
    score between ``low`` and ``high`` percent of the positive's; the
    ``negatives`` highest are returned, ranked from 1. Ties go to the smaller
    vec_id. Rows without id, label or vector take no part, a repeated row
    counts once, other columns are ignored, and vectors meet only others of
    their length. An anchor without positives, or a positive without
    negatives, gives no row.
    """
    ready = lambda t: t.where("vec_id is not null and label is not null and size(vector) > 0").select("vec_id", "label", "vector").distinct()
    rows, asked = ready(vectors), ready(anchors)

    def same_label(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        ids, labels, out = block["vec_id"].to_numpy(), block["label"].to_numpy(), []
        for i, scores in _per_query(block, part):
            own = part["vec_id"].iat[i]
            at = np.nonzero((labels == part["label"].iat[i]) & (ids != own))[0]
            at = at[_first(scores[at], ids[at], positives)]
            out.append(pd.DataFrame({"anchor_id": own, "vec_id": ids[at], "score": scores[at]}))
        return pd.concat(out)

    def other_label(block: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        ids, labels, out = block["vec_id"].to_numpy(), block["label"].to_numpy(), []
        for i, scores in _per_query(block, part):
            other = labels != part["label"].iat[i]
            for positive in part["positives"].iat[i]:
                top = positive["score"]
                at = np.nonzero(other & (low * top <= 100 * scores) & (100 * scores <= high * top))[0]
                at = at[_first(scores[at], ids[at], negatives)]
                out.append(pd.DataFrame({"anchor_id": part["vec_id"].iat[i], "positive_id": positive["vec_id"], "positive_score": top, "vec_id": ids[at], "score": scores[at]}))
        return pd.concat(out)

    close = best(compared(rows, asked, same_label, "anchor_id long, vec_id long, score long"), ["anchor_id"], positives)
    close = close.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = materialised(asked.join(close.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "positives")
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = best(compared(rows, paired, other_label, schema), ["anchor_id", "positive_id", "positive_score"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
