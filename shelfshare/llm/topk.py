"""Exact search for the vectors with the highest inner product.

A table of distances to many pivots bounds every inner product from above.
By 2<x,p> = |x|² + |p|² - |x-p|² the distances fix where a vector's shadow
lies in the space that the pivots span. Two vectors are at least as far apart
as their shadows, and as the lengths of what is left of each, which is the
largest lower bound that these distances allow. As 2<q,x> = |q|² + |x|² -
|q-x|², their product is at most that of the shadows plus that of the left
lengths. Candidates with the best bounds are evaluated first; the k-th best
product found then rules out every row whose bound lies below it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.blocks import best, compared, matrix

PIVOT_SHARE = 7 / 8  # pivots for each component of a vector
FIRST = 128  # candidates of a query that are evaluated before the bounds rule out others
TILE = 1 << 22  # bounds or products held at once


def shadows(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """From the distances to the pivots: coordinates in their space, and the length outside it."""
    square = lambda v: (v**2).sum(axis=1)
    gram = pivots @ pivots.T
    table = np.maximum(square(vectors)[:, None] + square(pivots) - 2 * vectors @ pivots.T, 0)  # squared distances
    products = (square(vectors)[:, None] + square(pivots) - table) / 2
    strength, axes = np.linalg.eigh(gram)
    real = strength > 1e-6 * max(strength[-1], 1e-300)
    inside = products @ (axes[:, real] / np.sqrt(strength[real]))
    outside = np.sqrt(np.maximum(square(vectors) - square(inside), 0))
    return np.column_stack([inside, outside])


def search(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The k best rows of each query but its own: query and row numbers, products, and how many products were needed."""
    width = rows.shape[1]
    pivots = rows[: max(1, int(width * PIVOT_SHARE))]
    # The last column adds what rounding to single precision can take from a bound.
    bounded = lambda v, slack: np.column_stack([shadows(v, pivots), slack * np.linalg.norm(v, axis=1)]).astype(np.float32)
    row_side, query_side = bounded(rows, 1.0), bounded(queries, (width + 8) * 2.0**-21)
    first, needed, found = min(max(FIRST, 2 * k), len(rows)), 0, []
    step = max(1, TILE // max(len(rows), first * width))
    for at in range(0, len(queries), step):
        asked = queries[at : at + step]
        bound = query_side[at : at + step] @ row_side.T
        bound[query_ids[at : at + step, None] == ids] = -np.inf
        top = np.argpartition(bound, len(rows) - first, axis=1)[:, len(rows) - first :]
        score = np.einsum("qcw,qw->qc", rows[top], asked)
        score[np.take_along_axis(bound, top, 1) == -np.inf] = -np.inf
        least = np.partition(score, first - k, axis=1)[:, first - k] if first >= k else np.full(len(asked), -np.inf)
        np.put_along_axis(bound, top, -np.inf, 1)
        q, c = np.nonzero((bound >= least[:, None]) & (bound > -np.inf))
        late = np.concatenate([np.empty(0)] + [np.einsum("cw,cw->c", rows[c[i : i + TILE // width]], asked[q[i : i + TILE // width]]) for i in range(0, len(q), max(1, TILE // width))])
        needed += top.size + len(q)
        q, c, score = np.append(np.repeat(np.arange(len(asked)), first), q), np.append(top.ravel(), c), np.append(score.ravel(), late)
        good = (score >= least[q]) & (score > -np.inf)
        q, c, score = q[good], c[good], score[good]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[place < k] + at, c[place < k], score[place < k]))
    q, c, score = (np.concatenate(x) for x in zip(*found))
    return q, c, score, needed


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of highest inner product for each query, its own id left out.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers
    below 2**20 or so. Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id. Rows without an id or a vector take no part, a
    repeated row counts once, and vectors of another length than the query's
    are no candidates. Other columns are ignored. Only k rows per query leave
    each pair of blocks.
    """
    ready = lambda t: t.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector").distinct()

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        q, c, score, _ = search(matrix(rows), ids, matrix(asked), query_ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": score.astype(np.int64)})

    found = compared(ready(vectors), ready(queries), compare, "query_id long, vec_id long, score long")
    return best(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")
