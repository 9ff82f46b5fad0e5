"""Near-duplicate texts by fast similarity sketches of their word shingles.

A sketch has as many places as wanted, each holding the smallest value of the
shingles that fall on it. Round after round, every shingle is hashed to one
place with a value that grows with the round, so one or two rounds fill the
sketch of a long text. Places still empty after as many rounds as places take
their value from all shingles, so none stays empty. Two texts agree in each
place with the probability of their similarity (shared shingles by all
shingles), and the share that agrees varies no more than with as many
independent hash functions.

Texts that agree in all places of a band become candidates. Groups of
candidates are then compared on their full sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.components import components
from shelfshare.llm.simhash import spanning_links
from shelfshare.llm.storage import materialised

PLACES = 128  # of a sketch; a power of two, at most 128
BAND = 4  # places in a band: texts of similarity 0.8 share none of the 32 bands once in 20 million times
BLOCK_ROWS = 1024  # texts of a group that are compared in one piece, about
MOST_BITS = 1 << 28  # of the bitmap that marks candidates
GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles."""
    words = text.lower().split() if text is not None else []  # for bytes: ASCII letters, ASCII white space
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    return np.unique(np.frombuffer(b"".join([xxhash.xxh3_64_digest(s) for s in map(b" ".join, runs)]), np.uint64))


def sketch(items: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The similarity sketch of a set of hashes that is not empty."""
    out = np.full(places, np.iinfo(np.uint64).max)
    low = np.uint64((1 << 56) - 1)
    at, step = 0, max(1, 4 * places // len(items))
    while at < places and (at == 0 or out.max() == np.iinfo(np.uint64).max):
        turn = np.arange(at, min(places, at + step), dtype=np.uint64)[:, None]
        value = _mixed(items + (turn + np.uint64(1)) * GOLDEN)
        place = (value >> np.uint64(57)).astype(np.int64) % places
        np.minimum.at(out, place.ravel(), (turn << np.uint64(56) | value & low).ravel())
        at += step
    empty = np.nonzero(out == np.iinfo(np.uint64).max)[0].astype(np.uint64)
    if len(empty):
        turn = empty[:, None] + np.uint64(places)
        out[empty.astype(np.int64)] = (turn << np.uint64(56) | _mixed(items + (turn + np.uint64(1)) * GOLDEN) & low).min(axis=1)
    return out


def band_keys(places: np.ndarray, band: int = BAND) -> np.ndarray:
    """One hash for each band of a sketch."""
    parts = places.reshape(-1, band)
    key = np.arange(len(parts), dtype=np.uint64)
    for column in parts.T:
        key = _mixed(key * GOLDEN + column)
    return key.view(np.int64)


def _sketched(texts: pd.Series, width: int) -> pd.DataFrame:
    sets = [shingles(t, width) for t in texts]
    return pd.DataFrame(
        {
            "n": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": [band_keys(sketch(s)) if len(s) else np.empty(0, np.int64) for s in sets],
        }
    )


def linked_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (a, b) of all pairs of sets that share ``percent`` of their union.

    Sets that are already joined by earlier links are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    values, item = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, marked = np.arange(len(sets)), np.zeros(len(values), bool)
    a, b = [], []
    for i in range(len(sets)):
        fit = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        fit[:i] = False
        if not fit.any():
            continue
        own = item[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[item], starts, dtype=np.int64)
        marked[own] = False
        near = np.nonzero(fit & (100 * shared >= percent * (sizes + sizes[i] - shared)))[0]
        if len(near):
            a.append(np.full(len(near), nodes[i]))
            b.append(nodes[near])
            group[np.isin(group, group[near])] = group[i]
    if not a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return spanning_links(np.concatenate(a), np.concatenate(b))


def _likely(docs: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """The rows of ``docs`` whose ``node`` is among ``count`` ``nodes``, and about a sixteenth of the others.

    The nodes are marked in a bitmap of two bytes each, which every task gets,
    so that most other rows are left out before the rest is shuffled.
    """
    place = F.pmod(F.xxhash64(F.col("node").cast("long")), F.lit(min(max(16 * count, 1 << 15), MOST_BITS))) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = nodes.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return docs.join(F.broadcast(marks), (bucket == F.col("bucket")) & marked, "left_semi")


def _links(candidates: DataFrame, docs: DataFrame, width: int, percent: int, block_rows: int) -> DataFrame:
    """Links between texts of the same candidate group, compared on full sets.

    Small groups are packed together; a large one is cut into blocks, and each
    pair of blocks is compared in a task of its own.
    """
    sizes = candidates.groupBy("root").agg(F.count("*").alias("size"))
    count = candidates.count()
    packs = F.lit(-(-count // block_rows) or 1)
    split = F.ceil(F.col("size") / block_rows).cast("int")
    placed = candidates.join(sizes, "root").select("node", "root", split.alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    pairs = F.expr("transform(filter(sequence(0, blocks - 1), o -> o != block), o -> struct(least(o, block) as low, greatest(o, block) as high))")
    placed = placed.withColumn("block", block).withColumn("pair", F.explode(F.when(F.col("blocks") == 1, F.expr("array(struct(0 as low, 0 as high))")).otherwise(pairs)))
    placed = placed.withColumn("pack", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), packs)).otherwise(F.col("root")))
    texts = _likely(docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text")), candidates, count)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("root"):
            sets = [shingles(t, width) for t in group["text"]]
            real = [i for i, s in enumerate(sets) if len(s)]
            if len(real) > 1:
                found.append(linked_sets(group["node"].to_numpy()[real], [sets[i] for i in real], percent))
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else ([], [])
        return pd.DataFrame({"a": a, "b": b})

    ready = placed.select("node", "root", "pack", "blocks", "pair.low", "pair.high").join(texts, "node")
    return ready.groupBy("pack", F.col("blocks") > 1, "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are split at
    ASCII white space with A-Z lower-cased; a text of fewer than ``width``
    words is one shingle. Two documents are linked if they share at least
    ``percent`` of all their shingles. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable, itself included)
    and kept (whether these are the same). A NULL text, or one without words,
    has no shingles and no links. Rows that repeat an id count as one document
    with several texts. A row without an id is linked only to its exact
    copies, and has no component if none of them has an id.
    """

    @F.pandas_udf("n long, digest binary, bands array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return _sketched(texts, width)

    marked = materialised(docs.select("doc_id", sketched(docs["text"].cast("binary")).alias("s")).select("doc_id", "s.*"), "sketches")
    # Equal sets are one node, named after their smallest document.
    first = marked.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = materialised(first, "first-copies")
    keyed = marked.join(first, (marked["doc_id"] == first["node"]) & (marked["digest"] == first["digest"]), "left_semi")
    keyed = keyed.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    least = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").select("key", "a")
    candidates = components(keyed.join(least, "key").where("node > a").select("a", F.col("node").alias("b")))
    links = materialised(_links(materialised(candidates, "candidates"), docs, width, percent, block_rows), "set-links")
    roots = first.join(components(links), "node", "left").select("digest", F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component"))
    out = marked.select("doc_id", "n", "digest").join(roots, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
