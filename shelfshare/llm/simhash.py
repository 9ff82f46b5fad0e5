"""Near-duplicate texts by SimHash fingerprints and Golay-code keys.

A fingerprint summarises the hashed word shingles of a text in 64 bits, and
texts whose fingerprints differ in few bits are near copies. To find such
fingerprints without comparing all of them, the 64 bits are cut into three
segments, and each segment is decoded with the binary Golay code: its keys are
the codewords within four bits of it. Two segments that differ in up to two
bits always share a key, because some word between them lies within three bits
of a codeword. Four differing bits over three segments leave either

* one segment equal and another with at most two differences, or
* no segment equal and every segment with at most two differences,

so joining on (equal segment, key of another) and on (key of the first, key of
the second) finds every pair, which is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.components import components
from shelfshare.llm.storage import materialised

MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, width
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
# Fingerprints that share a key and are compared in one piece; larger groups are split.
GROUP_SIZE = 2048
ROWS_AT_ONCE = 1 << 18


def _fingerprint(text: bytes | None, width: int) -> int:
    words = text.lower().split() if text is not None else []  # for bytes: ASCII letters, ASCII white space
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in map(b" ".join, shingles)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(bits)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Letters A-Z are lower-cased and words split at ASCII white space. A bit is
    set if more than half of the shingles' XXH64 hashes (seed 42) have it,
    repeats included. A text shorter than a shingle is one shingle; a text
    without words, or NULL, has the fingerprint 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


@lru_cache(maxsize=1)
def _near_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2,048 Golay syndromes, the error patterns of up to four bits and their number."""
    remainder = np.arange(1 << 11, dtype=np.int64)
    powers = []
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_GENERATOR << (high - 11)
        powers.append(value)
    patterns: list[list[int]] = [[] for _ in remainder]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= powers[b]
            patterns[syndrome].append(sum(1 << b for b in bits))
    most = max(map(len, patterns))
    table = np.array([p + [0] * (most - len(p)) for p in patterns], dtype=np.int64)
    return table, np.array([len(p) for p in patterns])


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for high in range(22, 10, -1):
        rest ^= np.where(rest >> high & 1, GOLAY_GENERATOR << (high - 11), 0)
    return rest


def _codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each codeword within four bits: (words x most, mask of those that exist)."""
    table, sizes = _near_patterns()
    syndrome = _syndrome(words)
    found = words[:, None] ^ table[syndrome]
    return found >> 11, np.arange(table.shape[1])[None, :] < sizes[syndrome][:, None]


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (key, row number) pairs of some fingerprints."""
    prints = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [_codewords(p) for p in parts]
    keys, rows = [], []
    kind = 0
    for exact in range(3):
        for other in range(3):
            if other != exact:
                codes, real = near[other]
                row, col = np.nonzero(real)
                keys.append(kind << 40 | parts[exact][row] << 12 | codes[row, col])
                rows.append(row)
                kind += 1
    (one, one_real), (two, two_real) = near[0], near[1]
    row, i, j = np.nonzero(one_real[:, :, None] & two_real[:, None, :])
    keys.append(kind << 40 | one[row, i] << 12 | two[row, j])
    rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join the same values: each value with the least it reaches."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root, new.copy())
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.nonzero(root != np.arange(len(values)))[0]
    return values[moved], values[root[moved]]


class _Links:
    """Links found so far, reduced to spanning ones whenever they grow many."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.parts.append((a, b))
        self.size += len(a)
        if self.size > 4 * ROWS_AT_ONCE:
            self.parts = [self.result()]
            self.size = 0

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return spanning_links(*(np.concatenate(x) for x in zip(*self.parts)))


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= distance


def _link_sorted(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key, the rows being sorted by key."""
    found, left, step = _Links(), np.arange(len(keys)), 0
    while len(left):
        step += 1
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        near = left[_close(prints[left], prints[left + step], distance)]
        if len(near):
            found.add(prints[near], prints[near + step])
    return found.result()


def _link_small_groups(batches: Iterator[pa.RecordBatch], distance: int, group_size: int) -> Iterator[pa.RecordBatch]:
    """Link groups of up to ``group_size`` rows; name larger ones with their size.

    Rows arrive sorted by key. Output rows are links (a, b, NULL) or large
    groups (key, NULL, size), whose rows are not kept.
    """
    held_k, held_p, rows, skipped = [], [], 0, {}

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal held_k, held_p, rows
        if not held_k:
            return
        k, p = np.concatenate(held_k), np.concatenate(held_p)
        cut = len(k) if last else int(np.searchsorted(k, k[-1]))
        if len(k) - cut > group_size:  # a large group that may go on
            skipped[int(k[-1])] = skipped.get(int(k[-1]), 0) + len(k) - cut
            k, p = k[:cut], p[:cut]
        rest = k[cut:], p[cut:]
        k, p = k[:cut], p[:cut]
        groups, inverse, sizes = np.unique(k, return_inverse=True, return_counts=True)
        for g in np.nonzero(sizes > group_size)[0]:
            skipped[int(groups[g])] = skipped.get(int(groups[g]), 0) + int(sizes[g])
        open_groups = np.isin(groups, list(skipped)) if skipped else np.zeros(len(groups), bool)
        for g in np.nonzero(open_groups & (sizes <= group_size))[0]:
            skipped[int(groups[g])] += int(sizes[g])
        keep = ~open_groups[inverse] & (sizes[inverse] > 1)
        a, b = _link_sorted(k[keep], p[keep], distance)
        if len(a):
            yield pa.record_batch({"a": a, "b": b, "size": pa.nulls(len(a), pa.int64())})
        held_k, held_p, rows = [rest[0]], [rest[1]], len(rest[0])

    for batch in batches:
        held_k.append(batch.column("key").to_numpy())
        held_p.append(batch.column("print").to_numpy())
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield from flush(False)
    yield from flush(True)
    if skipped:
        n = len(skipped)
        yield pa.record_batch({"a": pa.array(list(skipped), pa.int64()), "b": pa.nulls(n, pa.int64()), "size": pa.array(list(skipped.values()), pa.int64())})


def _link_blocks(pairs: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links within one pair of blocks of a large group."""
    one = pairs.loc[pairs["block"] == pairs["low"], "print"].to_numpy()
    two = pairs.loc[pairs["block"] == pairs["high"], "print"].to_numpy()
    found = _Links()
    for at in range(0, len(one), 256):
        i, j = np.nonzero(_close(one[at : at + 256, None], two[None, :], distance))
        found.add(one[at + i], two[j])
    a, b = found.result()
    return pd.DataFrame({"a": a, "b": b})


def links(prints: DataFrame, distance: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links joining all distinct fingerprints within ``distance`` bits.

    ``prints`` has one long column ``print`` without repeats. Fingerprints
    that reach each other by small distances are joined by the returned rows
    (a, b), but not every close pair is listed: inside a group only spanning
    links are kept, so a dense group yields no more rows than members. Groups
    above ``group_size`` are cut into blocks, and pairs of blocks are compared in
    separate tasks.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances up to {MAX_DISTANCE}")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 4096):
                keys, rows = bucket_keys(values[at : at + 4096])
                yield pa.record_batch({"key": keys, "print": values[at + rows]})

    keyed = prints.select("print").mapInArrow(emit, "key long, print long")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    found = materialised(grouped.mapInArrow(lambda it: _link_small_groups(it, distance, group_size), "a long, b long, size long"), "print-links")
    small = found.where("size is null").select("a", "b")
    large = found.where("size is not null").select(F.col("a").alias("key"), F.ceil(F.col("size") / group_size).cast("long").alias("blocks"))
    if large.isEmpty():
        return small
    parts = keyed.join(large, "key").withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
    paired = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "print", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    return small.union(paired.groupBy("key", "low", "high").applyInPandas(lambda p: _link_blocks(p, distance), "a long, b long"))


def groups(marked: DataFrame, distance: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """The smallest ``doc_id`` reachable from each fingerprint.

    ``marked`` has columns ``doc_id`` and ``print``. Equal texts share a
    fingerprint, so only distinct fingerprints are linked. Returns
    (print, root, component_id), one row per fingerprint; root is the group's
    smallest fingerprint, and component_id is NULL only if no document of the
    group has an id.
    """
    first = materialised(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    roots = components(links(first, distance, group_size)).withColumnRenamed("node", "print")
    member = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = member.groupBy("root").agg(F.min("first").alias("component_id"))
    return member.join(ids, "root").select("print", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it is in.

    Reads ``doc_id`` and ``text`` and returns one row per input row: doc_id,
    print (long), component_id (the smallest doc_id reachable over links of up
    to ``distance`` bits, itself included). Documents without words link to
    each other and to any fingerprint close to 0.
    """
    marked = materialised(docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("print")), "fingerprints")
    return marked.join(groups(marked, distance), "print").select("doc_id", "print", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest doc_id.

    Rows that repeat an id are told apart by their place in the table, so
    exactly one row of a group stays; rows without an id stay only where no
    other row of their group has one.
    """
    row, mark = "__row", "__print"
    marked = materialised(docs.withColumn(mark, fingerprint(docs["text"], shingle_words)).withColumn(row, F.monotonically_increasing_id()), "marked-documents")
    ids = marked.select("doc_id", F.col(mark).alias("print"), F.col(row).alias("row"))
    member = ids.join(groups(ids, distance), "print")
    kept = member.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias(row))
    return marked.join(kept.select(row), row, "left_semi").drop(row, mark)
