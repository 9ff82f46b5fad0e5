"""Spelling variants: words one letter apart, found by exact signatures.

Seen as a set of letters (the second "e" of a word counts as a letter of its
own), a word one edit away differs in at most two members. The members are
partitioned into a few groups, and every way to leave out two of the groups is
enumerated: for one of them, two such words agree in all that remains. One
edit also leaves the first or the last half of a word alone. A signature holds
both, so joining equal signatures finds all such pairs, and each pair is
verified once by its edit distance.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.storage import materialised

GROUPS = 4
WORDS_AT_ONCE = 1 << 16  # distinct words counted in a task before their counts are passed on
# Letters are A-Z, a-z and U+00C0 to U+00FF, a byte each in Latin-1; A-Z become lower case, all else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """A text's runs of letters in Latin-1, A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """How often each word of ``text`` occurs overall: (word, n).

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased. NULL and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            made = pa.record_batch({"word": pa.array([w.decode("latin-1") for w in seen], pa.string()), "n": pa.array(list(seen.values()), pa.int64())})
            seen.clear()
            return made

        for batch in batches:
            for text in batch.column(0):
                seen.update([w for w in words_of(text.as_py() or "") if len(w) >= min_length])
                if len(seen) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def group_hashes(words: list[str]) -> np.ndarray:
    """For each word, one 32-bit hash of its letters in each group."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, owner))
    owner, letters = owner[order], letters[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (letters[1:] != letters[:-1])) if len(letters) else np.empty(0, bool)
    at = np.arange(len(letters))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    value = (letters * 1009 + occurrence + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    sums = np.zeros((len(words), GROUPS), np.uint64)
    np.add.at(sums, (owner, (letters + occurrence) % GROUPS), value >> np.uint64(32))
    return (sums & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signatures of (word, n) rows.

    ``half`` is the number of letters kept at the start (or, if negative, at
    the end); ``one`` and ``two`` are the hashes of the groups left out.
    """
    left_out = list(combinations(range(GROUPS), 2))
    for batch in batches:
        words = batch.column("word").to_pylist()
        if not words:
            continue
        hashes = group_hashes(words)
        keep = [[g for g in range(GROUPS) if g not in pair] for pair in left_out]
        # A word meets words of its own length or longer at half its length, and shorter ones at half of theirs.
        halves = [(i, h) for i, w in enumerate(words) for half in sorted({len(w) // 2, (len(w) - 1) // 2}) for h in ((half, -half) if half else (0,))]
        rows = np.array([i for i, _ in halves])
        half = np.array([h for _, h in halves])
        ends = [words[i][:h] if h > 0 else words[i][h:] if h else "" for i, h in halves]
        ends = np.array([zlib.crc32(e.encode()) for e in ends], np.int64)
        for number, (pair, rest) in enumerate(zip(left_out, keep)):
            key = (ends << 8 | number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + half.astype(np.uint64)
            for g in rest:
                key = (key ^ key >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + hashes[rows, g].astype(np.uint64)
            yield pa.record_batch(
                {
                    "key": (key ^ key >> np.uint64(29)).view(np.int64),
                    "word": batch.column("word").take(pa.array(rows)),
                    "n": batch.column("n").take(pa.array(rows)),
                    "half": half.astype(np.int32),
                    "pair": np.full(len(rows), number, np.int32),
                    "one": hashes[rows, pair[0]].astype(np.uint32).view(np.int32),
                    "two": hashes[rows, pair[1]].astype(np.uint32).view(np.int32),
                }
            )


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and their ``n``. Returns (word, n, other,
    other_n), each pair once, in one of its two orders.
    """
    signed = words.where("length(word) > 0").select("word", "n").mapInArrow(_signed, "key long, word string, n long, half int, pair int, one int, two int")
    a, b = signed.alias("a"), signed.alias("b")
    # Several signatures may hold the same pair. It counts where the groups left out are those that
    # differ (with the first other group, if only one does), and at the end only if the starts differ.
    first_other = lambda x, y: F.col("a.pair").isin([i for i, p in enumerate(combinations(range(GROUPS), 2)) if p[x] == (0 if p[y] else 1)])
    one, two = F.col("a.one") != F.col("b.one"), F.col("a.two") != F.col("b.two")
    size = F.least(F.length("a.word"), F.length("b.word"))
    once = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.half") == F.col("b.half"))
        & (one | two)
        & (F.col("a.word") < F.col("b.word"))
        & ((one & two) | (one & first_other(1, 0)) | (two & first_other(0, 1)))
        & (F.abs("a.half") == F.floor(size / 2))
        & ((F.col("a.half") >= 0) | (F.expr("left(a.word, -a.half)") != F.expr("left(b.word, -a.half)")))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    return a.join(b, once).select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with the more frequent spelling it stands for.

    ``words`` has ``word`` and ``n``; NULL words are left out, and repeated
    words should be summed before. A word's form is the most frequent of its
    near words (ties: the smallest in code-point order), if that occurs at
    least ``ratio`` times as often. Returns word, form, root (reached by
    following forms to the last), n, n_near (near words) and form_n. Above a
    ratio of 1 forms grow more frequent at each step, so they never run in a
    circle.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = materialised(words.where("word is not null").select("word", "n"), "words")
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("p")).select("p.*")
    better = F.when(F.col("other_n") >= ratio * F.col("n"), F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    found = materialised(both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(better).alias("best")), "near-words")
    forms = found.where("best is not null").select("word", F.col("best.form").alias("form"))
    roots = materialised(forms.select("word", F.col("form").alias("root")), "roots")
    while True:  # every pass doubles the steps taken
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialised(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    out = words.join(found, "word", "left").join(roots, "word", "left")
    return out.select("word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("best.minus")).alias("form_n"))
