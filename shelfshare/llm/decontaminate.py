"""Finding benchmark passages in training texts by winnowed fingerprints.

Every window of ten words keeps the smallest hash among its word 5-grams.
Windows with equal words keep the same 5-gram, so two texts that share ten
words in a row always share a fingerprint. A matching fingerprint is extended
to its whole window, and windows side by side make up the shared passage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.storage import materialised, once

WINDOW = 10
GRAM = 5
# Fingerprints of the benchmark that are broadcast at once; more are joined in several passes.
MAX_BROADCAST_ROWS = 1 << 21
WORD = r"[\p{Alnum}\P{ASCII}]+"  # ASCII letters and digits, and all beyond ASCII
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _hashed(texts: DataFrame, *keep: str) -> DataFrame:
    """The 64-bit hashes of a text's words, letters A-Z lower-cased.

    Texts are compared by these hashes from here on. Words themselves are
    not carried along, as every window would copy them.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return texts.select(*keep, once(F.transform(words, lambda w: F.xxhash64(w)), "hashes"))


def _neighbours(hashed: DataFrame, size: int, *keep: str) -> tuple[DataFrame, list[Column]]:
    """A row for every word with its place ``start`` and columns for it and the words after it."""
    shifted = [F.slice("hashes", n + 1, F.size("hashes")) for n in range(size)]
    rows = hashed.select(*keep, F.size("hashes").alias("words"), F.posexplode(F.arrays_zip(*shifted)).alias("start", "next"))
    return rows, [F.col("next")[str(n)] for n in range(size)]


def _fingerprinted(hashed: DataFrame, *keep: str) -> tuple[DataFrame, Column]:
    """Every window's place ``start`` and fingerprint ``print``, and a column for the hash of all its words.

    The ten hashes of a window stand side by side in one row, so each 5-gram
    is hashed from plain columns.
    """
    rows, word = _neighbours(hashed, WINDOW, *keep)
    grams = [F.xxhash64(*word[n : n + GRAM]) for n in range(WINDOW - GRAM + 1)]
    return rows.where(F.col("start") <= F.col("words") - WINDOW).withColumn("print", F.least(*grams)), F.xxhash64(*word)


def _parts(wanted: DataFrame, key: str) -> list[DataFrame]:
    """``wanted`` in parts of about MAX_BROADCAST_ROWS rows, equal keys together."""
    passes = -(-wanted.count() // MAX_BROADCAST_ROWS) or 1
    return [wanted if passes == 1 else wanted.where(F.pmod(F.xxhash64(key), F.lit(passes)) == n) for n in range(passes)]


def shared_runs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Runs of words that a text shares with benchmark items.

    ``docs`` has ``key`` and ``text``, ``items`` has ``member`` (an id per
    distinct text) and ``text``. Returns key, member, start and stop: words
    start up to stop of the text lie in occurrences of the member's windows of
    ten words. A member of fewer words is one window by itself.
    """
    texts, tests = _hashed(docs, "key"), materialised(_hashed(items, "member"), "benchmark-words")
    windows, whole = _fingerprinted(tests, "member")
    wanted = materialised(windows.select("member", "print", whole.alias("whole")).distinct(), "benchmark-prints")
    windows, whole = _fingerprinted(texts, "key")

    def extended(part: DataFrame) -> DataFrame:
        """Windows with a fingerprint of the benchmark, and of these the ones that agree in every word."""
        hits = windows.join(F.broadcast(part.select("print").distinct()), "print", "left_semi")
        return hits.withColumn("whole", whole).join(F.broadcast(part), ["print", "whole"])

    runs = reduce(DataFrame.union, map(extended, _parts(wanted, "print"))).select("key", "member", "start", (F.col("start") + WINDOW).alias("stop"))

    short = tests.where(F.size("hashes").between(1, WINDOW - 1)).select("member", F.size("hashes").alias("n"), F.xxhash64("hashes").alias("whole"))
    lengths = sorted(r[0] for r in short.select("n").distinct().collect())  # nine at most
    if not lengths:
        return runs
    places, word = _neighbours(texts, WINDOW - 1, "key")
    part = lambda n: F.when(F.col("start") + n <= F.col("words"), F.xxhash64(*word[:n]))
    spans = places.select("key", "start", F.inline(F.array(*[F.struct(F.lit(n).alias("n"), part(n).alias("whole")) for n in lengths])))
    found = reduce(DataFrame.union, [spans.join(F.broadcast(part), ["n", "whole"]) for part in _parts(short, "whole")])
    return runs.union(found.select("key", "member", "start", (F.col("start") + F.col("n")).alias("stop")))


def _members(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark texts with a key each and the ids that carry them."""
    return benchmark.where("text is not null").groupBy("text").agg(F.collect_set("item_id").alias("item_ids")).withColumn("member", F.md5("text"))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each text with a hit, by ``key`` (its MD5): n_hit and the sorted ``items``.

    Equal texts are one row, so copies cost one row per task.
    """
    members = materialised(_members(benchmark), "benchmark-texts")
    keyed = docs.select(F.md5("text").alias("key"), "text")
    runs = materialised(shared_runs(keyed, members.select("member", "text")).distinct(), "benchmark-hits")
    covered = runs.select("key", F.explode(F.sequence("start", F.col("stop") - 1)).alias("word")).groupBy("key", "word").count()
    n_hit = covered.groupBy("key").agg(F.count("*").alias("n_hit"))
    pairs = runs.select("key", "member").distinct().join(members.select("member", "item_ids"), "member")
    items = pairs.groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("item_ids").cast("array<string>"))))).alias("items"))
    return n_hit.join(items, "key")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's doc_id, n_words, n_hit and items (sorted ids as text).

    NULL texts have no words; benchmark items without words match nothing.
    Repeated rows each keep their own result row.
    """
    found = contaminated_texts(docs, benchmark)
    counted = docs.select("doc_id", F.md5("text").alias("key"), word_count(docs["text"]).alias("n_words"))
    joined = counted.join(found, "key", "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    key = "__key"
    found = materialised(contaminated_texts(docs, benchmark).select(F.col("key").alias(key)), "contaminated")
    return docs.withColumn(key, F.md5("text")).join(found, key, "left_anti").drop(key)
