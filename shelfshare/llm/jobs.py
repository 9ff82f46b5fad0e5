"""Corpus jobs: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm import blocks, chat, decontaminate, hard_negatives, html_text, language, mixing, secret_ledger, shingle_sketch, simhash, spelling, surrogates, topk, urls

URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
SURROGATE_KEY_CONF = "spark.shelfshare.surrogateKey"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block, by rule or by the words in their URL."""
    return urls.judged(read(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.main_text(pages["html"]).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture that uses every document and repeats no source more than four times, as ids in training order."""
    return mixing.mixture(read(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "epoch", "position")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the setting ``spark.shelfshare.surrogateKey``; whoever
    has it can link values to their surrogates.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, "shelfshare")
    return surrogates.pseudonymised(read(spark, folder, "documents").select("doc_id", "text"), key.encode())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents.

    The other third, by the CRC-32 of the id, is held out to measure accuracy.
    """
    docs = read(spark, folder, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    found = language.identify(F.col("text"), language.learn(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score", "found.languages")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, and places as kind:start:stop."""
    found = secret_ledger.report(read(spark, folder, "documents"), secret_ledger.session_ledger(spark))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_private_key", "n_web_token")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and its group of near copies."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what the result says when read back."""
    text = lambda parts: F.array_join(parts, "")
    made = chat.conversations(rows).withColumn("formatted", text(F.col("segments.text")))
    made = made.withColumn("turns", chat.read_back(F.col("formatted")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))
    made = made.withColumn("loss_text", text(trained))
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_error",
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    found = decontaminate.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth id."""
    vectors = read(spark, folder, "embeddings").select("vec_id", blocks.whole(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def hard_negatives_of_anchors(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled embeddings."""
    vectors = rows.select("vec_id", "label", blocks.whole(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(vectors, vectors.where("vec_id % 100 = 0"))


def near_copies_by_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their pairs of neighbouring words."""
    return shingle_sketch.near_duplicates(read(spark, folder, "documents"), width=2)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of seven letters or more in the texts, with the usual spelling it stands for."""
    return spelling.variants(spelling.word_counts(docs))
