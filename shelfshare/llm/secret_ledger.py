"""Secret scanning with a ledger of what has been scanned.

Texts are addressed by their SHA-256. The ledger remembers which text was
scanned with which version of which rule, and what was found. A scan therefore
reads only texts, or versions of rules, that are new, and joins all findings
back to every row that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfshare.llm.storage import fresh_path, materialised, once

REDACTED = "[secret]"
MAX_BROADCAST_SPANS = 1 << 17  # places sent to every task; more are joined by a shuffle


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; raise ``version`` whenever it changes.

    Matches are taken from left to right without overlap. Those that do not
    contain ``confirm`` as well are dropped.
    """

    kind: str
    pattern: str
    confirm: str | None = None
    version: int = 1


# A private key reaches from its first line to its last one. If that is missing, it
# reaches as far as the text looks like base64: long runs, padded ones and whole
# lines, with line breaks also written as \n. Possessive repeats keep long keys
# from exhausting the stack.
KEY_GAP = r"""(?:[\s"'>]|\\[nr])++"""
KEY_END = r"""(?=["',]*+(?:\s*+\z|\x20*+[\r\n]|\\[nr]))"""
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{KEY_GAP}(?:Proc-Type|DEK-Info):\x20*+[A-Za-z0-9,-]++)*+"
    rf"(?:{KEY_GAP}(?:[A-Za-z0-9+/]{{20,}}+=*+|[A-Za-z0-9+/]++={{1,2}}+|(?<=[\r\n]|\\[nr])[A-Za-z0-9+/]++{KEY_END}))*+)"
)

RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""(?s)^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def blob(text: Column) -> Column:
    """A text's address; NULL counts as the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, kind, version, start, stop) of every match, in code points.

    ``texts`` has blob, text and ``seen``, the rule versions scanned before.
    A place is the length of all that precedes it: the pieces between matches
    and the matches themselves.
    """
    tag = {r: F.lit(f"{r.kind}:{r.version}") for r in rules}
    hits = F.struct(*[F.when(~F.array_contains("seen", tag[r]), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(r.kind) for r in rules])
    found = texts.select("blob", "text", once(hits, "hits")).select("blob", "text", "hits.*")
    kinds = [
        F.when(F.size(r.kind) > 0, F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.confirm).cast("string").alias("confirm"), F.col(r.kind).alias("hits"), F.split("text", r.pattern, -1).alias("gaps")))
        for r in rules
    ]
    rows = found.select("blob", F.explode(F.array(*kinds)).alias("k")).where("k is not null").select("blob", "k.kind", "k.version", "k.confirm", F.posexplode(F.arrays_zip("k.hits", "k.gaps")).alias("n", "m")).where("m.hits is not null")
    rows = rows.select("blob", "kind", "version", "confirm", "n", F.col("m.hits").alias("hit"), F.length("m.hits").cast("long").alias("length"), F.length("m.gaps").cast("long").alias("gap"))
    order = Window.partitionBy("blob", "kind").orderBy("n")
    stop = F.sum(F.col("gap") + F.col("length")).over(order)
    placed = rows.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("length"))
    return placed.where("confirm is null or hit rlike confirm").select("blob", "kind", "version", "start", "stop")

# Session setting: a shared folder that keeps what was scanned for later runs.
LEDGER_CONF = "spark.shelfshare.secretLedger"


class Ledger:
    """Findings and scanned (text, rule version) pairs under one folder.

    Each scan adds a folder of its own to both tables. The pairs are written
    last, so a scan that stops halfway is simply done again, and findings that
    occur twice for that reason count once.
    """

    def __init__(self, spark, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.scans = 0

    def _read(self, table: str, schema: str) -> DataFrame:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{table}")
        if not target.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(target):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def scanned(self) -> DataFrame:
        return self._read("scanned", "blob string, seen array<string>")

    def findings(self) -> DataFrame:
        return self._read("findings", "blob string, kind string, version int, start long, stop long").distinct()

    def scan(self, texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan what is new in the column ``text`` and return all current findings.

        The result has one row (blob, kind, start, stop) per match of the
        rules' present versions, for every text ever scanned.
        """
        versions = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
        blobs = texts.select(blob(texts["text"]).alias("blob"), F.coalesce(texts["text"], F.lit("")).alias("text"))
        known = self.scanned()
        if known.isEmpty():
            blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
        else:
            known = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
            blobs = blobs.join(known, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
            blobs = blobs.where(F.size(F.array_except(versions, F.col("seen"))) > 0)
        new = blobs.groupBy("blob").agg(F.first("text").alias("text"), F.first("seen").alias("seen"))
        _matches(new, rules).write.mode("append").parquet(f"{self.path}/findings")
        blobs.select("blob").distinct().withColumn("seen", versions).write.mode("append").parquet(f"{self.path}/scanned")
        current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
        return self.findings().where(F.array_contains(current, F.struct("kind", "version"))).drop("version")


def _spans(found: DataFrame, kinds: list[str], name: str) -> Column:
    """kind:start:stop of the given kinds by start, then in the order of ``kinds``."""
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.when(F.col("kind").isin(kinds), F.struct("start", rank.alias("rank"), "kind", "stop"))))
    return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",").alias(name)


def report(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Secrets in every document, after scanning what is new.

    Returns doc_id, counts (a map of kind to number), base_spans (those of the
    kinds in ``base``) and spans (all), as comma-joined kind:start:stop. A
    document without secrets, an empty or a NULL text has empty ones.
    """
    found = ledger.scan(docs, rules)
    kinds = [r.kind for r in rules]
    per_blob = found.groupBy("blob").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds], _spans(found, list(base), "base_spans"), _spans(found, kinds, "spans"))
    rows = docs.select("doc_id", blob(docs["text"]).alias("blob")).join(materialised(per_blob, "secrets"), "blob", "left")
    return rows.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds], *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])


def redacted(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by a mark, and ``n_chars`` brought up to date.

    Overlapping and touching findings become one mark. All rows stay. The
    places are sent to the texts as long as they are few, so that the texts
    need not move.
    """
    before = Window.partitionBy("blob").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    found = ledger.scan(docs, rules).withColumn("open", F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)).cast("int"))
    found = found.withColumn("part", F.sum("open").over(Window.partitionBy("blob").orderBy("start", "stop")))
    places = materialised(found.groupBy("blob", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")), "secret-places")
    spans = places.groupBy(F.col("blob").alias("__blob")).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("__spans"))
    if places.count() <= MAX_BROADCAST_SPANS:
        spans = F.broadcast(spans)
    joined = docs.withColumn("__blob", blob(docs["text"])).join(spans, "__blob", "left")
    size = F.size("__spans")
    from_ = lambda i: F.when(i == 0, 0).otherwise(F.get("__spans", i - 1)["stop"])
    to = lambda i: F.when(i == size, F.length("text")).otherwise(F.get("__spans", i)["start"])
    pieces = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring("text", (from_(i) + 1).cast("int"), (to(i) - from_(i)).cast("int")))
    joined = joined.withColumn("text", F.when(F.col("__spans").isNotNull(), F.array_join(pieces, REDACTED)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("__spans").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def new_ledger(spark) -> Ledger:
    """An empty ledger in the session's shared folder."""
    return Ledger(spark, fresh_path(spark, "secret-ledger"))


def session_ledger(spark) -> Ledger:
    """The lasting ledger in the folder that ``spark.shelfshare.secretLedger`` names, else an empty one.

    With a lasting ledger, each run scans only texts that no earlier run has
    seen, or has seen with older rules only.
    """
    path = spark.conf.get(LEDGER_CONF, None)
    return Ledger(spark, path) if path else new_ledger(spark)
