"""Loading a clean snapshot: read every table with its declared schema,
validate, quarantine rejected rows and publish the clean tables together.

Identical repeated rows collapse first. A row is rejected when it breaks a
column rule, when its key is held by several distinct rows (every row of the
key), or when a reference whose parent removal would delete the row points to
no parent. A dangling reference whose parent removal would only clear it is
set to NULL and the row kept. Requests are rejected when they cannot be
applied. Every check reads the tables as read, in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.operators.integrity import CHECKED_TABLES, column_rules, key_sets
from shelfshare.plans.requests import checked_requests
from shelfshare.sources.schemas import FOREIGN_KEYS, KEYS, TABLES
from shelfshare.sources.store import concurrently, new_version, publish, write_table
from shelfshare.sources.tables import read_table

SUMMARY_SCHEMA = "table_name string, rows_read long, rows_written long, rows_rejected long"


def reasons_of(table: str, rows: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` (distinct) with ``_reasons``: why each row is rejected (empty when clean),
    and dangling clearable references set to NULL."""
    cols = rows.columns
    found = [F.when(bad, F.lit(f"{c}:{r}")) for c, r, bad in (column_rules(table, rows) if table in CHECKED_TABLES else [])]
    out = rows
    for t, key in key_sets():
        if t != table:
            continue
        rep = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key, F.lit(True).alias(f"_dup_{'_'.join(key)}"))
        out = out.join(rep, list(key), "left")
        found.append(F.when(F.col(f"_dup_{'_'.join(key)}"), F.lit(f"{','.join(key)}:duplicate_key")))
    clear = []
    for t, c, parent, on_delete in FOREIGN_KEYS:
        if t != table:
            continue
        ids = raw[parent].select(F.col("id").alias(c)).distinct().withColumn(f"_fk_{c}", F.lit(True))
        out = out.join(ids, c, "left")
        dangling = F.col(c).isNotNull() & F.col(f"_fk_{c}").isNull()
        if on_delete == "cascade":
            found.append(F.when(dangling, F.lit(f"{c}:orphan")))
        else:
            clear.append((c, dangling))
    if table == "exchange_requests":
        bad = checked_requests(raw).where(F.col("reason").isNotNull()).select("request_id", F.col("reason").alias("_bad")).distinct()
        out = out.join(bad, "request_id", "left")
        found.append(F.when(F.col("_bad").isNotNull(), F.concat(F.lit("request:"), F.col("_bad"))))
    reasons = F.filter(F.array(*found), lambda x: x.isNotNull()) if found else F.array().cast("array<string>")
    out = out.withColumn("_reasons", reasons)
    for c, dangling in clear:
        out = out.withColumn(c, F.when(dangling, F.lit(None).cast(rows.schema[c].dataType)).otherwise(F.col(c)))
    return out.select(*cols, "_reasons")


def load_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load every table from ``source`` and publish a clean snapshot at ``target``.

    Tables are read strictly: a stored schema that differs from the declared
    one fails the job before anything is written. Each run writes a version
    folder of its own. Its ``<table>.parquet`` folders hold the clean rows and
    ``quarantine/<table>.parquet`` the rejected ones with their reasons. The
    version is published after the last table; until then readers keep the
    one before. Returns ``table_name, rows_read, rows_written, rows_rejected``.
    """
    raw = {t: read_table(spark, source, t, strict=True) for t in TABLES}
    version = new_version(target)

    def load(t: str) -> tuple[str, int, int, int]:
        checked = write_table(reasons_of(t, raw[t].distinct(), raw), f"{version}/checked/{t}.parquet")
        clean = F.size("_reasons") == 0
        kept = write_table(checked.where(clean).drop("_reasons"), f"{version}/{t}.parquet", KEYS[t])
        rejected = write_table(checked.where(~clean), f"{version}/quarantine/{t}.parquet", KEYS[t])
        return (t, raw[t].count(), kept.count(), rejected.count())

    summary = concurrently([lambda t=t: load(t) for t in TABLES])
    result = write_table(spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1), f"{version}/summary.parquet")
    publish(spark, target, version)
    return result
