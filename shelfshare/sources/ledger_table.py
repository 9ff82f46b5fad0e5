"""The copy ledger as a named table, grouped by copy id for cheap merges.

The table is a view over the newest of several stored versions. Each version
is bucketed and sorted by the key, so a merge or a keyed update moves only the
changes to where the stored rows lie, and writes every bucket from the task
that read it. Users' SQL sees a new version only when it is complete, so a
merge that stops halfway leaves the old table as it was. Earlier versions
stay until someone drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.sources.store import output_root

BUCKETS = 200  # of a few hundred megabytes each; a table keeps the number it was made with


def store(rows: DataFrame, name: str, key: str = "id", buckets: int = BUCKETS) -> None:
    """Make ``rows`` what SQL finds under ``name``, stored in buckets of ``key``."""
    spark = rows.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(buckets, key).sortBy(key).option("path", f"{output_root(spark)}/tables/{version}")
    writer.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}', 'buckets' = '{buckets}') AS SELECT * FROM {version}")


def _stored(spark: SparkSession, name: str) -> tuple[DataFrame, int]:
    """The version behind ``name`` and its number of buckets."""
    found = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").select("key", "value").collect())
    return spark.table(found["version"]), int(found["buckets"])


def compared(spark: SparkSession, name: str, changes: DataFrame, key: str = "id") -> DataFrame:
    """Stored rows and changes side by side: ``key``, ``old`` and ``new`` rows, NULL where there is none.

    ``changes`` has the table's columns; identical repeated rows count once.
    """
    table, _ = _stored(spark, name)
    row = F.struct(*table.columns)
    new = changes.select(table.columns).distinct().select(key, row.alias("new"))
    return table.select(key, row.alias("old")).join(new.hint("merge"), key, "full")


def merge(spark: SparkSession, name: str, changes: DataFrame, key: str = "id") -> None:
    """Put each row of ``changes`` in place of the stored row with its key, or add it."""
    _, buckets = _stored(spark, name)
    store(compared(spark, name, changes, key).select(F.coalesce("new", "old").alias("row")).select("row.*"), name, key, buckets)


def change_kinds(spark: SparkSession, name: str, changes: DataFrame, key: str = "id") -> DataFrame:
    """What merging ``changes`` would do to each of their keys: inserted, updated or unchanged."""
    kind = F.when(F.col("old").isNull(), "inserted").when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("updated")
    return compared(spark, name, changes, key).where(F.col("new").isNotNull()).select(key, kind.alias("change"))
