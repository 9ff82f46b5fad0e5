"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.sources.store import checkpoint_dir


def fresh_path(spark, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on an executor that may be lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(value: Column, name: str) -> Column:
    """A column for ``select`` that computes ``value`` once per row.

    Spark moves filters on a computed column below the projection that
    computes it and so computes it again for every mention in the filter.
    Filters do not move below an ``inline``, which costs little for one row.
    """
    return F.inline(F.array(F.struct(value.alias(name))))
