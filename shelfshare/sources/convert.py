"""Turning raw exports into the declared tables: type conversion and defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.columns import AS_OF, ntz
from shelfshare.sources.schemas import DEFAULTS, NOT_NULL, SCHEMAS

# These default to the load time.
AUDIT_COLUMNS = ("created_at", "updated_at", "registred_at")


def parse_column(raw: str, dtype: T.DataType):
    """Convert a text column to ``dtype``; values that do not convert become NULL.

    Timestamps accept ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` and date-only text,
    which reads as midnight.
    """
    c = F.col(raw)
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def coerce_types(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Convert a table exported as text into its declared types.

    Returns the typed rows that converted completely, and the rejects: one row
    per value that did not convert, with the column name, the raw text and the
    whole raw row as JSON. Repeated rows stay repeated.
    """
    schema = SCHEMAS[table]
    parsed = raw.select(
        F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("_raw_row"),
        *[F.col(f.name).alias(f"_raw_{f.name}") for f in schema.fields],
        *[parse_column(f.name, f.dataType).alias(f.name) for f in schema.fields],
    )
    failures = [
        F.when(F.col(f"_raw_{f.name}").isNotNull() & F.col(f.name).isNull(), F.struct(F.lit(f.name).alias("column_name"), F.col(f"_raw_{f.name}").alias("raw_value")))
        for f in schema.fields
    ]
    parsed = parsed.withColumn("_fail", F.filter(F.array(*failures), lambda x: x.isNotNull()))
    typed = parsed.where(F.size("_fail") == 0).select(*schema.fieldNames())
    rejects = parsed.where(F.size("_fail") > 0).select(
        F.lit(table).alias("table_name"), F.explode("_fail").alias("f"), F.col("_raw_row").alias("raw_row")
    ).select("table_name", "f.column_name", "f.raw_value", "raw_row")
    return typed, rejects


def _default(table: str, name: str, dtype: T.DataType, as_of: dt.datetime):
    defaults = DEFAULTS.get(table, {})
    if name in defaults:
        return F.lit(defaults[name]).cast(dtype)
    if name in AUDIT_COLUMNS:
        return ntz(as_of)
    return F.lit(None).cast(dtype)


def apply_defaults(
    df: DataFrame, table: str, as_of: dt.datetime = AS_OF, default_flags: dict[str, str] | None = None
) -> DataFrame:
    """Add every declared column that ``df`` omits, filled with its default.

    Declared defaults come first, audit times take ``as_of``, anything else is
    NULL. Columns that are present keep their values, explicit NULLs included,
    except where ``default_flags`` maps a column to a boolean column of ``df``
    that marks cells loaded as "use the default"; those cells take the default.
    """
    schema = SCHEMAS[table]
    flags = default_flags or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns and f.name in flags:
            use = F.coalesce(F.col(flags[f.name]), F.lit(False))
            cols.append(F.when(use, _default(table, f.name, f.dataType, as_of)).otherwise(F.col(f.name).cast(f.dataType)).alias(f.name))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(_default(table, f.name, f.dataType, as_of).alias(f.name))
    return df.select(*cols)


def defaulted_columns(table: str) -> list[str]:
    """The columns of a table that have a declared default or take the load time."""
    return [f.name for f in SCHEMAS[table].fields if f.name in DEFAULTS.get(table, {}) or f.name in AUDIT_COLUMNS]


def json_records(lines: DataFrame, column: str = "value") -> DataFrame:
    """JSON documents, one per row, as records for ``complete_records``."""
    return lines.select(F.from_json(column, "map<string, string>").alias("fields"))


def complete_records(records: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` from records that may each leave out other columns.

    ``fields`` maps column names to text. A column that a record does not name
    takes its declared default, the load time or NULL; one that it gives as
    NULL stays NULL. Returns the typed rows, with ``_absent`` listing the columns
    each record left out, and the rejects: ``fields`` and the ``reason`` for
    records that are NULL, lack a required column without a default, or hold
    text that does not convert.
    """
    schema = SCHEMAS[table]
    given = lambda name: F.coalesce(F.map_contains_key("fields", name), F.lit(False))
    required = [c for c in NOT_NULL.get(table, ()) if c not in defaulted_columns(table)]
    parsed = records.select("fields", *[F.col("fields")[f.name].alias(f"_raw_{f.name}") for f in schema.fields])
    values = {f.name: parse_column(f"_raw_{f.name}", f.dataType) for f in schema.fields}
    problems = [F.when(F.col("fields").isNull(), F.lit("no record"))]
    problems += [F.when(~given(c), F.lit(f"{c} is missing")) for c in required]
    problems += [F.when(F.col(f"_raw_{c}").isNotNull() & v.isNull(), F.lit(f"{c} does not convert")) for c, v in values.items()]
    parsed = parsed.withColumn("reason", F.coalesce(*problems))
    absent = F.filter(F.array(*[F.when(~given(f.name), F.lit(f.name)) for f in schema.fields]), lambda c: c.isNotNull())
    cells = [F.when(given(f.name), values[f.name]).otherwise(_default(table, f.name, f.dataType, as_of)).alias(f.name) for f in schema.fields]
    return parsed.where("reason IS NULL").select(*cells, absent.alias("_absent")), parsed.where("reason IS NOT NULL").select("fields", "reason")


def default_counts(rows: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per column with a default: rows that left it out, that hold its default, and that hold NULL."""
    kinds = {f.name: f.dataType for f in SCHEMAS[table].fields}
    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.array_contains("_absent", c)).alias("filled"),
            F.count_if(F.col(c) == _default(table, c, kinds[c], as_of)).alias("defaults"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
        )
        for c in defaulted_columns(table)
    ]
    return rows.agg(F.array(*counts).alias("c")).select(F.lit(table).alias("table_name"), F.explode("c").alias("c")).select("table_name", "c.*")
