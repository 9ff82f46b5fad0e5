"""Reading the exchange's tables.

A *snapshot* is a mapping from table name to DataFrame. ``Tables`` is the lazy
snapshot of a folder holding one Parquet file or folder per table; each table
is read with its declared schema the first time it is asked for, so a job only
scans the tables and columns its plan needs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfshare.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


# Readable file formats. Text formats are read by position into the declared columns.
FORMATS = ("parquet", "orc", "csv", "json")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def stream_path(root: str, name: str) -> str:
    """Path pattern for a streaming file source over one table.

    The file source needs a directory or glob, so the table's own name is
    given as a one-letter character class, which matches the file or folder
    of that name only.
    """
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"table {name}: stored columns {got} differ from declared {want}")


def read_table(
    spark: SparkSession, root: str, name: str, strict: bool = False, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read one table with its declared schema.

    ``fmt`` is one of ``FORMATS``; the file or folder is ``<root>/<name>.<fmt>``.
    CSV is read by position (with a header line by default) and JSON by field
    name; values that do not fit the declared type become NULL, so run
    ``coerce_types`` on a text export to keep the rejects instead. With
    ``strict`` a self-describing format's stored schema is compared to the
    declared one first and a difference in column names, order or types fails
    the read.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    path = table_path(root, name, fmt)
    schema = SCHEMAS[name]
    opts = {"header": "true"} if fmt == "csv" else {}
    opts.update(options or {})
    if strict and fmt in ("parquet", "orc"):
        check_schema(spark.read.format(fmt).load(path).schema, schema, name)
    return spark.read.schema(schema).format(fmt).options(**opts).load(path)


def rows_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A table from literal rows given in declared column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


class Tables(Mapping):
    """Lazy snapshot over a folder of Parquet tables."""

    def __init__(
        self, spark: SparkSession, root: str, strict: bool = False, fmt: str = "parquet", options: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self.strict = strict
        self.fmt = fmt
        self.options = options
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.strict, self.fmt, self.options)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def with_tables(db: Mapping[str, DataFrame], **changed: DataFrame) -> dict[str, DataFrame]:
    """A new snapshot: ``db`` with some tables replaced."""
    out = {name: db[name] for name in db}
    out.update(changed)
    return out


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
