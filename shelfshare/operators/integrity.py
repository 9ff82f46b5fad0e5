"""Integrity checks over whole tables: column rules, repeated keys, dangling
references and colliding e-mails.

Each check is one projection or aggregation per table and the results of all
tables are unioned, so a check costs one scan of each table it reads. Output
rows carry the table and column names so one report covers the catalogue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import fold_email, is_json
from shelfshare.sources.schemas import (
    FOREIGN_KEYS,
    JSON_COLUMNS,
    KEYS,
    MAX_LENGTH,
    NOT_NULL,
    RATING_LABELS,
    SMALL_UNSIGNED,
)

# Tables checked for column rules and repeated keys.
CHECKED_TABLES: tuple[str, ...] = (
    "categories", "publishers", "authors", "users", "books",
    "books_on_stock", "users_wishlists", "users_comments", "books_rating",
)

SMALL_UNSIGNED_MAX = 65535
YEAR_MIN, YEAR_MAX = 1901, 2155


def key_text(cols: Sequence[str]) -> Column:
    """Key values as decimal text joined by ','."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _id_columns(table: str, df: DataFrame) -> list[str]:
    fk_cols = [c for t, c, _, _ in FOREIGN_KEYS if t == table]
    cols = list(KEYS[table]) + fk_cols
    return [c for c in dict.fromkeys(cols) if c in df.columns]


def column_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every declared rule of ``table``."""
    rules: list[tuple[str, str, Column]] = []
    for c in list(KEYS[table]) + list(NOT_NULL.get(table, ())):
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, n in MAX_LENGTH.get(table, {}).items():
        rules.append((c, "length", F.char_length(c) > n))
    for c in _id_columns(table, df) + list(SMALL_UNSIGNED.get(table, ())):
        rules.append((c, "range", F.col(c) < 0))
    for c in SMALL_UNSIGNED.get(table, ()):
        rules.append((c, "range", F.col(c) > SMALL_UNSIGNED_MAX))
    if table == "books":
        y = F.col("publish_year")
        rules.append(("publish_year", "year", (y != 0) & ((y < YEAR_MIN) | (y > YEAR_MAX))))
    if table == "books_rating":
        rules.append(("rating", "label", F.col("rating").isNotNull() & ~F.col("rating").isin(*RATING_LABELS)))
    for c in JSON_COLUMNS.get(table, ()):
        rules.append((c, "json", F.col(c).isNotNull() & ~is_json(c)))
    return rules


def row_findings(table: str, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``row_key, column_name, rule`` per broken rule of each row, plus ``keep`` columns.

    All rules are evaluated in one projection; the findings of a row are
    collected into an array and exploded, so clean rows produce nothing.
    """
    checks = [
        F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
        for c, r, bad in column_rules(table, df)
    ]
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(*keep, key_text(KEYS[table]).alias("row_key"), F.explode(found).alias("f"))
        .select(*keep, "row_key", "f.column_name", "f.rule")
    )


def domain_violations(db: Mapping[str, DataFrame], tables: Sequence[str] = CHECKED_TABLES) -> DataFrame:
    """Every cell breaking a column rule: not_null, length, range, year, label or json.

    One row per distinct (table, row key, column, rule).
    """
    parts = [
        row_findings(t, db[t]).select(F.lit(t).alias("table_name"), "row_key", "column_name", "rule")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def repeated_keys(table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key columns..., n_rows`` for keys held by two or more distinct rows."""
    return (
        df.distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def key_sets(tables: Sequence[str] = CHECKED_TABLES) -> list[tuple[str, tuple[str, ...]]]:
    out = [(t, KEYS[t]) for t in tables]
    if "users" in tables:
        out.append(("users", ("e_mail",)))
    return out


def duplicate_keys(db: Mapping[str, DataFrame], tables: Sequence[str] = CHECKED_TABLES) -> DataFrame:
    """Primary, composite and e-mail keys held by more than one distinct row.

    E-mails are compared exactly as stored. Bridge tables are keyed by all
    their columns, so their distinct rows never share a key and they are not
    scanned.
    """
    parts = []
    for t, key in key_sets(tables):
        rk = repeated_keys(t, db[t], key)
        parts.append(
            rk.select(
                F.lit(t).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                key_text(key).alias("key_value"),
                F.col("n_rows").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling(db: Mapping[str, DataFrame], table: str, column: str, parent: str) -> DataFrame:
    """``value, n_rows``: non-NULL references of ``table.column`` with no parent row."""
    parents = db[parent].select(F.col("id").alias(column))
    # Few rows have no parent, so only those are compared as whole rows.
    lost = db[table].where(F.col(column).isNotNull()).join(parents, column, "left_anti").distinct()
    return lost.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def orphan_references(db: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references without a parent row, for every foreign key.

    One row per (table, column, missing value) with the number of distinct
    referencing rows.
    """
    parts = [
        dangling(db, t, c, p).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_rows")
        for t, c, p, _ in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_collisions(db: Mapping[str, DataFrame]) -> DataFrame:
    """Members whose e-mails collide once case and outer white space are ignored.

    A group is every users row sharing a folded e-mail; it is listed when it
    holds two or more distinct member ids.
    """
    u = db["users"].select(F.col("id").alias("user_id"), "e_mail", fold_email("e_mail").alias("folded_email")).where(F.col("e_mail").isNotNull())
    groups = u.groupBy("folded_email").agg(F.count_distinct("user_id").alias("group_size")).where(F.col("group_size") > 1)
    return u.join(groups, "folded_email").select("user_id", "e_mail", "folded_email", F.col("group_size").cast("long")).distinct()


def _sql_rules(table: str, cols: Sequence[str]) -> list[tuple[str, str, str]]:
    out: list[tuple[str, str, str]] = []
    for c in list(KEYS[table]) + list(NOT_NULL.get(table, ())):
        out.append((c, "not_null", f'"{c}" IS NULL'))
    for c, n in MAX_LENGTH.get(table, {}).items():
        out.append((c, "length", f'length("{c}") > {n}'))
    fk_cols = [c for t, c, _, _ in FOREIGN_KEYS if t == table]
    ids = [c for c in dict.fromkeys(list(KEYS[table]) + fk_cols) if c in cols]
    for c in ids + list(SMALL_UNSIGNED.get(table, ())):
        out.append((c, "range", f'"{c}" < 0'))
    for c in SMALL_UNSIGNED.get(table, ()):
        out.append((c, "range", f'"{c}" > {SMALL_UNSIGNED_MAX}'))
    if table == "books":
        out.append(("publish_year", "year", f"publish_year <> 0 AND (publish_year < {YEAR_MIN} OR publish_year > {YEAR_MAX})"))
    if table == "books_rating":
        labels = ", ".join(f"'{x}'" for x in RATING_LABELS)
        out.append(("rating", "label", f"rating IS NOT NULL AND rating NOT IN ({labels})"))
    for c in JSON_COLUMNS.get(table, ()):
        out.append((c, "json", f'"{c}" IS NOT NULL AND NOT json_valid("{c}")'))
    return out


def _domain_sql() -> str:
    from shelfshare.sources.schemas import SCHEMAS

    parts = []
    for t in CHECKED_TABLES:
        key = " || ',' || ".join(f'CAST("{k}" AS VARCHAR)' for k in KEYS[t])
        for c, r, cond in _sql_rules(t, SCHEMAS[t].fieldNames()):
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, '{r}' AS rule FROM {t} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _duplicate_keys_sql() -> str:
    parts = []
    for t, key in key_sets():
        cols = ", ".join(f'"{k}"' for k in key)
        val = " || ',' || ".join(f'CAST("{k}" AS VARCHAR)' for k in key)
        parts.append(
            f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_columns, {val} AS key_value, COUNT(*)::BIGINT AS n_rows"
            f" FROM (SELECT DISTINCT * FROM {t}) GROUP BY {cols} HAVING COUNT(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, \"{c}\" AS value, COUNT(*)::BIGINT AS n_rows"
        f" FROM (SELECT DISTINCT * FROM {t}) x WHERE \"{c}\" IS NOT NULL"
        f" AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.id = x.\"{c}\") GROUP BY \"{c}\""
        for t, c, p, _ in FOREIGN_KEYS
    ]
    return "\nUNION ALL\n".join(parts)


# Every cell breaking a declared column rule.
DOMAIN_VIOLATIONS_SQL = _domain_sql()

# Keys held by two or more distinct rows.
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()

# Non-NULL references without a parent, per foreign key and missing value.
ORPHAN_REFERENCES_SQL = _orphans_sql()

# Members whose e-mails collide after trimming and lower-casing.
EMAIL_COLLISIONS_SQL = """
WITH u AS (SELECT id AS user_id, e_mail, lower(regexp_replace(e_mail, '^\\s+|\\s+$', '', 'g')) AS folded_email
           FROM users WHERE e_mail IS NOT NULL),
g AS (SELECT folded_email, COUNT(DISTINCT user_id)::BIGINT AS group_size FROM u GROUP BY 1 HAVING COUNT(DISTINCT user_id) > 1)
SELECT DISTINCT u.user_id, u.e_mail, u.folded_email, g.group_size FROM u JOIN g USING (folded_email)
"""
