"""Declared schemas and column rules of the exchange's tables.

Types follow the tables as stored: ids are 64-bit, audit times are timestamps
without time zone. The rules mirror the constraints the catalogue declares:
which columns must be filled, text length limits, unsigned ranges and the
rating label set.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", _L), ("name_category", _S)),
    "publishers": _schema(("id", _L), ("name_publisher", _S), ("publisher_information", _S)),
    "authors": _schema(("id", _L), ("last_name", _S), ("first_name", _S), ("author_information", _S)),
    "users": _schema(
        ("id", _L), ("last_name", _S), ("first_name", _S), ("male", _S), ("date_of_birth", _D),
        ("books_count", _I), ("e_mail", _S), ("user_password_hash", _S),
        ("registred_at", _TS), ("updated_at", _TS),
    ),
    "books": _schema(
        ("id", _L), ("name_book", _S), ("ISBN", _S), ("anotation", _S), ("publish_year", _I),
        ("book_count", _I), ("id_publishers", _L), ("created_at", _TS), ("updated_at", _TS),
    ),
    "books_authors": _schema(("id_books", _L), ("id_authors", _L)),
    "books_categories": _schema(("id_books", _L), ("id_categories", _L)),
    "books_on_stock": _schema(
        ("id", _L), ("id_books", _L), ("received_from", _L), ("registred_at", _TS),
        ("updated_at", _TS), ("reserved_by", _L), ("received_by", _L),
    ),
    "users_wishlists": _schema(
        ("id_users", _L), ("id_books", _L), ("wish_count", _I), ("created_at", _TS), ("updated_at", _TS),
    ),
    "users_comments": _schema(
        ("id", _L), ("user_comment", _S), ("created_at", _TS), ("updated_at", _TS),
        ("id_users", _L), ("id_books", _L),
    ),
    "books_rating": _schema(
        ("id_users", _L), ("id_books", _L), ("created_at", _TS), ("updated_at", _TS), ("rating", _S),
    ),
    "exchange_requests": _schema(
        ("request_id", _L), ("statement_id", _L), ("ts", _TS), ("kind", _S),
        ("user_id", _L), ("copy_id", _L), ("id_books", _L),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Key columns of each table. Bridges are keyed by all their columns.
KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("id",),
    "publishers": ("id",),
    "authors": ("id",),
    "users": ("id",),
    "books": ("id",),
    "books_authors": ("id_books", "id_authors"),
    "books_categories": ("id_books", "id_categories"),
    "books_on_stock": ("id",),
    "users_wishlists": ("id_users", "id_books"),
    "users_comments": ("id",),
    "books_rating": ("id_users", "id_books"),
    "exchange_requests": ("request_id",),
}

# Extra unique keys beyond the primary key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {"users": (("e_mail",),)}

# Foreign keys: (child table, child column, parent table). Parent column is "id".
# on_delete is "cascade" (the child row goes with its parent) or "set_null".
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("books", "id_publishers", "publishers", "set_null"),
    ("books_on_stock", "id_books", "books", "set_null"),
    ("books_on_stock", "received_from", "users", "set_null"),
    ("books_on_stock", "reserved_by", "users", "set_null"),
    ("books_on_stock", "received_by", "users", "cascade"),
    ("users_wishlists", "id_users", "users", "cascade"),
    ("users_wishlists", "id_books", "books", "cascade"),
    ("users_comments", "id_users", "users", "set_null"),
    ("users_comments", "id_books", "books", "cascade"),
    ("books_rating", "id_users", "users", "cascade"),
    ("books_rating", "id_books", "books", "cascade"),
    ("books_authors", "id_books", "books", "cascade"),
    ("books_authors", "id_authors", "authors", "cascade"),
    ("books_categories", "id_books", "books", "cascade"),
    ("books_categories", "id_categories", "categories", "cascade"),
)

# Columns that must never be NULL, besides every key column.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("name_category",),
    "publishers": ("name_publisher",),
    "authors": ("last_name", "first_name"),
    "users": ("last_name", "first_name", "books_count", "e_mail", "user_password_hash"),
    "books": ("name_book", "publish_year", "book_count"),
}

# Maximum length in characters of text columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "categories": {"name_category": 255},
    "publishers": {"name_publisher": 150},
    "authors": {"last_name": 100, "first_name": 100},
    "users": {"last_name": 100, "first_name": 100, "e_mail": 100, "user_password_hash": 100, "male": 1},
    "books": {"name_book": 255, "ISBN": 20},
}

# Unsigned small integer counters: 0 to 65535.
SMALL_UNSIGNED: dict[str, tuple[str, ...]] = {
    "users": ("books_count",),
    "books": ("book_count",),
    "users_wishlists": ("wish_count",),
}

# Rating labels as the catalogue stores them, worst to best ("Awfull" is the stored spelling).
RATING_LABELS: tuple[str, ...] = ("Awfull", "Bad", "Normal", "Good", "Perfect")

# Columns holding JSON documents.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "authors": ("author_information",),
    "publishers": ("publisher_information",),
}

# Valid request kinds of the exchange desk.
REQUEST_KINDS: tuple[str, ...] = ("donate", "reserve", "unreserve", "take")

# Declared defaults per table, used when a load omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"name_category": "Прочее"},
    "authors": {"last_name": "", "first_name": ""},
    "publishers": {"name_publisher": "Неизвестно"},
    "users": {"last_name": "Неизвестно", "first_name": "Неизвестно", "books_count": 0},
    "books": {"name_book": "Без названия", "publish_year": 0, "book_count": 0},
    "users_wishlists": {"wish_count": 1},
    "books_rating": {"rating": "Normal"},
}
