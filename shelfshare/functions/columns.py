"""Column expressions shared by the views, reports and metrics.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfshare.sources.schemas import RATING_LABELS

# The reference day of the exchange's reports.
AS_OF = dt.datetime(2021, 3, 1)

# Gender labels of the public profile: the stored code 'м' reads as male, anything else as female.
MALE_CODE = "м"
MALE_LABEL = "мужской"
FEMALE_LABEL = "женский"

# Label scores of the exchange's own rating function. It compares with the
# spelling 'Awful', so the stored worst label 'Awfull' and NULL fall to the
# best score 4.
AS_WRITTEN_SCORES: tuple[tuple[str, int], ...] = (("Awful", 0), ("Bad", 1), ("Normal", 2), ("Good", 3))
AS_WRITTEN_OTHER = 4


def ntz(t: dt.datetime | dt.date) -> Column:
    """A timestamp literal without time zone, independent of the session zone."""
    if not isinstance(t, dt.datetime):
        t = dt.datetime(t.year, t.month, t.day)
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(last: str | Column = "last_name", first: str | Column = "first_name") -> Column:
    """``last first`` with one space; NULL when either part is NULL."""
    return F.concat(col(last), F.lit(" "), col(first))


def age_years(birth: str | Column, as_of: dt.date | dt.datetime = AS_OF) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    The year difference, less one while ``as_of``'s (month, day) comes before
    the birthday's, so a 29 February birthday completes on 1 March in common
    years.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    b = col(birth)
    before = (day.month * 100 + day.day) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.lit(day.year) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def gender_label(male: str | Column = "male") -> Column:
    return F.when(col(male) == MALE_CODE, F.lit(MALE_LABEL)).otherwise(F.lit(FEMALE_LABEL))


def score_as_written(rating: str | Column = "rating") -> Column:
    r = col(rating)
    expr = None
    for label, score in AS_WRITTEN_SCORES:
        expr = F.when(r == label, score) if expr is None else expr.when(r == label, score)
    return expr.otherwise(AS_WRITTEN_OTHER)


def score_corrected(rating: str | Column = "rating") -> Column:
    """0 for the stored worst label up to 4 for the best; NULL for anything else."""
    r = col(rating)
    expr = None
    for score, label in enumerate(RATING_LABELS):
        expr = F.when(r == label, score) if expr is None else expr.when(r == label, score)
    return expr


def half_even_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half to even to an integer, exactly, for integer inputs.

    Integer division and remainder avoid any binary rounding, so a mean of
    exactly 212.5 hundredths rounds to 212.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    r = F.pmod(n, d)
    q = ((n - r) / d).cast("long")
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    return F.when(d > 0, q + F.when(up, 1).otherwise(0))


def mean_hundredths(total: str | Column, count: str | Column) -> Column:
    """Mean rounded half to even to two places, as a double."""
    return (half_even_ratio(col(total) * 100, count) / 100.0).cast("double")


def is_json(c: str | Column) -> Column:
    """True when the text is exactly one JSON document (white space around it allowed).

    The text is read as the only element of an array and as the only value of
    an object. Text after the document could close one of the two early, but
    never both. Repeated keys are allowed, as the JSON grammar has them. The
    reader also takes single quotes and bare control characters inside
    strings; what is left without the proper strings shows those.
    """
    text = col(c)
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit("}")))) == 1
    plain = r"[^\"\\\x00-\x1F]*+"
    rest = F.regexp_replace(text, rf'"{plain}(?:\\.{plain})*+"', "0")
    return F.coalesce(element & value & ~rest.rlike("[\"']"), F.lit(False))


def strip_space(c: str | Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def lower_simple(c: str | Column) -> Column:
    """Lower case letter by letter: without the final form of Σ, and İ as a plain i."""
    return F.lower(F.translate(col(c), "Σİ", "σi"))


def fold_name(c: str | Column) -> Column:
    """Trim, lower-case and read 'ё' as 'е', to compare titles loosely."""
    return F.replace(lower_simple(strip_space(c)), F.lit("ё"), F.lit("е"))


def fold_email(c: str | Column) -> Column:
    return lower_simple(strip_space(c))


def sorted_join(value: str | Column, tiebreak: str | Column, sep: str) -> Column:
    """Aggregate: values sorted by text, then by ``tiebreak``, joined by ``sep``.

    NULL values are skipped. Used only on groups known to be non-empty.
    """
    pairs = F.sort_array(F.collect_list(F.struct(col(value).alias("v"), col(tiebreak).alias("k"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def sorted_join_distinct(value: str | Column, sep: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(col(value))), sep)
