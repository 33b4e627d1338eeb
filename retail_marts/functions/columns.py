"""Scalar rules of the retail feeds, written as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in the text measures: optional sign, digits, optionally a point and
# digits, after surrounding spaces are trimmed.  'NA', '' and '1e3' are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole number, as store sizes are delivered.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def ts(value: str | dt.datetime | Column) -> Column:
    """A timestamp_ntz literal (wall-clock time, no zone), or the column as given.

    Built from text, so the session time zone never shifts it.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def ntz_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 of a timestamp_ntz, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), col)


def is_number(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL text is not a number."""
    return F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text: Column) -> Column:
    """The text as double when it is a plain decimal number, else NULL."""
    return F.when(is_number(text), F.trim(text).try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """The text as int when it is a plain whole number (and fits), else NULL."""
    trimmed = F.trim(text)
    return F.when(F.coalesce(trimmed.rlike(WHOLE_NUMBER_PATTERN), F.lit(False)), trimmed.try_cast("int"))


def greatest_or_null(*cols: Column) -> Column:
    """Row-wise greatest that is NULL when any argument is NULL.

    Spark's ``greatest`` skips NULLs; the feeds' rule treats a missing update
    time as unknown, so the whole result is unknown.
    """
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cols))


def latest_order(prefix: str = "") -> list[Column]:
    """Sort order that puts the latest delivered version of a row first.

    Greatest update time with a NULL update time counted newest, then the
    latest load, then the file name and row number, all descending.
    Identical copies share every sort value, so whichever comes first is the same row.
    """
    p = prefix
    return [
        F.col(f"{p}update_dts").desc_nulls_first(),
        F.col(f"{p}insert_dts").desc_nulls_last(),
        F.col(f"{p}source_file_name").desc_nulls_last(),
        F.col(f"{p}source_file_row_number").desc_nulls_last(),
    ]


def date_key(d: Column) -> Column:
    """DATE -> integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column) -> Column:
    """Integer yyyymmdd -> DATE."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def composite_key(*cols: Column) -> Column:
    """'a-b-c' text key, NULL when any part is NULL (concat, not concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(c.cast("string"))
    return F.concat(*parts)


def numeric_id(col: Column) -> Column:
    """A numeric-looking id ('3', '3.0', 3.0) as int; anything else NULL."""
    return col.try_cast("double").try_cast("int")


def lower_case_columns(df):
    """The DataFrame with every column name lower-cased (names are case-insensitive upstream)."""
    return df.toDF(*[c.lower() for c in df.columns])
