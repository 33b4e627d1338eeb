"""Type 2 version history (valid_from / valid_to) without a transactional table format.

A version row carries the integrated columns plus ``valid_from`` (the record's
last-updated time when it was taken) and ``valid_to`` (NULL while open, else
the valid_from of the version that replaced it).

* :func:`first_load` opens one version per keyed row.
* :func:`apply` merges one new load into a history: new keys open, strictly newer keys
  close and reopen, anything else is left alone (so replaying a load is a no-op).
* :func:`changes` and :func:`with_changes` are its two steps.  The changes of a load are
  few beside the history, so the second step leaves the history where it lies: it is
  read and written without a shuffle, unless the changes are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.operators.joins import MAX_BROADCAST_ROWS
from retail_marts.session import stored

SNAPSHOT_COLUMNS = [
    "unique_key", "store_id", "department_id", "date_id", "fact_date", "store_type", "store_size",
    "store_weekly_sales", "fuel_price", "temperature", "unemployment", "cpi",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "is_holiday",
    "insert_date", "update_date", "record_last_updated_ts", "valid_from", "valid_to",
]
PAYLOAD_COLUMNS = SNAPSHOT_COLUMNS[:-2]
STORE_WEEK = ["store_id", "fact_date"]
# For tables that may still be without rows, and so without files to tell their columns.
SNAPSHOT_SCHEMA = """
    unique_key string, store_id bigint, department_id bigint, date_id int, fact_date date, store_type string,
    store_size int, store_weekly_sales decimal(18,2), fuel_price double, temperature double, unemployment double,
    cpi double, markdown1 double, markdown2 double, markdown3 double, markdown4 double, markdown5 double,
    is_holiday boolean, insert_date timestamp_ntz, update_date timestamp_ntz,
    record_last_updated_ts timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz
"""


def as_source_rows(integrated: DataFrame) -> DataFrame:
    """Integrated rows in snapshot shape (keyed rows only), without validity columns."""
    return integrated.filter(F.col("unique_key").isNotNull()).select(
        "unique_key", "store_id", "department_id", "date_id", "fact_date", "store_type", "store_size",
        F.col("weekly_sales").alias("store_weekly_sales"),
        "fuel_price", "temperature", "unemployment", "cpi",
        "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "is_holiday",
        F.col("fact_insert_dts").alias("insert_date"),
        F.col("fact_update_dts").alias("update_date"),
        "record_last_updated_ts",
    )


def quarantined_rows(integrated: DataFrame) -> DataFrame:
    """Integrated rows that cannot be versioned because their key is NULL (no department)."""
    return integrated.filter(F.col("unique_key").isNull())


def first_load(integrated: DataFrame) -> DataFrame:
    """Open one version per keyed integrated row, valid from its last-updated time."""
    return as_source_rows(integrated).select(
        *PAYLOAD_COLUMNS,
        F.col("record_last_updated_ts").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def apply(history: DataFrame, integrated: DataFrame) -> DataFrame:
    """Merge one load of integrated rows into ``history``; returns every version afterwards.

    Per unique_key: a key only in the load opens a version; an open version
    whose key arrives with a strictly later last-updated time is closed at that
    time and a new version opens; otherwise nothing changes.  Keys missing from
    the load stay as they are.  The load must hold one row per key.
    """
    return with_changes(history, changes(history, integrated))


def _moved_weeks(loaded: DataFrame, held: DataFrame) -> DataFrame:
    """Store-weeks whose keys and last-updated times are not the same in both: only these can hold changes.

    Each store-week is told by its number of rows and two 64-bit hashes over them, so few bytes move.
    """
    def told(rows: DataFrame, time: str, name: str) -> DataFrame:
        hashes = [F.bit_xor(F.xxhash64(*pair)) for pair in (("unique_key", time), (time, "unique_key"))]
        return rows.groupBy(*STORE_WEEK).agg(F.struct(F.count("*").alias("n"), hashes[0].alias("a"), hashes[1].alias("b")).alias(name))

    both = told(loaded, "record_last_updated_ts", "now").join(told(held, "valid_from", "before"), STORE_WEEK, "left")
    return both.filter(~F.col("now").eqNullSafe(F.col("before"))).select(*STORE_WEEK)


def changes(history: DataFrame, integrated: DataFrame) -> DataFrame:
    """What a load changes: unique_key, ``old`` (the version it replaces, NULL for a new key) and ``new``.

    Only store-weeks where something moved are compared row by row.  Their open versions and
    loaded rows are dealt out together by store and week: they repeat the conditions of their
    store-week, so side by side they take little room in the shuffle.
    """
    version = SNAPSHOT_COLUMNS[:-1]
    loaded = as_source_rows(integrated).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    held = history.filter(F.col("valid_to").isNull())
    weeks = stored(_moved_weeks(loaded, held), "moved-weeks")
    if weeks.count() <= MAX_BROADCAST_ROWS:
        loaded, held = (rows.join(F.broadcast(weeks), STORE_WEEK, "left_semi") for rows in (loaded, held))
    both = loaded.select(*version, F.lit(True).alias("_loaded")).unionByName(held.select(*version, F.lit(False).alias("_loaded")))
    by_key = Window.partitionBy(*STORE_WEEK, "unique_key").orderBy("_loaded")
    both = both.repartition(*STORE_WEEK).withColumn("old", F.lag(F.struct(*version)).over(by_key))
    newer = F.col("old").isNull() | (F.col("record_last_updated_ts") > F.col("old.valid_from"))
    return both.filter(F.col("_loaded") & newer).select("unique_key", "old", F.struct(*PAYLOAD_COLUMNS).alias("new"))


def all_new(integrated: DataFrame) -> DataFrame:
    """:func:`changes` of the first load: every row is new."""
    new = F.struct(*PAYLOAD_COLUMNS)
    old = F.lit(None).cast(first_load(integrated).select(F.struct(*SNAPSHOT_COLUMNS[:-1]).alias("old")).schema["old"].dataType)
    return as_source_rows(integrated).select("unique_key", old.alias("old"), new.alias("new"))


def with_changes(history: DataFrame, changed: DataFrame) -> DataFrame:
    """Every version after the changes of one load."""
    since = F.col("new.record_last_updated_ts")
    ends = changed.filter(F.col("old").isNotNull()).select("unique_key", since.alias("_end"))
    kept = history.join(ends, "unique_key", "left")
    kept = kept.withColumn("valid_to", F.coalesce("valid_to", "_end")).select(*SNAPSHOT_COLUMNS)
    opened = changed.select("new.*", since.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return kept.unionByName(opened)


def as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at time ``t``: valid_from <= t < valid_to (open versions have no end)."""
    from retail_marts.functions import ts

    at = ts(t)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


# Stands for the month in which an open version ends.
NO_MONTH = 999912


def _month(time):
    return F.year(time) * 100 + F.month(time)


def store_by_validity(history: DataFrame, path: str) -> None:
    """Write ``history`` over ``path``, in folders by the months in which versions start and end."""
    months = history.withColumn("from_month", _month(F.col("valid_from")))
    months = months.withColumn("to_month", F.coalesce(_month(F.col("valid_to")), F.lit(NO_MONTH)))
    by = ["from_month", "to_month"]
    months.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


def as_of_stored(spark: SparkSession, path: str, t) -> DataFrame:
    """:func:`as_of` over a history stored by validity; reads only folders with versions that may be valid at ``t``."""
    from retail_marts.functions import ts

    history = spark.read.schema(f"{SNAPSHOT_SCHEMA}, from_month int, to_month int").parquet(path)
    month = _month(ts(t))
    return as_of(history.filter((F.col("from_month") <= month) & (F.col("to_month") >= month)), t).select(*SNAPSHOT_COLUMNS)
