"""Staging: one clean, typed row per natural key of each feed.

Store and department feeds keep the latest delivered version of each key
(see :func:`retail_marts.functions.latest_order`).  Store-week rows are only
typed: temperature and fuel price must be numbers (rows that are not go to
quarantine), the other text measures become NULL when they are not numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import is_number, latest_order, parse_number, parse_whole_number
from retail_marts.operators.latest import latest_by
from retail_marts.session import dealt

AUDIT = ["insert_dts", "update_dts", "source_file_name", "source_file_row_number"]
DEPARTMENT_KEY = ["store_id", "department_date", "department_id"]
TOLERANT_MEASURES = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment"]
STRICT_MEASURES = ["temperature", "fuel_price"]


def stage_store(store_master: DataFrame) -> DataFrame:
    """Latest version per store; store_type trimmed and upper-cased, size as int."""
    latest = latest_by(store_master, ["store_id"], latest_order())
    return latest.select(
        F.col("store_id").cast("bigint").alias("store_id"),
        F.upper(F.trim(F.col("store_type"))).alias("store_type"),
        parse_whole_number(F.col("store_size")).alias("store_size"),
        *AUDIT,
    )


def stage_department(department_week: DataFrame) -> DataFrame:
    """Latest version per (store, department, week).

    Rows are dealt by store and week before they are sorted, so a hub store with thousands
    of departments spreads over all tasks.  The rows of a store-week then lie together, here
    and in all tables made from these; they share its conditions, so their files stay small.
    Few keys have several versions, so picking among them before the shuffle as well would
    only sort all rows twice.
    """
    latest = latest_by(dealt(department_week, "store_id", "department_date"), DEPARTMENT_KEY, latest_order())
    return latest.select(
        "store_id",
        "department_id",
        F.col("department_date").cast("date").alias("date"),
        F.col("weekly_sales").cast("decimal(18,2)").alias("weekly_sales"),
        "is_holiday",
        *AUDIT,
    )


def _strict_ok() -> list[tuple[str, F.Column]]:
    return [(c, is_number(F.col(c))) for c in STRICT_MEASURES]


def stage_fact(store_week: DataFrame) -> DataFrame:
    """Typed store-week rows; rows whose temperature or fuel price is not a number are left out.

    Rows are not deduplicated: later deliveries of a store-week and identical
    copies all stay, and the integration picks among them.
    """
    ok = F.lit(True)
    for _, c in _strict_ok():
        ok = ok & c
    return store_week.filter(ok).select(
        "store_id",
        F.col("fact_date").cast("date").alias("fact_date"),
        *[F.trim(F.col(c)).try_cast("double").alias(c) for c in STRICT_MEASURES],
        *[parse_number(F.col(c)).alias(c) for c in TOLERANT_MEASURES],
        "is_holiday",
        *AUDIT,
    )


def reject_fact_rows(store_week: DataFrame) -> DataFrame:
    """Store-week rows quarantined by :func:`stage_fact`, with the failing columns named."""
    checks = _strict_ok()
    reason = F.concat_ws(",", *[F.when(~ok, F.lit(name)) for name, ok in checks])
    bad = F.lit(False)
    for _, ok in checks:
        bad = bad | ~ok
    return store_week.filter(bad).select(
        "store_id",
        F.col("fact_date").cast("date").alias("fact_date"),
        "temperature",
        "fuel_price",
        "source_file_name",
        "source_file_row_number",
        reason.alias("reason"),
    )
