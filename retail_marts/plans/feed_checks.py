"""Checks on the delivered feeds: per-file manifest, repeated deliveries,
late restatements, conflicting holiday flags and stores missing from the store feed.

All are aggregates or keyed windows, so no group has to fit in one task: the
per-file and per-date groups aggregate map-side first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.functions import ntz_micros
from retail_marts.functions.columns import is_number
from retail_marts.plans.staging import stage_department, stage_fact
from retail_marts.sources.tables import Feeds


def _distinct_with_copies(df: DataFrame, feed: str) -> DataFrame:
    """Distinct rows of one feed with how many identical copies each has."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("feed", F.lit(feed))


def bronze_file_manifest(feeds: Feeds) -> DataFrame:
    """One row per (feed, file): rows, distinct rows, load-time and update-time range."""
    out = None
    for feed, df in feeds.by_feed().items():
        d = _distinct_with_copies(df, feed)
        m = d.groupBy("feed", "source_file_name").agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("insert_dts").alias("first_insert_dts"),
            F.max("insert_dts").alias("last_insert_dts"),
            F.min("update_dts").alias("min_update_dts"),
            F.max("update_dts").alias("max_update_dts"),
            F.coalesce(F.sum(F.when(F.col("update_dts").isNull(), F.col("_copies"))), F.lit(0)).alias(
                "null_update_rows"
            ),
        )
        out = m if out is None else out.unionByName(m)
    return out.select(
        "feed", "source_file_name", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        "first_insert_dts", "last_insert_dts", "min_update_dts", "max_update_dts",
        F.col("null_update_rows").cast("bigint"),
    )


def duplicate_deliveries(feeds: Feeds) -> DataFrame:
    """(feed, file, row number) delivered in more than one row: copies and distinct variants."""
    out = None
    for feed, df in feeds.by_feed().items():
        d = _distinct_with_copies(df, feed)
        m = (
            d.groupBy("feed", "source_file_name", "source_file_row_number")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .filter(F.col("copies") > 1)
        )
        out = m if out is None else out.unionByName(m)
    return out.select(
        "feed", "source_file_name", "source_file_row_number",
        F.col("copies").cast("bigint"), F.col("variants").cast("bigint"),
    )


def late_restatements(department_week: DataFrame) -> DataFrame:
    """Department rows loaded after another version of their key but with an older update time."""
    key = ["store_id", "department_id", "department_date"]
    load_us = ntz_micros(F.col("insert_dts"))
    earlier = Window.partitionBy(*key).orderBy(load_us).rangeBetween(Window.unboundedPreceding, -1)
    held = department_week.withColumn("held_update_dts", F.max("update_dts").over(earlier))
    late = held.filter(F.col("update_dts").isNotNull() & (F.col("update_dts") < F.col("held_update_dts")))
    return late.select(
        *key, "weekly_sales", "insert_dts", "update_dts", "source_file_name", "source_file_row_number",
        "held_update_dts",
    ).distinct()


def conflicting_holiday_dates(store_week: DataFrame) -> DataFrame:
    """Weeks whose staged store-week rows disagree on the holiday flag."""
    f = stage_fact(store_week).filter(F.col("is_holiday").isNotNull())
    h = F.col("is_holiday")
    g = f.groupBy("fact_date").agg(
        F.count(F.when(h, 1)).alias("holiday_rows"),
        F.count(F.when(~h, 1)).alias("other_rows"),
        F.countDistinct(F.when(h, F.col("store_id"))).alias("holiday_stores"),
        F.countDistinct(F.when(~h, F.col("store_id"))).alias("other_stores"),
    )
    return g.filter((F.col("holiday_rows") > 0) & (F.col("other_rows") > 0)).select(
        "fact_date", *[F.col(c).cast("bigint") for c in ("holiday_rows", "other_rows", "holiday_stores", "other_stores")]
    )


def orphan_store_ids(feeds: Feeds) -> DataFrame:
    """Stores with department or store-week rows that never appear in the store feed."""
    d = feeds.department_week.groupBy("store_id").agg(F.count(F.lit(1)).alias("department_rows"))
    f = feeds.store_week.groupBy("store_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    both = d.join(f, "store_id", "full_outer")
    known = feeds.store_master.select("store_id").distinct()
    return both.join(known, "store_id", "left_anti").select(
        "store_id",
        F.coalesce(F.col("department_rows"), F.lit(0)).cast("bigint").alias("department_rows"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def unknown_update_keys(integrated: DataFrame, run_ts) -> DataFrame:
    """Integrated keys whose last-updated time is the run time because an update time is unknown.

    Such keys get a new version at every later snapshot run.  ``missing`` names
    the sources: 'fact', 'department', 'store' (NULL update time) or
    'store_missing' (store absent from the store feed).
    """
    from retail_marts.functions import ts

    run = ts(run_ts)
    missing = F.concat_ws(
        ",",
        F.when(F.col("fact_update_dts").isNull(), F.lit("fact")),
        F.when(F.col("dept_update_dts").isNull(), F.lit("department")),
        F.when(F.col("store_insert_dts").isNotNull() & F.col("store_update_dts").isNull(), F.lit("store")),
        F.when(F.col("store_insert_dts").isNull(), F.lit("store_missing")),
    )
    keyed = integrated.filter(F.col("unique_key").isNotNull() & (F.col("record_last_updated_ts") == run))
    # A known update time can equal the run time; nothing is missing then.
    return keyed.select("unique_key", "store_id", "department_id", "date_id", missing.alias("missing")).where("missing <> ''")


def null_key_rows(feeds: Feeds) -> DataFrame:
    """Store-weeks with usable conditions but no department sales; the history cannot hold them."""
    weeks = stage_fact(feeds.store_week).groupBy("store_id", "fact_date").agg(
        F.count("*").alias("condition_rows"), F.max("insert_dts").alias("last_insert_dts")
    )
    sold = feeds.department_week.select("store_id", F.col("department_date").alias("fact_date")).distinct()
    return weeks.join(sold, ["store_id", "fact_date"], "left_anti")


def sales_reconciliation(feeds: Feeds) -> DataFrame:
    """Where each store's delivered department sales end up: in the fact, or why not.

    Department rows are added up per store-week before they meet the conditions, so a
    store with very many departments is one row per week in the join.
    """
    sales = stage_department(feeds.department_week).groupBy("store_id", F.col("date").alias("fact_date")).agg(
        F.count("*").alias("rows"), F.sum("weekly_sales").alias("sales")
    )
    usable = is_number(F.col("temperature")) & is_number(F.col("fuel_price"))
    weeks = feeds.store_week.groupBy("store_id", "fact_date").agg(F.max(usable).alias("usable"))
    outcome = F.when(F.col("usable"), "in_fact").when(~F.col("usable"), "rejected_conditions").otherwise("no_conditions")
    return sales.join(weeks, ["store_id", "fact_date"], "left").groupBy("store_id", outcome.alias("outcome")).agg(
        F.sum("rows").alias("department_rows"), F.count("*").alias("weeks"), F.sum("sales").cast("decimal(28,2)").alias("sales")
    )


def _as_text(df: DataFrame, column: str) -> Column:
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def profile_loads(feeds: Feeds) -> DataFrame:
    """Missing, distinct, least and greatest values of every column in every load of each feed.

    Equal values are counted first, so a load is never gathered in one task.  Each column is
    counted by itself and in its own type: a task then holds few and short values at a time.
    """
    texts, others = [], []
    for feed, df in feeds.by_feed().items():
        for column in (c for c in df.columns if c != "insert_dts"):
            kind = df.schema[column].dataType.typeName()
            values = df.groupBy("insert_dts", F.col(column).alias("value")).count()
            # Values of each type have a column of their own, named by it.
            part = values.select(F.lit(feed).alias("feed"), "insert_dts", F.lit(column).alias("column_name"), "count",
                                 F.col("value").isNull().alias("missing"), F.col("value").alias(kind))
            (texts if kind == "string" else others).append(part)
    # Texts are summed up apart, since Spark sorts rows to find the least text.
    return _profile(texts).union(_profile(others))


def _profile(parts: list[DataFrame]) -> DataFrame:
    """The profile of columns whose values are counted in ``parts``."""
    values = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    kinds = [c for c in values.columns if c not in ("feed", "insert_dts", "column_name", "count", "missing")]
    na = F.trim("string") == "NA" if "string" in kinds else F.lit(False)
    rows_where = lambda found: F.coalesce(F.sum(F.when(found, F.col("count"))), F.lit(0))
    found = values.groupBy("feed", "insert_dts", "column_name").agg(
        F.sum("count").alias("rows"), rows_where(F.col("missing")).alias("null_rows"), rows_where(na).alias("na_rows"),
        F.count_if(~F.col("missing")).alias("distinct_values"),
        *(f(kind).alias(f"{name}_{kind}") for kind in kinds for name, f in (("min", F.min), ("max", F.max))),
    )
    ends = [F.coalesce(*(_as_text(found, f"{name}_{kind}") for kind in kinds)).alias(f"{name}_value") for name in ("min", "max")]
    return found.select("feed", "insert_dts", "column_name", "rows", "null_rows", "na_rows", "distinct_values", *ends)


def screen_delivery(held: DataFrame, delivered: DataFrame, limit: float = 10) -> DataFrame:
    """Delivered sales that lie further from their department's usual figure than ``limit`` times its spread.

    Usual figure and spread are the median of the ``held`` (staged) sales and the median of their
    distances from it, for departments with at least ten figures.  Medians and distances
    are whole numbers of quarter cents, so a figure exactly at the limit is never listed.
    """
    key, quarter_cents = ["store_id", "department_id"], (F.col("weekly_sales") * 400).cast("long")
    figures = held.filter("weekly_sales is not null").select(*key, quarter_cents.alias("v"))
    # A department has one figure a week, so its median is taken over some hundred values.
    usual = figures.groupBy(*key).agg(F.median("v").alias("usual"), F.count("*").alias("n")).filter("n >= 10")
    spread = figures.join(usual, key).groupBy(*key, "usual").agg(F.median(F.abs(F.col("v") - F.col("usual"))).alias("spread"))
    rows = delivered.filter("weekly_sales is not null").distinct().join(spread, key)
    far = F.abs(quarter_cents - F.col("usual")) > F.lit(limit) * F.col("spread")
    return rows.filter(far).select(
        *key, "department_date", "weekly_sales", "source_file_name", "source_file_row_number",
        (F.col("usual") / 400).alias("usual_sales"), (F.col("spread") / 400).alias("spread"),
    )
