"""Integration: store-week conditions joined with department sales and store attributes.

Two grains:

* :func:`integrate_store_date` joins department rows of the same store *and
  week* (the aligned grain the marts use).
* :func:`integrate_store_grain` joins department rows on store only, the
  store-grain figures published earlier: every week of a store meets every
  department row of that store.
  Written naively that join grows with (fact rows x department rows) per
  store; here it is reduced first (see the function) so its cost grows with its
  output, not with that product.

Both pick one row per (store, department, date) by the record's last-updated
time: the greatest of the three update times, or the run time when any of them
is NULL or missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import composite_key, date_key, greatest_or_null, ts
from retail_marts.operators.joins import broadcast_checked, stored_side
from retail_marts.plans.staging import stage_department, stage_fact, stage_store
from retail_marts.sources.tables import Feeds

DEFAULT_RUN_TS = "2030-01-01 00:00:00"

MEASURES = ["temperature", "fuel_price", "cpi", "unemployment",
            "markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

INTEGRATED_COLUMNS = [
    "store_id", "department_id", "date_id", "unique_key", "fact_date", "weekly_sales",
    "store_type", "store_size", "temperature", "fuel_price", "cpi", "unemployment",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "is_holiday",
    "fact_insert_dts", "fact_update_dts", "dept_insert_dts", "dept_update_dts",
    "store_insert_dts", "store_update_dts", "record_last_updated_ts",
]


def record_last_updated(f_u: Column, d_u: Column, s_u: Column, run_ts: Column) -> Column:
    """Greatest of the three update times; the run time if any is NULL or missing."""
    return F.coalesce(greatest_or_null(f_u, d_u, s_u), run_ts)


def _store_side(store: DataFrame) -> DataFrame:
    return store.select(
        "store_id",
        "store_type",
        "store_size",
        F.col("insert_dts").alias("store_insert_dts"),
        F.col("update_dts").alias("store_update_dts"),
        F.lit(True).alias("_store_found"),
    )


def integrate_store_date(feeds: Feeds, run_ts=DEFAULT_RUN_TS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Store-week rows joined with the same store's department rows of the same week.

    Every staged store-week row (deliveries and copies included) meets the
    staged department rows with equal store and date and its store's staged
    attributes; a week without departments keeps one row with NULL department.
    The winner per (store, department, date) has the greatest last-updated
    time, then the greatest fact update time (NULL newest), file and row.
    Store-week measures other than ``measures`` are not computed and stay NULL.
    """
    traded = feeds.department_week.select("store_id", F.col("department_date").cast("date").alias("date"))
    return integrate_staged(
        stage_fact(feeds.store_week), stage_department(feeds.department_week), stage_store(feeds.store_master),
        run_ts, traded, measures,
    )


def integrate_staged(fact: DataFrame, department: DataFrame, store: DataFrame, run_ts=DEFAULT_RUN_TS,
                     traded: DataFrame | None = None, measures: Sequence[str] = MEASURES) -> DataFrame:
    """:func:`integrate_store_date` over already staged tables.

    ``traded`` holds the (store_id, date) that have department rows, if they can be read
    more cheaply than from ``department``.

    The store-week rows are reduced to two per week (see :func:`_fact_summary`), so
    each department row is joined once and no pick among candidates is left: a hub
    store's week can be spread over any number of tasks.
    """
    update = F.col("update_dts")
    row = F.struct("update_dts", "insert_dts", "weekly_sales")
    dept = department.select(
        "store_id", F.col("date").alias("fact_date"), "department_id",
        F.when(update.isNull(), row).alias("dn"), F.when(update.isNotNull(), row).alias("dv"),
    )
    weeks = (department if traded is None else traded).select("store_id", F.col("date").alias("fact_date"))
    return _paired(_fact_summary(fact, measures), dept, store, weeks, run_ts, measures)


def _best(cond: Column, order: list[Column], payload: list[Column]) -> Column:
    """Greatest struct(order..., payload...) among rows meeting ``cond`` (NULL if none)."""
    return F.max(F.when(cond, F.struct(*order, *payload)))


def integrate_store_grain(feeds: Feeds, run_ts=DEFAULT_RUN_TS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Integration at store grain: department rows matched on store only.

    Each store-week row meets every staged department row of its store,
    whatever the department row's week; one row per (store, department, fact
    date) survives, by last-updated time, then the fact row's (update time NULL
    newest, file, row), then the department row's (update time NULL newest,
    date, file, row, weekly sales).  The figures are not real weekly sales; the
    job exists to reproduce and compare with figures computed that way.

    Reduction.  Per (store, week) keep two fact rows: the latest with a NULL
    update time (fn) and the latest with one (fv); per (store, department) the
    same two department rows (dn, dv).  The last-updated time is the run time
    whenever an update time is unknown, else the greatest of the three.  So
    the winner is (fv, dv) exactly when the store's update time is known, both
    exist and their greatest update time is later than the run time; in every
    other case it is the latest fact row and the latest department row under
    the NULL-newest order, (fn or fv, dn or dv).  The join therefore pairs two
    small summaries and its output is the result itself; the product of raw
    fact and department rows per store is never built.
    """
    dept = stage_department(feeds.department_week)
    d_order = [F.col("update_dts"), F.col("date"), F.col("source_file_name"), F.col("source_file_row_number"),
               F.col("weekly_sales")]
    d_sum = dept.groupBy("store_id", "department_id").agg(
        _best(F.col("update_dts").isNull(), d_order, [F.col("insert_dts")]).alias("dn"),
        _best(F.col("update_dts").isNotNull(), d_order, [F.col("insert_dts")]).alias("dv"),
    )
    stores = feeds.department_week.select("store_id")
    f_sum = _fact_summary(stage_fact(feeds.store_week), measures)
    return _paired(f_sum, d_sum, stage_store(feeds.store_master), stores, run_ts, measures)


def _fact_summary(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per store-week its latest row without an update time (``fn``) and its latest with one (``fv``)."""
    order = [F.col("update_dts"), F.col("source_file_name"), F.col("source_file_row_number")]
    payload = [F.col("insert_dts"), F.col("is_holiday"), *[F.col(m) for m in measures]]
    return fact.groupBy("store_id", "fact_date").agg(
        _best(F.col("update_dts").isNull(), order, payload).alias("fn"),
        _best(F.col("update_dts").isNotNull(), order, payload).alias("fv"),
    )


def _paired(f_sum: DataFrame, d_sum: DataFrame, store: DataFrame, traded: DataFrame, run_ts, measures: Sequence[str]) -> DataFrame:
    """Every store-week with the department rows that match it, and the winning pair of rows.

    ``traded``: the keys that ``d_sum`` has, under the names that it is matched on.
    """
    run, on = ts(run_ts), traded.columns
    # Small beside the sales: one row per store-week.  It is stored since both joins read it.
    f_store = stored_side(f_sum.join(broadcast_checked(_store_side(store)), "store_id", "left"), "store-weeks")
    # Inner join plus the weeks without departments, rather than one left join, so the
    # summary can be broadcast if it is small, and a hub store's partition split if not.
    paired = d_sum.join(f_store, on)
    lonely = f_store.join(traded.distinct(), on, "left_anti").select(
        *f_store.columns, F.lit(None).cast("bigint").alias("department_id"),
        F.lit(None).cast(d_sum.schema["dn"].dataType).alias("dn"),
        F.lit(None).cast(d_sum.schema["dv"].dataType).alias("dv"),
    )
    both = paired.unionByName(lonely)

    s_known = F.col("_store_found").isNotNull() & F.col("store_update_dts").isNotNull()
    fn, fv, dn, dv = (F.col(c) for c in ("fn", "fv", "dn", "dv"))
    use_known = s_known & fv.isNotNull() & dv.isNotNull() & (
        F.greatest(fv["update_dts"], dv["update_dts"], F.col("store_update_dts")) > run
    )
    f = F.when(use_known, fv).otherwise(F.coalesce(fn, fv))
    d = F.when(use_known, dv).otherwise(F.coalesce(dn, dv))
    picked = both.select(
        "store_id", "fact_date", "department_id", "store_type", "store_size", "store_insert_dts",
        "store_update_dts", "_store_found", f.alias("f"), d.alias("d"),
    )
    measure = {m: F.col(f"f.{m}") if m in measures else F.lit(None).cast("double") for m in MEASURES}
    if "unemployment" in measures:
        measure["unemployment"] = F.coalesce(measure["unemployment"], F.lit(0.0))
    rlu = F.when(
        ~s_known | F.col("f.update_dts").isNull() | F.col("d").isNull() | F.col("d.update_dts").isNull(), run
    ).otherwise(F.greatest(F.col("f.update_dts"), F.col("d.update_dts"), F.col("store_update_dts")))
    return picked.select(
        "store_id",
        "department_id",
        date_key(F.col("fact_date")).alias("date_id"),
        composite_key(F.col("store_id"), F.col("department_id"), date_key(F.col("fact_date"))).alias("unique_key"),
        "fact_date",
        F.col("d.weekly_sales").alias("weekly_sales"),
        "store_type",
        "store_size",
        *[c.alias(m) for m, c in measure.items()],
        F.col("f.is_holiday").alias("is_holiday"),
        F.col("f.insert_dts").alias("fact_insert_dts"),
        F.col("f.update_dts").alias("fact_update_dts"),
        F.col("d.insert_dts").alias("dept_insert_dts"),
        F.col("d.update_dts").alias("dept_update_dts"),
        "store_insert_dts",
        "store_update_dts",
        rlu.alias("record_last_updated_ts"),
    )
