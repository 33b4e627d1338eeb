"""Sales, fuel, markdown, CPI and store reports over the marts.

Every report is a DataFrame function of :class:`~retail_marts.plans.marts.Marts`
(and a parameter where the report has a filter).  Sums of money stay decimal,
so totals do not depend on the order rows are added in.  Joins to the date and
store dimensions are left to adaptive execution: the dimensions become
broadcasts when their measured size is small, and shuffle joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import scaled_label
from retail_marts.plans.marts import Marts
from retail_marts.operators.ranking import global_position, position_within, top_k

MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
STORE_TYPES = ["A", "B", "C"]
ALL_CHOICES = ("All", "Select All")
SALES_TYPE = "decimal(28,2)"
MARKDOWNS = [f"markdown{i}" for i in range(1, 6)]


def _is_all(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() in ALL_CHOICES)


def month_name(month: Column) -> Column:
    """English three-letter month name of a month number (locale independent)."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def _sales_sum(col: str = "store_weekly_sales") -> Column:
    return F.sum(col).cast(SALES_TYPE)


def _sum_zero(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def date_rows(marts: Marts, *cols: str) -> DataFrame:
    """Date-dimension columns, marked for broadcast.

    The date dimension has at most two rows per calendar date (one per holiday
    flag), so its size is bounded by the calendar span, not by the data volume.
    """
    return F.broadcast(marts.date_dim.select("date_id", *cols))


def fact_with_dates(marts: Marts) -> DataFrame:
    """Current fact rows with their date-dimension row (inner; a doubled date counts twice)."""
    return marts.current_fact().join(date_rows(marts, "store_date", "is_holiday"), "date_id")


def sales_with_stores(marts: Marts) -> DataFrame:
    """Sales per store and department with their store-dimension row; NULL departments drop out.

    Summed before the join, so that it moves one row per department and not one per week.
    """
    sales = marts.current_fact().groupBy("store_id", "department_id").agg(F.sum("store_weekly_sales").alias("sales"))
    return sales.join(
        marts.store_dim.select("store_id", "department_id", "store_type", F.col("store_size").alias("dim_size")),
        ["store_id", "department_id"],
    )


# -- calendar ---------------------------------------------------------------

def sales_by_year(marts: Marts) -> DataFrame:
    fd = fact_with_dates(marts)
    return fd.groupBy(F.year("store_date").alias("year")).agg(_sales_sum().alias("sales"))


def sales_by_month(marts: Marts) -> DataFrame:
    fd = fact_with_dates(marts)
    return (
        fd.groupBy(F.month("store_date").alias("month"))
        .agg(_sales_sum().alias("sales"))
        .select("month", month_name(F.col("month")).alias("month_name"), "sales")
    )


def sales_by_day(marts: Marts) -> DataFrame:
    fd = fact_with_dates(marts)
    return fd.groupBy(F.dayofmonth("store_date").alias("day")).agg(_sales_sum().alias("sales"))


def calendar_rollup(marts: Marts) -> DataFrame:
    """Year, month and day-of-month totals from one scan (grouping sets)."""
    fd = fact_with_dates(marts).select(
        F.year("store_date").alias("y"), F.month("store_date").alias("m"),
        F.dayofmonth("store_date").alias("d"), "store_weekly_sales",
    )
    g = fd.groupingSets([["y"], ["m"], ["d"]], "y", "m", "d").agg(
        _sales_sum().alias("sales"), F.grouping_id().alias("_g")
    )
    # grouping_id bits (y, m, d): 3 = only y grouped, 5 = only m, 6 = only d.
    level = F.when(F.col("_g") == 3, "year").when(F.col("_g") == 5, "month").otherwise("day")
    value = F.when(F.col("_g") == 3, F.col("y")).when(F.col("_g") == 5, F.col("m")).otherwise(F.col("d"))
    return g.select(
        level.alias("level"),
        value.cast("int").alias("value"),
        F.when(F.col("_g") == 5, month_name(F.col("m"))).alias("month_name"),
        "sales",
    )


# -- store type, size, holiday ----------------------------------------------

def sales_by_type_store(marts: Marts) -> DataFrame:
    return sales_with_stores(marts).groupBy("store_type", "store_id").agg(_sales_sum("sales").alias("sales"))


def sales_by_type(marts: Marts, store_type: str | None = "All") -> DataFrame:
    """Sales per store type; a type name other than 'All' keeps that type only."""
    per_store = sales_by_type_store(marts).filter(F.col("store_type").isNotNull())
    if not _is_all(store_type):
        per_store = per_store.filter(F.col("store_type") == F.upper(F.trim(F.lit(store_type))))
    return per_store.groupBy("store_type").agg(_sum_zero("sales").cast(SALES_TYPE).alias("sales"))


def store_count_by_type(marts: Marts) -> DataFrame:
    per_store = sales_by_type_store(marts).filter(F.col("store_type").isNotNull())
    return per_store.groupBy("store_type").agg(F.countDistinct("store_id").alias("stores"))


def sales_by_type_month(marts: Marts) -> DataFrame:
    """Twelve rows, Jan..Dec, one sales column per store type A, B, C."""
    fd = marts.current_fact().join(date_rows(marts, "store_date"), "date_id")
    monthly = fd.groupBy("store_id", "department_id", F.month("store_date").alias("month")).agg(
        F.sum("store_weekly_sales").alias("sales")
    )
    types = marts.store_dim.select("store_id", "department_id", "store_type").filter(F.col("store_type").isin(STORE_TYPES))
    wide = (
        monthly.join(types, ["store_id", "department_id"])
        .groupBy("month")
        .pivot("store_type", STORE_TYPES)
        .agg(_sales_sum("sales"))
    )
    months = fd.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(wide, "month", "left").select(
        "month",
        month_name(F.col("month")).alias("month_name"),
        *[F.col(t).cast(SALES_TYPE).alias(f"sales_{t.lower()}") for t in STORE_TYPES],
    )


def sales_by_size(marts: Marts) -> DataFrame:
    return marts.current_fact().groupBy("store_id", "store_size").agg(_sales_sum().alias("sales"))


def holiday_split(marts: Marts) -> DataFrame:
    """Per store: holiday and non-holiday sales, their total, and the store's rank by total."""
    fd = fact_with_dates(marts).filter(F.col("is_holiday").isNotNull())

    def part(flag: bool) -> Column:
        hit = F.col("is_holiday") == F.lit(flag)
        return F.when(
            F.count(F.when(hit, 1)) > 0, F.coalesce(F.sum(F.when(hit, F.col("store_weekly_sales"))), F.lit(0))
        ).cast(SALES_TYPE)

    per_store = fd.groupBy("store_id").agg(
        part(False).alias("non_holiday_sales"), part(True).alias("holiday_sales")
    )
    total = (F.coalesce(F.col("non_holiday_sales"), F.lit(0)) + F.coalesce(F.col("holiday_sales"), F.lit(0)))
    per_store = per_store.withColumn("total_sales", total.cast(SALES_TYPE))
    ranked = global_position(per_store, [F.col("total_sales").desc(), F.col("store_id").asc()], "rank")
    return ranked.select(
        "store_id", "non_holiday_sales", "holiday_sales", "total_sales", F.col("rank").cast("int")
    )


def temp_bucket(t: Column) -> Column:
    """Temperature bucket: '< 0', '0-20', '20-40', '40-60', '60+' (NULL falls to '60+')."""
    return (
        F.when(t < 0, "< 0")
        .when(t <= 20, "0-20")
        .when(t <= 40, "20-40")
        .when(t <= 60, "40-60")
        .otherwise("60+")
    )


def sales_by_temp_year(marts: Marts) -> DataFrame:
    """Sales per temperature bucket and year over every fact version, open or closed."""
    f = marts.fact
    return f.groupBy(
        (F.col("date_id") / 10000).cast("int").alias("year"),
        temp_bucket(F.col("temperature")).alias("temp_bucket"),
    ).agg(_sales_sum().alias("sales"))


# -- departments ------------------------------------------------------------

def sales_by_department(marts: Marts) -> DataFrame:
    return marts.current_fact().groupBy("department_id").agg(_sales_sum().alias("sales"))


def top_departments(marts: Marts, k: int = 5) -> DataFrame:
    d = sales_by_department(marts).filter(F.col("department_id").isNotNull() & F.col("sales").isNotNull())
    return top_k(d, [F.col("sales").desc(), F.col("department_id").asc()], k, "rank")


def first_departments(marts: Marts, k: int = 10) -> DataFrame:
    d = sales_by_department(marts).filter(F.col("department_id").isNotNull())
    return top_k(d, [F.col("department_id").asc()], k, "position")


def sales_grand_total(marts: Marts) -> DataFrame:
    return marts.current_fact().agg(_sum_zero("store_weekly_sales").cast(SALES_TYPE).alias("total_sales"))


def _with_total(rows: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Sums per ``key`` plus one row of totals, also when ``rows`` is empty."""
    added = [_sum_zero(c).cast("double").alias(c) for c in sums]
    groups = rows.groupBy(key).agg(*added).select(key, F.lit(False).alias("is_total"), *sums)
    total = rows.agg(*added).select(
        F.lit(None).cast(rows.schema[key].dataType).alias(key), F.lit(True).alias("is_total"), *sums
    )
    return groups.union(total)


# -- fuel -------------------------------------------------------------------

def fuel_by_store_year(marts: Marts) -> DataFrame:
    """Fuel-price sums per store and year, one term per department row (figure as published)."""
    fd = fact_with_dates(marts)
    return fd.groupBy("store_id", F.year("store_date").alias("year")).agg(
        F.sum("fuel_price").alias("fuel_price_sum")
    )


def fuel_by_store_year_per_store_date(marts: Marts) -> DataFrame:
    """Fuel-price sums per store and year, one term per store-week."""
    fd = fact_with_dates(marts).select("store_id", "date_id", "store_date", "fuel_price").distinct()
    return fd.groupBy("store_id", F.year("store_date").alias("year")).agg(
        F.sum("fuel_price").alias("fuel_price_sum")
    )


def fuel_matrix(marts: Marts) -> DataFrame:
    """Store x year cells with row totals, column totals and the corner, in long form."""
    cells = fuel_by_store_year(marts)
    sides = cells.groupingSets([["store_id"], ["year"]], "store_id", "year").agg(
        _sum_zero("fuel_price_sum").alias("fuel_price_sum"),
        F.grouping("store_id").alias("_gs"),
        F.grouping("year").alias("_gy"),
    )
    # Grouping sets give no corner row for an empty fact; a global aggregate does.
    corner = cells.agg(_sum_zero("fuel_price_sum").alias("fuel_price_sum")).select(
        F.lit(None).cast("bigint").alias("store_id"), F.lit(None).cast("int").alias("year"),
        "fuel_price_sum", F.lit(1).alias("_gs"), F.lit(1).alias("_gy"),
    )
    totals = sides.unionByName(corner)
    return cells.select(
        "store_id", "year", F.lit(False).alias("store_total"), F.lit(False).alias("year_total"), "fuel_price_sum"
    ).unionByName(
        totals.select(
            F.when(F.col("_gs") == 0, F.col("store_id")).alias("store_id"),
            F.when(F.col("_gy") == 0, F.col("year")).alias("year"),
            (F.col("_gs") == 1).alias("store_total"),
            (F.col("_gy") == 1).alias("year_total"),
            F.col("fuel_price_sum").cast("double").alias("fuel_price_sum"),
        )
    )


def fuel_by_year(marts: Marts) -> DataFrame:
    return _with_total(fuel_by_store_year(marts), "year", ["fuel_price_sum"])


# -- markdowns --------------------------------------------------------------

def _markdown_sums(rows: DataFrame) -> DataFrame:
    total = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in MARKDOWNS[1:]), F.coalesce(F.col(MARKDOWNS[0]), F.lit(0.0)))
    return rows.groupBy(F.year("store_date").alias("year"), "store_id").agg(
        *[F.sum(m).alias(f"{m}_sales") for m in MARKDOWNS],
        F.sum(total).alias("total_markdown_all"),
    )


def _markdown_rows(marts: Marts) -> DataFrame:
    """Current fact rows that have a store-dimension row, with their date.

    The store dimension is used only as a filter and holds one row per
    (store, department), so a semi join gives the same rows as the inner join
    without carrying its columns.
    """
    keys = marts.store_dim.select("store_id", "department_id")
    return (
        marts.current_fact()
        .join(keys, ["store_id", "department_id"], "left_semi")
        .join(date_rows(marts, "store_date"), "date_id")
    )


def markdown_by_store_year(marts: Marts) -> DataFrame:
    return _markdown_sums(_markdown_rows(marts))


def markdown_by_store_year_per_store_date(marts: Marts) -> DataFrame:
    """As markdown_by_store_year, each store-week counted once instead of once per department."""
    rows = _markdown_rows(marts).select("store_id", "date_id", "store_date", *MARKDOWNS).distinct()
    return _markdown_sums(rows)


def markdown_by_store(marts: Marts, year: int | str | None = "All") -> DataFrame:
    """Per store the five markdown totals (optionally one year), plus one totals row."""
    rows = markdown_by_store_year(marts)
    if not _is_all(year):
        rows = rows.filter(F.col("year") == F.lit(int(year)))
    return _with_total(rows, "store_id", [f"{m}_sales" for m in MARKDOWNS])


def markdown_by_year(marts: Marts) -> DataFrame:
    rows = markdown_by_store_year(marts)
    return rows.groupBy("year").agg(*[_sum_zero(f"{m}_sales").cast("double").alias(f"{m}_sales") for m in MARKDOWNS])


# -- stores -----------------------------------------------------------------

def store_sales_rank(marts: Marts) -> DataFrame:
    """Per store: type, size, total sales and position within its type by sales."""
    per_store = sales_with_stores(marts).groupBy("store_id").agg(
        F.max("store_type").alias("store_type"),
        F.max("dim_size").alias("store_size"),
        _sum_zero("sales").cast(SALES_TYPE).alias("sales"),
    )
    ranked = position_within(per_store, ["store_type"], [F.col("sales").desc(), F.col("store_id").asc()], "type_rank")
    return ranked.select("store_id", "store_type", "store_size", "sales", "type_rank")


def filter_choices(marts: Marts) -> DataFrame:
    """Values the report filters offer: years, store types, stores."""
    years = fact_with_dates(marts).select(
        F.lit("year").alias("choice"), F.year("store_date").cast("string").alias("value")
    )
    types = marts.store_dim.filter(F.col("store_type").isNotNull()).select(
        F.lit("store_type").alias("choice"), F.col("store_type").alias("value")
    )
    stores = marts.current_fact().select(F.lit("store").alias("choice"), F.col("store_id").cast("string").alias("value"))
    return years.unionByName(types).unionByName(stores).distinct()


def sales_labels(marts: Marts) -> DataFrame:
    """Department sales with the report labels used for axis ticks and tables."""
    d = sales_by_department(marts)
    return d.select(
        "department_id",
        "sales",
        scaled_label(F.col("sales"), "bn").alias("label_bn"),
        scaled_label(F.col("sales"), "M").alias("label_m"),
        scaled_label(F.col("sales"), "auto").alias("label_auto"),
        scaled_label(F.col("sales"), "MK").alias("label_mk"),
        scaled_label(F.col("sales"), "comma").alias("label_comma"),
    )


def comparable_store_sales(marts: Marts) -> DataFrame:
    """Monthly sales against 52 weeks earlier, over the stores that traded on both dates."""
    traded = marts.current_fact().where("store_weekly_sales is not null").groupBy("store_id", "date_id").agg(
        F.sum("store_weekly_sales").alias("sales")
    )
    traded = traded.withColumn("date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    before = traded.select("store_id", F.date_add("date", 364).alias("date"), F.col("sales").alias("prior_sales"))
    months = traded.join(before, ["store_id", "date"]).groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.countDistinct("store_id").alias("stores"), _sales_sum("sales").alias("sales"), _sales_sum("prior_sales").alias("prior_sales")
    )
    return months.withColumn("growth", F.try_divide(F.col("sales").cast("double"), F.col("prior_sales").cast("double")) - 1)
