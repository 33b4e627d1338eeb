"""Forecast of weekly sales: each department's level times the season of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.plans.marts import Marts

WEEKS = 8
YEAR = 364  # days, so that weekdays match


def forecast_department_sales(marts: Marts, cutoff: dt.date | None = None) -> DataFrame:
    """Expected sales of every store and department for the eight weeks after ``cutoff``.

    The level is the department's mean over the last 52 weeks.  The season of a week is how
    far all departments together were above or below their levels in the same week a year
    before, which averages out the noise of a single department.  ``cutoff`` defaults to
    eight weeks before the latest date; later sales are never used.
    """
    sales = marts.current_fact().select(
        "store_id", "department_id", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"),
        F.col("store_weekly_sales").cast("double").alias("sales"),
    )
    if cutoff is None:
        latest = sales.agg(F.max("date")).first()[0] or dt.date(2000, 1, 1)  # of an empty fact
        cutoff = latest - dt.timedelta(days=7 * WEEKS)
    year = sales.where(F.col("sales").isNotNull() & F.col("date").between(cutoff - dt.timedelta(days=YEAR - 1), cutoff))
    levels = year.groupBy("store_id", "department_id").agg(F.avg("sales").alias("level"))
    key = Window.partitionBy("store_id", "department_id")  # at most 52 rows each
    seasons = year.withColumn("level", F.avg("sales").over(key)).groupBy("date").agg(
        F.try_divide(F.sum("sales"), F.sum("level")).alias("season")
    )
    weeks = F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week")
    ahead = levels.select("*", weeks).withColumn("forecast_date", F.date_add(F.lit(cutoff), F.col("week") * 7))
    seasons = seasons.select(F.date_add("date", YEAR).alias("forecast_date"), "season")
    return ahead.join(F.broadcast(seasons), "forecast_date", "left").select(  # one row per week of the year
        "store_id", "department_id", "forecast_date", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_sales")
    )
