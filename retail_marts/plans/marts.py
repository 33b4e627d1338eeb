"""The gold star schema: date dimension, store dimension and the versioned sales fact.

``build_marts`` returns the three tables as DataFrames; ``write_marts`` and
``read_marts`` store them as Parquet, one folder per table.  Reports take a
:class:`Marts`, so they run the same over freshly built or stored tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions import ts
from retail_marts.operators import scd
from retail_marts.plans.integrate import DEFAULT_RUN_TS, integrate_store_date, integrate_store_grain
from retail_marts.sources.tables import Feeds

FACT_COLUMNS = [
    "store_id", "department_id", "date_id", "store_size", "store_weekly_sales",
    "fuel_price", "temperature", "unemployment", "cpi",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
    "vrsn_start_date", "vrsn_end_date", "insert_date", "update_date",
]


@dataclass(frozen=True)
class Marts:
    fact: DataFrame
    date_dim: DataFrame
    store_dim: DataFrame

    def current_fact(self) -> DataFrame:
        """Open versions of the fact (what the reports call the current fact).

        A stored fact is partitioned by ``is_current``; filtering on it prunes
        the closed versions at the scan.
        """
        if "is_current" in self.fact.columns:
            return self.fact.filter(F.col("is_current")).drop("is_current")
        return self.fact.filter(F.col("vrsn_end_date").isNull())


def build_date_dim(integrated: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Distinct (date_id, date, holiday flag) of the integrated rows.

    A week whose rows disagree on the holiday flag yields two rows for one
    date_id; they are kept and the quality report flags them.
    """
    run = ts(run_ts)
    return (
        integrated.select("date_id", F.col("fact_date").alias("store_date"), "is_holiday")
        .distinct()
        .select("date_id", "store_date", "is_holiday", run.alias("insert_date"), run.alias("update_date"))
    )


def build_store_dim(integrated: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One row per (store, department) with the store's current type and size."""
    run = ts(run_ts)
    return (
        # Distinct rows first: they are few, and Spark sorts rows to find the greatest text.
        integrated.select("store_id", "department_id", "store_type", "store_size").distinct()
        .groupBy("store_id", "department_id")
        .agg(F.max("store_type").alias("store_type"), F.max("store_size").alias("store_size"))
        .select("store_id", "department_id", "store_type", "store_size",
                run.alias("insert_date"), run.alias("update_date"))
    )


def build_fact_table(history: DataFrame) -> DataFrame:
    """One fact row per version, validity window as vrsn_start_date / vrsn_end_date."""
    return history.select(
        "store_id", "department_id", "date_id", "store_size", "store_weekly_sales",
        "fuel_price", "temperature", "unemployment", "cpi",
        "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
        F.col("valid_from").alias("vrsn_start_date"),
        F.col("valid_to").alias("vrsn_end_date"),
        "insert_date", "update_date",
    )


def build_marts(feeds: Feeds, run_ts=DEFAULT_RUN_TS, grain: str = "store_date") -> Marts:
    """Marts of a first load: every integrated keyed row is one open fact version."""
    integrate = integrate_store_date if grain == "store_date" else integrate_store_grain
    return marts_from_integrated(integrate(feeds, run_ts), run_ts)


def marts_from_integrated(integrated: DataFrame, run_ts=DEFAULT_RUN_TS) -> Marts:
    """Marts of a first load over already integrated rows."""
    return Marts(
        fact=build_fact_table(scd.first_load(integrated)),
        date_dim=build_date_dim(integrated, run_ts),
        store_dim=build_store_dim(integrated, run_ts),
    )


def write_marts(marts: Marts, folder: str) -> None:
    """Overwrite the three mart tables below ``folder``.

    The fact is partitioned by whether a version is open, so reports that read
    only current versions prune the closed ones at the scan.
    """
    (marts.fact.withColumn("is_current", F.col("vrsn_end_date").isNull())
     .write.mode("overwrite").partitionBy("is_current").parquet(os.path.join(folder, "fact")))
    marts.date_dim.write.mode("overwrite").parquet(os.path.join(folder, "date_dim"))
    marts.store_dim.write.mode("overwrite").parquet(os.path.join(folder, "store_dim"))


def read_marts(spark: SparkSession, folder: str) -> Marts:
    fact = spark.read.parquet(os.path.join(folder, "fact"))
    return Marts(
        # Partition values are read back as text; the filter on the cast still prunes folders.
        fact=fact.select(*FACT_COLUMNS, F.col("is_current").cast("boolean").alias("is_current")),
        date_dim=spark.read.parquet(os.path.join(folder, "date_dim")),
        store_dim=spark.read.parquet(os.path.join(folder, "store_dim")),
    )
