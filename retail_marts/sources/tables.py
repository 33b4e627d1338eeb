"""The bronze feed tables.

Each feed is read with only the columns the jobs use, so the Parquet scan
prunes the rest; filters written downstream reach the scan as pushed filters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPARTMENT_COLUMNS = [
    "store_id", "department_id", "department_date", "weekly_sales", "is_holiday",
    "insert_dts", "update_dts", "source_file_name", "source_file_row_number",
]
FACT_COLUMNS = [
    "store_id", "fact_date", "temperature", "fuel_price",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
    "cpi", "unemployment", "is_holiday",
    "insert_dts", "update_dts", "source_file_name", "source_file_row_number",
]
STORE_COLUMNS = [
    "store_id", "store_type", "store_size",
    "insert_dts", "update_dts", "source_file_name", "source_file_row_number",
]
LANDED_COLUMNS = ["file_path", "file_bytes", "landed_at"]

# Feed name -> (bronze table, column list).  The feed names are also the file
# name stems a delivery uses ('department.csv', 'fact.csv', 'stores.csv').
FEEDS = {
    "department": ("department_week", DEPARTMENT_COLUMNS),
    "fact": ("store_week", FACT_COLUMNS),
    "stores": ("store_master", STORE_COLUMNS),
}


@dataclass(frozen=True)
class Feeds:
    """The three bronze feeds of one load history."""

    department_week: DataFrame
    store_week: DataFrame
    store_master: DataFrame

    def by_feed(self) -> dict[str, DataFrame]:
        return {"department": self.department_week, "fact": self.store_week, "stores": self.store_master}

    def with_late(self, department_week: DataFrame, store_week: DataFrame) -> "Feeds":
        """The feeds with the rows of a later delivery appended."""
        return Feeds(
            self.department_week.unionByName(department_week), self.store_week.unionByName(store_week), self.store_master
        )

    def up_to(self, t) -> "Feeds":
        """The feeds as they stood after the load at time ``t`` (insert_dts <= t)."""
        from retail_marts.functions import ts

        cut = ts(t)
        return Feeds(*(df.filter(F.col("insert_dts") <= cut) for df in
                       (self.department_week, self.store_week, self.store_master)))

    def before(self, t) -> "Feeds":
        """The feeds as they stood before the load at time ``t`` (insert_dts < t)."""
        from retail_marts.functions import ts

        cut = ts(t)
        return Feeds(*(df.filter(F.col("insert_dts") < cut) for df in
                       (self.department_week, self.store_week, self.store_master)))


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the three bronze feeds from ``folder`` (one Parquet table each)."""
    return Feeds(
        department_week=read_table(spark, folder, "department_week", DEPARTMENT_COLUMNS),
        store_week=read_table(spark, folder, "store_week", FACT_COLUMNS),
        store_master=read_table(spark, folder, "store_master", STORE_COLUMNS),
    )


def read_feeds_with_late(spark: SparkSession, folder: str) -> Feeds:
    """The three feeds with the later delivery of department sales and store conditions."""
    return read_feeds(spark, folder).with_late(
        read_table(spark, folder, "late_department_week", DEPARTMENT_COLUMNS),
        read_table(spark, folder, "late_store_week", FACT_COLUMNS),
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files", LANDED_COLUMNS)
