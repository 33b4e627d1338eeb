"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retail_marts.session import scratch_dir


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later jobs read the files instead of computing ``df`` again, also after an
    executor is lost, and the optimizer knows their true size.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
