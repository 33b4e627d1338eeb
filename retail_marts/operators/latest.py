"""Pick one row per key by an ordering (the 'latest version' rule)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial top-1
    (WindowGroupLimit) before the shuffle: each key moves at most one row per
    map task.  NULL keys form their own group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
