"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.session import scratch_dir

# Largest side, in rows, that is ever shipped whole to every executor.
MAX_BROADCAST_ROWS = 2_000_000


# Largest stored side, in bytes of its compressed files; in memory it takes several times as much.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_checked(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count runs one small job on the side itself (dimension-sized inputs
    only).  Beyond the bound the join stays a shuffle join, which adaptive
    execution may still turn into a broadcast from the measured size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stored_side(df: DataFrame, name: str, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` stored once for several joins, and marked for broadcast if its files have at most ``max_bytes``.

    For wide rows, whose number says little about their size.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    side = spark.read.schema(df.schema).parquet(path)
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0] or 0
    return F.broadcast(side) if size <= max_bytes else side
