"""Positions in a total order without moving all rows into one task.

``Window.orderBy(...)`` without ``partitionBy`` sends every row to a single
partition.  :func:`global_position` instead sorts with range partitioning,
counts the rows of each sorted partition (one small row per partition), turns
the counts into offsets, and adds each row's place inside its partition.

The sorted, numbered rows are checkpointed so the numbering is computed once
and survives executor loss; the session must name a checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.joins import broadcast_checked
from retail_marts.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based position under ``order`` (give a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    # One row per sorted partition: a bounded table, safe to broadcast.
    counts = numbered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_pid"))
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1)
        .drop("_mid", "_pid", "_off")
    )


def position_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """1-based position under ``order`` inside each group of ``groups`` (NULL is a group).

    Built on :func:`global_position` over (groups, order): a group's positions
    are the global positions minus the position just before the group's first
    row.  A large group is spread over many sorted partitions instead of one task.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups]
    ranked = global_position(df, [*keys, *order], "_gpos")
    # One row per group; broadcast after a size check so a large group is not
    # pulled into one task by the join back.
    starts = broadcast_checked(ranked.groupBy(*groups).agg(F.min("_gpos").alias("_start")))
    cond = [ranked[g].eqNullSafe(starts[g]) for g in groups]
    return (
        ranked.join(starts, cond)
        .select(ranked["*"], starts["_start"])
        .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
        .drop("_gpos", "_start")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: every task keeps its
    own best ``k``, so at most k rows per task reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
