"""Keep the latest version of each department row as rows stream in.

Each micro-batch writes the latest row per key among its own rows to a partition named by
its id, so a replayed batch replaces its own output, and a micro-batch costs what its rows
cost.  Readers take the latest row per key over all partitions; the rule is that of staging,
a maximum under one ordering, so it does not matter how rows are spread over batches, and
rows that arrive late (an older update time) lose to the row already held.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retail_marts.functions import latest_order
from retail_marts.operators.latest import latest_by
from retail_marts.plans.staging import DEPARTMENT_KEY, stage_department
from retail_marts.sources.tables import DEPARTMENT_COLUMNS


def start_latest_department(source: DataFrame, state_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Upsert the streaming department rows of ``source`` into the kept latest table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = latest_by(batch.select(*DEPARTMENT_COLUMNS), DEPARTMENT_KEY, latest_order())
        rows.write.mode("overwrite").parquet(os.path.join(state_dir, f"batch={batch_id}"))

    w = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.queryName("latest_department").start()


def read_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    """The kept table in staged form (one row per store, department and week)."""
    return stage_department(spark.read.parquet(state_dir).select(*DEPARTMENT_COLUMNS))
