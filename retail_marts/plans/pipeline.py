"""The main run: stage, integrate, version, rebuild the marts and test them.

Each layer is written to its own namespace (a folder) below ``warehouse``::

    staging/       store, department, fact            (overwritten each run)
    quarantine/    fact_rejects, null_keys            (overwritten each run)
    integration/   integrated                         (overwritten each run)
    snapshots/     history/run=<number>-<stamp>/  one folder per committed run
                   log/                  append-only list of committed runs
                   changes/run=<number>-<stamp>/  keys that the run opened or replaced
    gold/          run=<number>-<stamp>/  date_dim, store_dim, fact
                   complete/             append-only list of complete runs
    quality/       report                             (overwritten each run)

Every layer is read back from storage before the next one uses it, which cuts
the lineage and lets a lost executor recompute from stored files only.

Restarts.  Every run merges the integrated rows into the last committed
snapshot, writes the result to a folder of its own and only then records it in
the log.  A run stopped before the log entry rewrites the same folder from the
same inputs.  Merging the same rows again with the same run time opens no
version, so a repeated run changes nothing, while rows that have arrived since
are merged.  The other layers are deterministic rebuilds from their inputs.
Readers get the gold tables of the last complete run: those of a run count once its
quality report is written, and no run writes over those of another.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions import ts
from retail_marts.operators import quality, scd
from retail_marts.plans import marts as marts_mod
from retail_marts.plans import staging
from retail_marts.plans.integrate import DEFAULT_RUN_TS, integrate_staged
from retail_marts.session import COMPRESSION
from retail_marts.sources.tables import Feeds

COMPLETE = "number long, history string, changes string, gold string"


def _stamp(run_ts) -> str:
    import datetime as dt

    t = dt.datetime.fromisoformat(run_ts) if isinstance(run_ts, str) else run_ts
    return t.strftime("%Y-%m-%d-%H-%M-%S-%f")


def write_table(df: DataFrame, path: str, spark: SparkSession, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written over the table at ``path`` and read back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # No such folder yet: no run has come so far.
        return None


def run_marts(spark: SparkSession, feeds: Feeds, warehouse: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Run every layer over the rows loaded up to ``run_ts`` and return the quality report rows."""
    feeds = feeds.up_to(run_ts)

    def p(*parts: str) -> str:
        return os.path.join(warehouse, *parts)

    stamp = _stamp(run_ts)

    # Staging, with rejected store-week rows quarantined.
    store = write_table(staging.stage_store(feeds.store_master), p("staging", "store"), spark)
    dept = write_table(staging.stage_department(feeds.department_week), p("staging", "department"), spark)
    fact = write_table(staging.stage_fact(feeds.store_week), p("staging", "fact"), spark)
    write_table(staging.reject_fact_rows(feeds.store_week), p("quarantine", "fact_rejects"), spark)

    # Integration; rows without a department cannot be versioned and are quarantined.
    integrated = write_table(integrate_staged(fact, dept, store, run_ts), p("integration", "integrated"), spark)
    write_table(scd.quarantined_rows(integrated), p("quarantine", "null_keys"), spark)

    # Snapshot: first load, or a merge into the latest committed run.
    log_path = p("snapshots", "log")
    log = table_or_none(spark, log_path)
    last = None if log is None else log.orderBy(F.desc("number")).first()
    if last and last.stamp > stamp:
        raise ValueError(f"a later run than {stamp} is already committed; runs must move forward")
    number = last.number + 1 if last else 1
    run = f"run={number:06d}-{stamp}"
    this_run = p("snapshots", "history", run)
    before = spark.read.parquet(last.path) if last else None
    # What the run changes is found once; the history and all that follows it read it from there.
    changes = write_table(scd.changes(before, integrated) if last else scd.all_new(integrated), p("snapshots", "changes", run), spark)
    history = write_table(scd.with_changes(before, changes) if last else scd.first_load(integrated), this_run, spark)
    row = [(number, stamp, this_run)]
    spark.createDataFrame(row, "number long, stamp string, path string").coalesce(1).write.mode("append").parquet(log_path)

    # Gold marts.
    date_dim = write_table(marts_mod.build_date_dim(integrated, run_ts), p("gold", run, "date_dim"), spark)
    store_dim = write_table(marts_mod.build_store_dim(integrated, run_ts), p("gold", run, "store_dim"), spark)
    fact_tbl = marts_mod.build_fact_table(history).withColumn("is_current", F.col("vrsn_end_date").isNull())
    write_table(fact_tbl, p("gold", run, "fact"), spark, ["is_current"])
    fact_tbl = marts_mod.read_marts(spark, p("gold", run)).fact.drop("is_current")

    # Quality checks run before any report reads the marts.
    report = quality.mart_quality_report(fact_tbl, date_dim, store_dim)
    report = write_table(report.coalesce(1), p("quality", "report"), spark)
    done = [(number, this_run, p("snapshots", "changes", run), p("gold", run))]
    spark.createDataFrame(done, COMPLETE).coalesce(1).write.mode("append").parquet(p("gold", "complete"))
    return report


def last_complete_run(spark: SparkSession, warehouse: str) -> Row | None:
    """Number and folders (history, changes, gold) of the last run that wrote its marts and finished its checks."""
    runs = table_or_none(spark, os.path.join(warehouse, "gold", "complete"))
    return runs and runs.orderBy(F.desc("number")).first()


def merges(spark: SparkSession, warehouse: str) -> list[Row]:
    """Number, history and changes of every merge into the history, in order; one small row per run."""
    log = table_or_none(spark, os.path.join(warehouse, "snapshots", "log"))
    folder = F.substring_index("path", "/", -1)
    changes = F.concat_ws("/", F.lit(os.path.join(warehouse, "snapshots", "changes")), folder)
    return log.select("number", F.col("path").alias("history"), changes.alias("changes")).orderBy("number").collect() if log else []


def unneeded_folders(spark: SparkSession, warehouse: str) -> DataFrame:
    """Snapshot and gold folders that neither readers nor later runs need: run, layer and path.

    The next run merges into the last history, and readers use that of the last complete
    run; everything before can go.  Changes are listed once the run after them is complete.
    """
    found, complete, held = [], last_complete_run(spark, warehouse), merges(spark, warehouse)
    for merge in held[:-1]:
        run = merge.history.rsplit("/", 1)[-1]
        if complete and merge.number < complete.number:
            folders = {"history": merge.history, "changes": merge.changes, "gold": os.path.join(warehouse, "gold", run)}
            found += [(merge.number, layer, path) for layer, path in folders.items()]
    return spark.createDataFrame(found, "run long, layer string, path string")


def has_gold(spark: SparkSession, warehouse: str) -> bool:
    """Whether a run has written its marts and finished its checks."""
    return last_complete_run(spark, warehouse) is not None


def read_gold(spark: SparkSession, warehouse: str) -> marts_mod.Marts:
    """The gold marts of the last complete run (fact partitioned by ``is_current``)."""
    return marts_mod.read_marts(spark, last_complete_run(spark, warehouse).gold)


__all__ = ["has_gold", "last_complete_run", "merges", "read_gold", "run_marts", "table_or_none", "ts", "unneeded_folders", "write_table"]
