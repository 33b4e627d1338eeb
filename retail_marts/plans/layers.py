"""The layers as databases of the session's catalog, so that ``SELECT ... FROM gold.fact`` works.

Bronze tables are the feed tables where they lie, and staging and integration are views on
them, so new bronze rows show at once.  Snapshot and gold tables point at the folders of the
last complete run; every run writes folders of its own, and a table is switched over by a
change of its location, never by rewriting files that someone may be reading.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.columns import NUMBER_PATTERN, WHOLE_NUMBER_PATTERN
from retail_marts.plans import pipeline
from retail_marts.plans.integrate import DEFAULT_RUN_TS
from retail_marts.sources.tables import FEEDS, read_feeds

NAMESPACES = ["bronze", "staging", "integration", "snapshots", "gold"]
AUDIT = "insert_dts, update_dts, source_file_name, source_file_row_number"
LATEST = "update_dts DESC NULLS FIRST, insert_dts DESC, source_file_name DESC, source_file_row_number DESC"
TOLERANT = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5", "cpi", "unemployment"]


def _number(column: str) -> str:
    return f"CASE WHEN trim({column}) RLIKE r'{NUMBER_PATTERN}' THEN try_cast(trim({column}) AS DOUBLE) END AS {column}"


STORE_VIEW = f"""
SELECT store_id, upper(trim(store_type)) AS store_type,
       CASE WHEN trim(store_size) RLIKE r'{WHOLE_NUMBER_PATTERN}' THEN try_cast(trim(store_size) AS INT) END AS store_size, {AUDIT}
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY {LATEST}) AS version FROM bronze.stores)
WHERE version = 1
"""

DEPARTMENT_VIEW = f"""
SELECT store_id, department_id, department_date AS date, weekly_sales, is_holiday, {AUDIT}
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, department_id, department_date ORDER BY {LATEST}) AS version
      FROM (SELECT /*+ REPARTITION(store_id, department_date) */ * FROM bronze.department))
WHERE version = 1
"""

FACT_VIEW = f"""
SELECT store_id, fact_date, {", ".join(map(_number, ["temperature", "fuel_price", *TOLERANT]))}, is_holiday, {AUDIT}
FROM bronze.fact
WHERE trim(temperature) RLIKE r'{NUMBER_PATTERN}' AND trim(fuel_price) RLIKE r'{NUMBER_PATTERN}'
"""

# {run} stands for the run time, which an unknown update time counts as.  All steps go by store and
# week, as the department view has dealt out its rows already.
INTEGRATED_VIEW = """
SELECT store_id, department_id, date_id, concat(store_id, '-', department_id, '-', date_id) AS unique_key, fact_date,
       weekly_sales, store_type, store_size, temperature, fuel_price, cpi, unemployment,
       markdown1, markdown2, markdown3, markdown4, markdown5, is_holiday, fact_insert_dts, fact_update_dts,
       dept_insert_dts, dept_update_dts, store_insert_dts, store_update_dts, record_last_updated_ts
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY store_id, department_id, fact_date
      ORDER BY record_last_updated_ts DESC, fact_update_dts DESC NULLS FIRST, source_file_name DESC, source_file_row_number DESC
    ) AS place
  FROM (
    SELECT f.* EXCEPT (insert_dts, update_dts, unemployment), coalesce(f.unemployment, 0.0D) AS unemployment,
           year(f.fact_date) * 10000 + month(f.fact_date) * 100 + day(f.fact_date) AS date_id,
           d.department_id, d.weekly_sales, s.store_type, s.store_size,
           f.insert_dts AS fact_insert_dts, f.update_dts AS fact_update_dts, d.insert_dts AS dept_insert_dts,
           d.update_dts AS dept_update_dts, s.insert_dts AS store_insert_dts, s.update_dts AS store_update_dts,
           CASE WHEN f.update_dts IS NULL OR d.update_dts IS NULL OR s.update_dts IS NULL THEN TIMESTAMP_NTZ '{run}'
                ELSE greatest(f.update_dts, d.update_dts, s.update_dts) END AS record_last_updated_ts
    FROM staging.fact f
    LEFT JOIN staging.department d ON d.store_id = f.store_id AND d.date = f.fact_date
    LEFT JOIN staging.store s ON s.store_id = f.store_id
  )
)
WHERE place = 1
"""


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` read the files at ``path``; readers see the old files or the new ones."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    # Partition folders are listed from the location, so that changing it is all a switch takes.
    managed = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(managed)
    spark.conf.set(managed, "false")
    try:
        spark.catalog.createTable(name, path=path, source="parquet")
    finally:
        spark.conf.set(managed, before)


def publish(spark: SparkSession, folder: str, warehouse: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Run the marts into ``warehouse`` and publish all layers; returns namespace, name, kind and rows of each object.

    A run that fails publishes nothing, so the tables of the last complete run stay.
    """
    pipeline.run_marts(spark, read_feeds(spark, folder), warehouse, run_ts)
    for namespace in NAMESPACES:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{os.path.join(warehouse, 'catalog', namespace)}'")
    for feed, (table, _) in FEEDS.items():
        point_table(spark, f"bronze.{feed}", os.path.join(folder, f"{table}.parquet"))
    integrated = INTEGRATED_VIEW.format(run=run_ts)
    views = {"staging.store": STORE_VIEW, "staging.department": DEPARTMENT_VIEW, "staging.fact": FACT_VIEW, "integration.integrated": integrated}
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    complete = pipeline.last_complete_run(spark, warehouse)
    tables = {"snapshots.fact_snapshot": complete.history} | {f"gold.{t}": os.path.join(complete.gold, t) for t in ("date_dim", "store_dim", "fact")}
    for name, path in tables.items():
        point_table(spark, name, path)
    objects = [(f"bronze.{feed}", "table") for feed in FEEDS] + [(v, "view") for v in views] + [(t, "table") for t in tables]
    counts = [
        spark.table(name).agg(F.count("*").alias("rows")).select(*map(F.lit, name.split(".")), F.lit(kind), "rows") for name, kind in objects
    ]
    return reduce(DataFrame.union, counts).toDF("namespace", "name", "kind", "rows")
