"""How few rows move between tasks and onto disk when deliveries are loaded and merged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import scd
from retail_marts.plans import integrate, layers, pipeline, staging
from retail_marts.sources.tables import read_feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def spread(spark):
    """Small shuffles keep their partitions, so that it shows which rows are dealt out together."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_staged_rows_of_a_store_week_lie_together(spark, small, spread):
    staged = staging.stage_department(read_feeds(spark, small).department_week).withColumn("part", F.spark_partition_id())
    parts = staged.groupBy("store_id", "date").agg(F.count_distinct("part").alias("parts"), F.count("*").alias("rows"))
    assert parts.agg(F.max("parts"), F.max("rows") > 1).first() == (1, True)


def test_only_store_weeks_that_moved_are_compared(spark, small):
    now = integrate.integrate_store_date(read_feeds(spark, small)).checkpoint()
    held = scd.first_load(now)
    key = now.where("unique_key is not null").orderBy("unique_key").first()
    later = F.when(F.col("unique_key") == key.unique_key, F.lit("2031-01-01").cast("timestamp_ntz"))
    moved = now.withColumn("record_last_updated_ts", F.coalesce(later, "record_last_updated_ts"))
    assert scd._moved_weeks(scd.as_source_rows(now), held).isEmpty()
    weeks = scd._moved_weeks(scd.as_source_rows(moved), held).collect()
    assert [tuple(w) for w in weeks] == [(key.store_id, key.fact_date)]
    found = scd.changes(held, moved).collect()
    assert [(r.unique_key, r.old.valid_from) for r in found] == [(key.unique_key, key.record_last_updated_ts)]
    assert found[0].new.record_last_updated_ts.year == 2031


def test_stored_tables_take_little_room(spark, workdir):
    pipeline.write_table(spark.range(9), workdir, spark)
    assert spark.read.format("binaryFile").load(workdir).select("path").first().path.endswith(".zstd.parquet")


def test_department_view_keeps_a_store_week_together(spark, small, spread):
    read_feeds(spark, small).department_week.createOrReplaceTempView("delivered_sales")
    view = spark.sql(layers.DEPARTMENT_VIEW.replace("bronze.department", "delivered_sales"))
    parts = view.groupBy("store_id", "date", F.spark_partition_id().alias("part")).count().groupBy("store_id", "date").count()
    assert parts.agg(F.max("count")).first()[0] == 1
