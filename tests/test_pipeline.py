"""The main run: layers written, restart with the same run time leaves the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retail_marts.plans import pipeline
from retail_marts.plans.marts import build_marts
from retail_marts.sources.tables import read_feeds
from tests.conftest import rows


def test_run_marts_writes_layers_and_is_restartable(spark, small, workdir):
    feeds = read_feeds(spark, small)
    wh = os.path.join(workdir, "warehouse")
    first = rows(pipeline.run_marts(spark, feeds, wh).collect())
    assert len(first) == 13
    for layer in ("staging", "quarantine", "integration", "snapshots", "gold", "quality"):
        assert os.path.isdir(os.path.join(wh, layer))
    gold = pipeline.read_gold(spark, wh)
    fact_before = rows(gold.fact.collect())
    # The written fact equals the freshly built one.
    built = build_marts(feeds).fact.withColumn("is_current", F.col("vrsn_end_date").isNull())
    assert fact_before == rows(built.select(*gold.fact.columns).collect())
    # Same run time again: no new versions, same tables, same report.
    again = rows(pipeline.run_marts(spark, feeds, wh).collect())
    assert again == first
    assert rows(pipeline.read_gold(spark, wh).fact.collect()) == fact_before


def test_second_run_with_later_time_only_reversions_unknown_update_times(spark, small, workdir):
    feeds = read_feeds(spark, small)
    wh = os.path.join(workdir, "warehouse")
    pipeline.run_marts(spark, feeds, wh, "2030-01-01 00:00:00")
    n1 = pipeline.read_gold(spark, wh).fact.count()
    report = {(r.check, r.column_list): r.failures for r in pipeline.run_marts(spark, feeds, wh, "2031-01-01 00:00:00").collect()}
    fact = pipeline.read_gold(spark, wh).fact
    new_versions = fact.count() - n1
    # Only keys whose last-updated time is the run time (some update time unknown) get a new version.
    unknown = build_marts(feeds).fact.filter("vrsn_start_date = timestamp_ntz'2030-01-01 00:00:00'").count()
    assert new_versions == unknown
    assert report[("one_open_version", "store_id,department_id,date_id")] == 0
    assert report[("no_overlap", "store_id,department_id,date_id")] == 0
