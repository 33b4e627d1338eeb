"""What follows the fact from run to run, against the whole fact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from retail_marts.plans import feed_checks
from tests.conftest import rows
SUMMARY = """
SELECT store_id, department_id, date_id // 10000 AS year, date_id // 100 % 100 AS month, count(*) AS weeks, sum(store_weekly_sales) AS sales
FROM fact WHERE vrsn_end_date IS NULL GROUP BY ALL
"""


def test_screening_lists_figures_beyond_the_limit_only(spark):
    # Made-up sales: usual figure 10.00, spread 1.00.
    held = spark.createDataFrame([(1, 1, str(9 + i % 3)) for i in range(12)] + [(1, 2, "5")] * 9 + [(1, 1, None)], "store_id long, department_id long, weekly_sales string")
    held = held.withColumn("weekly_sales", F.col("weekly_sales").cast("decimal(18,2)"))
    new = [(1, 1, "20.00", 1), (1, 1, "20.01", 2), (1, 1, "20.01", 2), (1, 1, "-0.01", 3), (1, 1, None, 4), (1, 2, "999", 5)]
    new = spark.createDataFrame(new, "store_id long, department_id long, weekly_sales string, source_file_row_number long")
    new = new.selectExpr("* except (weekly_sales)", "cast(weekly_sales as decimal(18,2)) weekly_sales", "date'2024-01-05' department_date", "'department_x.csv' source_file_name")
    found = feed_checks.screen_delivery(held, new).collect()
    assert sorted((r.source_file_row_number, r.usual_sales, r.spread) for r in found) == [(2, 10.0, 1.0), (3, 10.0, 1.0)]
    assert feed_checks.screen_delivery(held, new, 20).isEmpty()
