"""Bring the integrated rows up to date with later loads, store-week by store-week.

The integrated rows of a store-week follow from its own feed rows, its store's attributes
and, where an update time is unknown or still to come, the run time.  So a later run only
integrates the store-weeks where one of these is new; all other rows are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import ts
from retail_marts.plans.integrate import INTEGRATED_COLUMNS, integrate_store_date
from retail_marts.session import stored
from retail_marts.sources.tables import Feeds

WEEK = ["store_id", "fact_date"]


def _of_weeks(rows: DataFrame, weeks: DataFrame, how: str, date: str = "fact_date") -> DataFrame:
    """``rows`` joined to ``weeks`` by store and date, where NULL is a value like any other."""
    found = weeks.select(F.col("store_id").alias("_store"), F.col("fact_date").alias("_date"))
    same = F.col("store_id").eqNullSafe(F.col("_store")) & F.col(date).cast("date").eqNullSafe(F.col("_date"))
    return rows.join(found, same, how)


def changed_store_weeks(integrated: DataFrame, feeds: Feeds, since) -> DataFrame:
    """Distinct (store_id, fact_date) that loads after ``since`` can change.

    ``integrated``: the rows of the run at ``since``, over all rows loaded until then.
    """
    late = F.col("insert_dts") > ts(since)
    delivered = feeds.department_week.filter(late).select("store_id", F.col("department_date").cast("date").alias("fact_date"))
    delivered = delivered.union(feeds.store_week.filter(late).select("store_id", F.col("fact_date").cast("date")))
    # Rows that got the run time, or an update time after it, may get another one now.
    unsettled = integrated.filter(F.col("record_last_updated_ts") >= ts(since)).select(*WEEK)
    stores = feeds.store_master.filter(late).select("store_id").distinct()
    return delivered.union(unsettled).union(integrated.select(*WEEK).join(stores, "store_id", "left_semi")).distinct()


def reintegrate(integrated: DataFrame, feeds: Feeds, since, run_ts) -> DataFrame:
    """Integrated rows at ``run_ts``, given those at ``since``; equal to integrating all of ``feeds`` again.

    Each run covers the rows loaded up to its own time.
    """
    feeds = feeds.up_to(run_ts)
    weeks = stored(changed_store_weeks(integrated, feeds, since), "changed-store-weeks")
    changed = Feeds(
        _of_weeks(feeds.department_week, weeks, "left_semi", "department_date"),
        _of_weeks(feeds.store_week, weeks, "left_semi"),
        feeds.store_master,
    )
    kept = _of_weeks(integrated, weeks, "left_anti")
    return kept.select(*INTEGRATED_COLUMNS).unionByName(integrate_store_date(changed, run_ts).select(*INTEGRATED_COLUMNS))
