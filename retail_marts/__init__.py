"""Retail marts on Spark.

Raw weekly retail feeds (department sales, store-week conditions, store
attributes) are staged, integrated at store, department and week grain, kept
as a type 2 version history, rebuilt into a small star schema, checked for
data quality and summarised into sales, fuel, markdown, CPI and store reports.

Every step is a function from DataFrames to a DataFrame, so Catalyst sees the
whole plan; nothing is collected to the driver.
"""

from retail_marts.sources.tables import Feeds, read_feeds

__all__ = ["Feeds", "read_feeds"]
