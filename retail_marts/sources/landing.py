"""Routing of landed files to their feed folders, with a timestamped landing key.

A file is routed only when its base name is exactly one of the feed file
names; everything else (other case, copies such as 'department (1).csv',
temporary files, names with spaces) is marked skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import ts

# Delivered file name -> landing folder.
ROUTES = {"stores.csv": "stores", "fact.csv": "fact", "department.csv": "department"}

log = logging.getLogger(__name__)


def base_name(path: F.Column) -> F.Column:
    """The part after the last '/', or the whole path."""
    return F.substring_index(path, "/", -1)


def route_landed_files(landed: DataFrame, run_ts="2030-01-01 00:00:00") -> DataFrame:
    """One row per landed file row: base name, folder, landing key and status."""
    name = base_name(F.col("file_path"))
    folder = F.lit(None).cast("string")
    for fname, target in ROUTES.items():
        folder = F.when(name == F.lit(fname), F.lit(target)).otherwise(folder)
    stamp = F.date_format(ts(run_ts), "yyyy-MM-dd-HH-mm-ss")
    key = F.concat(folder, F.lit("/"), F.substring_index(name, ".", 1), F.lit("_"), stamp, F.lit(".csv"))
    return landed.select(
        "file_path",
        name.alias("file_name"),
        "file_bytes",
        "landed_at",
        folder.alias("folder"),
        F.when(folder.isNotNull(), key).alias("landing_key"),
        F.when(folder.isNotNull(), F.lit("routed")).otherwise(F.lit("skipped")).alias("status"),
    )


def _warn_skipped(rows) -> None:
    for r in rows:
        log.warning("skipped landed file of unknown kind: %r", r["file_path"])


def write_manifest(routed: DataFrame, path: str) -> None:
    """Append the routing manifest and log a warning for every skipped file.

    Warnings are written by the executors that hold the skipped rows, so no
    list of files passes through the driver.
    """
    routed.write.mode("append").parquet(path)
    routed.filter(F.col("status") == "skipped").select("file_path").foreachPartition(_warn_skipped)
