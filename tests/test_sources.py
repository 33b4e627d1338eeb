"""CSV feed loading, landing routing and the streaming jobs, on files the tests write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from retail_marts.sources.landing import route_landed_files
from retail_marts.streaming import latest

DEPT_HEADER = "store_id,department_id,department_date,weekly_sales,is_holiday,update_dts\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _dept_lines(n, start=0):
    """Made-up department lines for the tests."""
    return "".join(
        f"{1 + i % 3},{i},2021-01-{1 + i % 28:02d},{i}.25,{'true' if i % 2 else 'false'},"
        f"{'' if i % 5 == 0 else '2021-01-02 03:04:05.123456'}\n"
        for i in range(start, start + n)
    )


def test_routing_is_exact_on_base_names(spark):
    rows = [("/landing/a/stores.csv",), ("fact.csv",), ("x/department.csv",), ("x/Stores.csv",), ("x/ fact.csv",),
            ("x/department (1).csv",), ("x/~department.csv.tmp",), ("x/department.csv",)]
    df = spark.createDataFrame([(p, 1, None) for (p,) in rows], "file_path string, file_bytes bigint, landed_at timestamp_ntz")
    got = [(r.file_name, r.folder, r.landing_key, r.status) for r in route_landed_files(df).collect()]
    assert got[0] == ("stores.csv", "stores", "stores/stores_2030-01-01-00-00-00.csv", "routed")
    assert got[1] == ("fact.csv", "fact", "fact/fact_2030-01-01-00-00-00.csv", "routed")
    assert [g[3] for g in got] == ["routed", "routed", "routed", "skipped", "skipped", "skipped", "skipped", "routed"]
    assert all(g[1] is None and g[2] is None for g in got if g[3] == "skipped")


def test_latest_stream_ignores_late_rows(spark, workdir):
    from retail_marts.sources.tables import DEPARTMENT_COLUMNS

    ddl = ("store_id bigint, department_id bigint, department_date date, weekly_sales decimal(18,2), is_holiday boolean, "
           "insert_dts timestamp_ntz, update_dts timestamp_ntz, source_file_name string, source_file_row_number bigint")
    import datetime as dt

    from decimal import Decimal as D

    d = dt.date(2021, 1, 8)
    t = dt.datetime
    batches = [
        [(1, 1, d, D(10), False, t(2021, 1, 9), t(2021, 1, 8, 5), "department_a.csv", 1)],
        # A later load carrying an older update time: must not replace the held row.
        [(1, 1, d, D(20), False, t(2021, 1, 16), t(2021, 1, 8, 1), "department_b.csv", 1)],
        [(1, 1, d, D(30), False, t(2021, 1, 23), None, "department_c.csv", 1),
         (1, 2, d, D(40), False, t(2021, 1, 23), t(2021, 1, 22), "department_c.csv", 2)],
    ]
    src = os.path.join(workdir, "src")
    state, ckpt = os.path.join(workdir, "state"), os.path.join(workdir, "ckpt")
    sales = []
    for rows in batches:
        spark.createDataFrame(rows, ddl).select(*DEPARTMENT_COLUMNS).write.mode("append").parquet(src)
        stream = spark.readStream.schema(ddl).parquet(src)
        latest.start_latest_department(stream, state, ckpt).awaitTermination()
        sales.append(sorted((r.department_id, int(r.weekly_sales)) for r in latest.read_latest(spark, state).collect()))
    assert sales == [[(1, 10)], [(1, 10)], [(1, 30), (2, 40)]]
    assert latest.read_latest(spark, state).filter(F.col("department_id") == 1).first().update_dts is None


def test_manifest_is_appended_per_run(spark, workdir):
    from retail_marts.sources.landing import write_manifest

    # Made-up landing log: one known file, one unknown.
    df = spark.createDataFrame([("a/stores.csv", 10, None), ("a/notes.csv", 5, None)],
                               "file_path string, file_bytes bigint, landed_at timestamp_ntz")
    path = os.path.join(workdir, "manifest")
    write_manifest(route_landed_files(df), path)
    write_manifest(route_landed_files(df), path)
    got = sorted((r.file_name, r.status) for r in spark.read.parquet(path).collect())
    assert got == [("notes.csv", "skipped"), ("notes.csv", "skipped"), ("stores.csv", "routed"), ("stores.csv", "routed")]
