"""Edge cases of the scalar rules, on tiny inline tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_marts.functions import (
    composite_key,
    date_from_key,
    date_key,
    greatest_or_null,
    is_number,
    latest_order,
    parse_number,
    parse_whole_number,
    scaled_label,
)
from retail_marts.operators.latest import latest_by
from retail_marts.plans.reports import month_name, temp_bucket

T0 = dt.datetime(2021, 1, 1)


def test_greatest_is_null_when_any_argument_is_null(spark):
    df = spark.createDataFrame([(T0, T0, None), (T0, dt.datetime(2022, 1, 1), T0)], "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    out = [r[0] for r in df.select(greatest_or_null(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert out == [None, dt.datetime(2022, 1, 1)]


def test_number_rules(spark):
    texts = ["12", " -3.5 ", "+7.25", "NA", "", None, "1e3", "1.", ".5", "NaN", "1,000", " 42 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_number(F.col("t")), parse_number(F.col("t")), parse_whole_number(F.col("t"))).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, False, False, False, False, True]
    assert [r[1] for r in got] == [12.0, -3.5, 7.25, None, None, None, None, None, None, None, None, 42.0]
    assert [r[2] for r in got] == [12, None, None, None, None, None, None, None, None, None, None, 42]


def test_whole_number_that_does_not_fit_is_null(spark):
    df = spark.createDataFrame([("99999999999",)], "t string")
    assert df.select(parse_whole_number(F.col("t"))).first()[0] is None


def test_latest_counts_null_update_as_newest_and_breaks_ties(spark):
    rows = [
        (1, T0, dt.datetime(2021, 2, 1), "f_a", 1, "old"),
        (1, None, dt.datetime(2021, 1, 5), "f_b", 1, "null-update"),
        (2, T0, dt.datetime(2021, 2, 1), "f_a", 2, "same-update-earlier-load"),
        (2, T0, dt.datetime(2021, 3, 1), "f_c", 1, "same-update-later-load"),
        (3, T0, T0, "f_a", 5, "row5"),
        (3, T0, T0, "f_a", 5, "row5"),
        (3, T0, T0, "f_a", 4, "row4"),
    ]
    df = spark.createDataFrame(rows, "k int, update_dts timestamp_ntz, insert_dts timestamp_ntz, "
                                     "source_file_name string, source_file_row_number int, v string")
    got = {r.k: r.v for r in latest_by(df, ["k"], latest_order()).collect()}
    assert got == {1: "null-update", 2: "same-update-later-load", 3: "row5"}


def test_keys_and_dates(spark):
    df = spark.createDataFrame([(1, None, dt.date(2021, 1, 8)), (1, 7, dt.date(2023, 12, 29))],
                               "s bigint, d bigint, day date")
    got = df.select(
        date_key(F.col("day")).alias("k"), composite_key(F.col("s"), F.col("d"), date_key(F.col("day"))).alias("u")
    ).collect()
    assert [r.k for r in got] == [20210108, 20231229]
    assert [r.u for r in got] == [None, "1-7-20231229"]
    back = df.select(date_from_key(date_key(F.col("day")))).collect()
    assert [r[0] for r in back] == [dt.date(2021, 1, 8), dt.date(2023, 12, 29)]


def test_temperature_buckets_edges(spark):
    temps = [-0.5, 0.0, 20.0, 20.01, 40.0, 60.0, 60.01, None]
    df = spark.createDataFrame([(t,) for t in temps], "t double")
    got = [r[0] for r in df.select(temp_bucket(F.col("t"))).collect()]
    assert got == ["< 0", "0-20", "0-20", "20-40", "20-40", "40-60", "60+", "60+"]


def test_month_names_are_three_letter_english(spark):
    df = spark.range(1, 13).select(month_name(F.col("id")).alias("m"))
    assert [r.m for r in df.collect()] == ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct",
                                           "Nov", "Dec"]


def test_labels(spark):
    df = spark.createDataFrame([(Decimal("2050000000.00"),), (Decimal("12345678.90"),), (Decimal("1234.5"),), (None,)],
                               "x decimal(18,2)")
    got = df.select(*[scaled_label(F.col("x"), s) for s in ("bn", "M", "auto", "MK", "comma")]).collect()
    assert list(got[0]) == ["2.05bn", "2050M", "2.05bn", "2050.00M", "2,050,000,000.00"]
    assert list(got[1]) == ["0.01bn", "12M", "12.3M", "12.35M", "12,345,678.90"]
    assert list(got[2]) == ["0.00bn", "0M", "1,234", "1.2K", "1,234.50"]
    assert list(got[3]) == ["N/A"] * 5


def test_numeric_ids_and_lower_case_names(spark):
    from retail_marts.functions import lower_case_columns, numeric_id

    df = spark.createDataFrame([("3",), ("3.0",), ("x",), (None,)], "Store_ID string")
    out = lower_case_columns(df)
    assert out.columns == ["store_id"]
    assert [r[0] for r in out.select(numeric_id(F.col("store_id"))).collect()] == [3, 3, None, None]
