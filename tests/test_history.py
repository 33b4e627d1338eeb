"""Version history: the one-pass history equals replaying every load in order."""

from __future__ import annotations

import os

import duckdb
import pytest
from retail_marts.plans import integrate
from retail_marts.plans.integrate_sql import integrated_cte
from retail_marts.sources.tables import read_feeds
from tests.conftest import assert_same_rows, duck, rows

FEEDS = ["department_week", "store_week", "store_master"]


def replay(folder: str):
    """Merge the integration at every load time, one load after the other (DuckDB + Python)."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in FEEDS:
        con.sql(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    union = " UNION ".join(f"SELECT insert_dts FROM raw_{t}" for t in FEEDS)
    cuts = [r[0] for r in con.sql(f"SELECT DISTINCT insert_dts FROM ({union}) ORDER BY 1").fetchall()]
    hist: dict[str, list[list]] = {}
    for t in cuts:
        for tb in FEEDS:
            con.sql(f"CREATE OR REPLACE VIEW {tb} AS SELECT * FROM raw_{tb} WHERE insert_dts <= TIMESTAMP '{t}'")
        n = con.sql("WITH " + integrated_cte(str(t)) + """
            SELECT unique_key, record_last_updated_ts, weekly_sales, fuel_price, fact_insert_dts
            FROM integrated WHERE unique_key IS NOT NULL""").fetchall()
        for k, rlu, ws, fp, ins in n:
            vs = hist.get(k)
            if vs is None:
                hist[k] = [[k, rlu, None, ws, fp, ins]]
            elif vs[-1][1] < rlu:
                vs[-1][2] = rlu
                vs.append([k, rlu, None, ws, fp, ins])
    return [tuple(v) for vs in hist.values() for v in vs]


@pytest.mark.parametrize("grain", ["store_date", "store"])
def test_integration_with_a_run_time_before_some_updates(spark, small, grain):
    """NULL update times stand for the run time, which here is not later than every update."""
    run_ts = "2022-03-01 00:00:00"
    feeds = read_feeds(spark, small)
    fn = integrate.integrate_store_date if grain == "store_date" else integrate.integrate_store_grain
    sql = "WITH " + integrated_cte(run_ts, grain) + " SELECT * FROM integrated"
    assert_same_rows(fn(feeds, run_ts), duck(small), sql)
