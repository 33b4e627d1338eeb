"""Shared fixtures: one local Spark session, the test-table folder, DuckDB comparison helpers."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from retail_marts.session import local_session

TABLES = ["department_week", "store_week", "store_master", "landed_files"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test tables")
    return path


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="retail_marts_tests", cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rm-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Numbers as floats, so that both engines' types compare."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def rows(records) -> list[tuple]:
    """Rows in a fixed order, doubles last in it: their last digits depend on the order of addition."""
    out = [tuple(_plain(x) for x in r) for r in records]
    rank = lambda x: (x is None, str(type(x)), x if x is not None else 0)
    rough = lambda x: float(f"{x:.9g}")
    return sorted(out, key=lambda r: ([rank(x) for x in r if not isinstance(x, float)], [rough(x) for x in r if isinstance(x, float)]))


def assert_same_rows(df, con, sql):
    got = rows(df.collect())
    exp = rows(con.sql(sql).fetchall())
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for one, other in zip(got, exp):
        assert len(one) == len(other)
        for a, b in zip(one, other):
            assert a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (one, other)
