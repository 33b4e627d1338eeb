"""Integrated rows brought up to date, against integrating everything again."""

from __future__ import annotations

import pytest
from retail_marts.plans.integrate import integrate_store_date
from retail_marts.plans.reintegration import reintegrate
from retail_marts.session import stored
from retail_marts.sources.tables import read_feeds
from tests.conftest import rows


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("since, run_ts", [("2022-03-05 02:00:00", "2022-06-30"), ("2021-02-01", "2030-01-01")])
def test_same_rows_as_a_full_run(spark, request, which, since, run_ts):
    feeds = read_feeds(spark, request.getfixturevalue(which))
    before = stored(integrate_store_date(feeds.up_to(since), since), "before")
    whole = integrate_store_date(feeds.up_to(run_ts), run_ts)
    assert rows(reintegrate(before, feeds, since, run_ts).collect()) == rows(whole.collect())
