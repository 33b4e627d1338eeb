"""Withdrawn files against a history made without them, and the drivers of sales against a plain fit."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from retail_marts.plans import drivers
from tests.conftest import rows


CONDITIONS = "store_id long, department_id long, store_weekly_sales decimal(18,2), " + ", ".join(
    f"{d} {'boolean' if d == 'is_holiday' else 'double'}" for d in drivers.DRIVERS
)


def invented(count=400, fixed=None):
    """Made-up sales that follow from made-up conditions; ``fixed`` drivers depend on the store alone."""
    draw = np.random.default_rng(5)
    made = []
    for i in range(count):
        store, department = i % 4, i % 3
        x = {d: float(draw.normal(store, 3)) for d in drivers.DRIVERS} | {"is_holiday": bool(draw.integers(2))}
        x |= {d: store / 3 for d in fixed or ()}
        x["markdown2"] = None if i % 5 == 0 else x["markdown2"]
        sales = 1000 * store + 50 * department + sum((k + 1) * (x[d] or 0) for k, d in enumerate(drivers.DRIVERS)) + draw.normal()
        made.append((store, department, round(sales, 2), *x.values()))
    return made


def plain_fit(made, names):
    """Coefficients with a column of ones for every store and department."""
    x = np.array([[float(r[3 + drivers.DRIVERS.index(d)] or 0) for d in names] for r in made])
    groups = sorted({r[:2] for r in made})
    ones = np.array([[float(r[:2] == g) for g in groups] for r in made])
    return np.linalg.lstsq(np.hstack([x, ones]), np.array([float(r[2]) for r in made]), rcond=None)[0][: len(names)]


def frame(spark, made):
    from decimal import Decimal

    return spark.createDataFrame([(*r[:2], None if r[2] is None else Decimal(str(r[2])), *r[3:]) for r in made], CONDITIONS)


@pytest.mark.parametrize("fixed", [[], ["cpi"]])
def test_drivers_equal_a_fit_with_constants(spark, fixed):
    made = invented(fixed=fixed)
    names = [d for d in drivers.DRIVERS if d not in fixed]
    unusable = [(0, 0, None, *made[0][3:]), (0, 0, 9.0, *made[0][3:5], 0.0, *made[0][6:])]
    found = {r.driver: r for r in drivers.sales_drivers(frame(spark, made + unusable)).collect()}
    assert list(found) == drivers.DRIVERS and {r.rows for r in found.values()} == {len(made)}
    assert [found[d].coefficient for d in names] == pytest.approx(plain_fit(made, names), rel=1e-6)
    assert all(found[d].coefficient is None and found[d].typical_change is None for d in fixed)


def test_dependent_drivers_and_no_rows_have_no_solution(spark):
    twice = [(*r[:8], r[7], *r[9:]) for r in invented()]  # markdown2 repeats markdown1
    for made in (twice, invented(8), []):
        found = drivers.sales_drivers(frame(spark, made)).collect()
        assert len(found) == 10 and {(r.coefficient, r.typical_change, r.rows) for r in found} == {(None, None, len(made))}
