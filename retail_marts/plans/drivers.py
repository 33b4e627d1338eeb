"""How much each condition moves weekly sales while the others stay the same.

One least-squares fit over all rows, with a constant of its own for every store and
department.  Such constants drop out when each value is taken as its distance from the
mean of its store and department, so Spark only has to add up products of distances: one
row of sums, whatever the number of stores and departments, from which ten equations follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKDOWNS = [f"markdown{i}" for i in range(1, 6)]
DRIVERS = ["fuel_price", "temperature", "unemployment", "cpi", *MARKDOWNS, "is_holiday"]
SALES = "store_weekly_sales"
# Drivers count as dependent on each other if a mix of them keeps less than this share of its variance.
DEPENDENT = 1e-10


def _distances(versions: DataFrame) -> DataFrame:
    """Sales and drivers of the rows with known figures, each as its distance from the mean of its store and department."""
    known = versions.filter(F.col(SALES).isNotNull() & F.col("cpi").isNotNull() & F.col("is_holiday").isNotNull())
    known = known.filter(F.col("unemployment") != 0).select(
        "store_id", "department_id", *[F.col(c).cast("int").cast("double").alias(c) if c == "is_holiday" else F.col(c).cast("double").alias(c)
                                       for c in (SALES, *DRIVERS)]
    ).fillna(0.0, MARKDOWNS)
    group = Window.partitionBy("store_id", "department_id")
    # Counted from the least value, a driver that never varies is exactly zero.
    raised = known.select("store_id", "department_id", *[(F.col(c) - F.min(c).over(group)).alias(c) for c in (SALES, *DRIVERS)])
    return raised.select(*[(F.col(c) - F.avg(c).over(group)).alias(c) for c in (SALES, *DRIVERS)])


def sales_drivers(versions: DataFrame) -> DataFrame:
    """driver, coefficient, typical_change and rows: one row per driver.

    ``coefficient`` is the change in sales per unit of the driver, ``typical_change`` that for
    a usual distance (root mean square) of the driver from its mean.  Both are NULL for a
    driver that never varies within a store and department, and for all drivers if those that
    vary depend on each other, so that no single solution exists.
    """
    names = [SALES, *DRIVERS]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = _distances(versions).agg(F.count(F.lit(1)), *[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).first()
    count, products = sums[0], np.zeros((len(names), len(names)))
    for (i, j), total in zip(pairs, sums[1:]):
        products[i, j] = products[j, i] = total or 0.0

    varies = np.flatnonzero(np.diag(products)[1:] > 0) + 1
    spread = np.sqrt(np.diag(products)[varies])
    found = {}
    if len(varies):
        alike = products[np.ix_(varies, varies)] / np.outer(spread, spread)
        if np.linalg.eigvalsh(alike)[0] > DEPENDENT:
            change = np.linalg.solve(alike, products[varies, 0] / spread)
            for i, per_spread, size in zip(varies, change, spread):
                found[names[i]] = (float(per_spread / size), float(per_spread / np.sqrt(count)))
    rows = [(name, *found.get(name, (None, None)), count) for name in DRIVERS]
    return versions.sparkSession.createDataFrame(rows, "driver string, coefficient double, typical_change double, rows long")
