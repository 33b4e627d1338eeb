"""CPI and correlation reports as plain SQL (DuckDB dialect), for the tests."""

from retail_marts.plans.integrate_sql import marts_cte

_M = marts_cte()
_PTS = "(SELECT cpi, store_weekly_sales, store_id, department_id, date_id FROM current_fact WHERE cpi IS NOT NULL AND store_weekly_sales IS NOT NULL)"

CPI_POINTS_SQL = _M + f"""
SELECT cpi, store_weekly_sales, store_id, department_id, date_id,
       row_number() OVER (ORDER BY cpi, store_id, department_id, date_id) AS position
FROM {_PTS} p
"""

# Bins from an explicit table of the 119 intervals [e_(b-1), e_b).
CPI_MEDIAN_LINE_SQL = _M + f"""
, pts AS (SELECT * FROM {_PTS} p),
rng AS (SELECT min(cpi) AS lo, max(cpi) AS hi FROM pts),
bins AS (
  SELECT CAST(b AS INT) AS bin,
         lo + ((b - 1) * (hi - lo)) / 119.0 AS e0,
         lo + (b * (hi - lo)) / 119.0 AS e1
  FROM rng, range(1, 120) t(b) WHERE hi > lo
)
SELECT bins.bin, bins.e1 AS cpi_edge, count(*) AS points, median(CAST(pts.store_weekly_sales AS DOUBLE)) AS median_sales
FROM pts JOIN bins ON pts.cpi >= bins.e0 AND pts.cpi < bins.e1, rng
WHERE pts.cpi < rng.hi
GROUP BY 1, 2 HAVING count(*) >= 3
"""

_IND = ["fuel_price", "cpi", "unemployment", "temperature"]


def _corr_select(keys: str) -> str:
    parts = []
    for x in _IND:
        both = f"{x} IS NOT NULL AND store_weekly_sales IS NOT NULL"
        xs = f"CASE WHEN {both} THEN {x} END"
        ys = f"CASE WHEN {both} THEN CAST(store_weekly_sales AS DOUBLE) END"
        parts.append(
            f"SELECT {keys}'{x}' AS indicator, "
            f"CASE WHEN count({xs}) >= 2 AND var_pop({xs}) > 0 AND var_pop({ys}) > 0 THEN corr({xs}, {ys}) END "
            f"AS correlation, count({xs}) AS pairs FROM current_fact"
            + (" GROUP BY store_id" if keys else "")
        )
    return "\nUNION ALL\n".join(parts)


INDICATOR_CORRELATION_SQL = _M + _corr_select("")
INDICATOR_CORRELATION_BY_STORE_SQL = _M + _corr_select("store_id, ")
