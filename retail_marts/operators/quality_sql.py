"""The thirteen mart checks as plain SQL (DuckDB dialect) over the bronze tables, for the tests."""

from retail_marts.plans.integrate_sql import marts_cte


def _check(check: str, table: str, cols: str, failures_sql: str) -> str:
    return f"SELECT '{check}' AS \"check\", '{table}' AS table_name, '{cols}' AS column_list, " \
           f"CAST(({failures_sql}) AS BIGINT) AS failures"


_CHECKS = [
    _check("not_null", "date_dim", "date_id", "SELECT count(*) FROM date_dim WHERE date_id IS NULL"),
    _check("unique", "date_dim", "date_id",
           "SELECT count(*) FROM (SELECT date_id FROM date_dim GROUP BY date_id HAVING count(*) > 1)"),
    _check("not_null", "store_dim", "store_id", "SELECT count(*) FROM store_dim WHERE store_id IS NULL"),
    _check("not_null", "store_dim", "department_id", "SELECT count(*) FROM store_dim WHERE department_id IS NULL"),
    _check("unique_combination", "store_dim", "store_id,department_id",
           "SELECT count(*) FROM (SELECT 1 FROM store_dim GROUP BY store_id, department_id HAVING count(*) > 1)"),
    _check("not_null", "fact", "store_id", "SELECT count(*) FROM fact WHERE store_id IS NULL"),
    _check("relationships", "fact", "store_id",
           "SELECT count(*) FROM fact f WHERE f.store_id IS NOT NULL "
           "AND NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = f.store_id)"),
    _check("not_null", "fact", "date_id", "SELECT count(*) FROM fact WHERE date_id IS NULL"),
    _check("relationships", "fact", "date_id",
           "SELECT count(*) FROM fact f WHERE f.date_id IS NOT NULL "
           "AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_id = f.date_id)"),
    _check("not_null", "fact", "vrsn_start_date", "SELECT count(*) FROM fact WHERE vrsn_start_date IS NULL"),
    _check("unique_combination", "fact", "store_id,department_id,date_id,vrsn_start_date",
           "SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY store_id, department_id, date_id, vrsn_start_date "
           "HAVING count(*) > 1)"),
    _check("one_open_version", "fact", "store_id,department_id,date_id",
           "SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY store_id, department_id, date_id "
           "HAVING count(*) FILTER (WHERE vrsn_end_date IS NULL) <> 1)"),
    _check("no_overlap", "fact", "store_id,department_id,date_id",
           "SELECT count(*) FROM (SELECT vrsn_start_date, "
           "lag(vrsn_end_date) OVER w AS prev_end, row_number() OVER w AS rn FROM fact "
           "WINDOW w AS (PARTITION BY store_id, department_id, date_id ORDER BY vrsn_start_date, vrsn_end_date NULLS LAST)) "
           "WHERE rn > 1 AND (prev_end IS NULL OR vrsn_start_date < prev_end)"),
]

QUALITY_REPORT_SQL = marts_cte() + "SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(_CHECKS) + ")"
