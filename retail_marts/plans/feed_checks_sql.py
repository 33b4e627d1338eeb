"""Feed checks and landing routing as plain SQL (DuckDB dialect), for the tests."""

ROUTE_LANDED_FILES_SQL = """
SELECT file_path, file_name, file_bytes, landed_at, folder,
       CASE WHEN folder IS NOT NULL THEN folder || '/' || split_part(file_name, '.', 1) || '_2030-01-01-00-00-00.csv' END
           AS landing_key,
       CASE WHEN folder IS NOT NULL THEN 'routed' ELSE 'skipped' END AS status
FROM (SELECT *, CASE file_name WHEN 'stores.csv' THEN 'stores' WHEN 'fact.csv' THEN 'fact'
                               WHEN 'department.csv' THEN 'department' END AS folder
      FROM (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM landed_files))
"""

_FEEDS = [("department", "department_week"), ("fact", "store_week"), ("stores", "store_master")]


def _per_feed(tmpl: str) -> str:
    return "\nUNION ALL\n".join(tmpl.format(feed=f, table=t) for f, t in _FEEDS)


BRONZE_FILE_MANIFEST_SQL = _per_feed("""
SELECT '{feed}' AS feed, source_file_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x.source_file_name IS NOT DISTINCT FROM t.source_file_name)) AS distinct_rows,
       min(insert_dts) AS first_insert_dts, max(insert_dts) AS last_insert_dts,
       min(update_dts) AS min_update_dts, max(update_dts) AS max_update_dts,
       count(*) FILTER (WHERE update_dts IS NULL) AS null_update_rows
FROM {table} t GROUP BY source_file_name""")

DUPLICATE_DELIVERIES_SQL = _per_feed("""
SELECT '{feed}' AS feed, source_file_name, source_file_row_number, count(*) AS copies,
       count(DISTINCT t) AS variants
FROM {table} t GROUP BY source_file_name, source_file_row_number HAVING count(*) > 1""")

LATE_RESTATEMENTS_SQL = """
SELECT DISTINCT a.store_id, a.department_id, a.department_date, a.weekly_sales, a.insert_dts, a.update_dts,
       a.source_file_name, a.source_file_row_number, h.held AS held_update_dts
FROM department_week a
JOIN LATERAL (SELECT max(b.update_dts) AS held FROM department_week b
              WHERE b.store_id = a.store_id AND b.department_id = a.department_id
                AND b.department_date = a.department_date AND b.insert_dts < a.insert_dts) h ON true
WHERE a.update_dts IS NOT NULL AND a.update_dts < h.held
"""

CONFLICTING_HOLIDAY_DATES_SQL = """
SELECT fact_date, count(*) FILTER (WHERE is_holiday) AS holiday_rows, count(*) FILTER (WHERE NOT is_holiday) AS other_rows,
       count(DISTINCT store_id) FILTER (WHERE is_holiday) AS holiday_stores,
       count(DISTINCT store_id) FILTER (WHERE NOT is_holiday) AS other_stores
FROM store_week
WHERE coalesce(regexp_full_match(trim(temperature), '[+-]?[0-9]+(\\.[0-9]+)?'), false)
  AND coalesce(regexp_full_match(trim(fuel_price), '[+-]?[0-9]+(\\.[0-9]+)?'), false)
  AND is_holiday IS NOT NULL
GROUP BY fact_date
HAVING count(*) FILTER (WHERE is_holiday) > 0 AND count(*) FILTER (WHERE NOT is_holiday) > 0
"""

ORPHAN_STORE_IDS_SQL = """
SELECT s.store_id, coalesce(d.n, 0) AS department_rows, coalesce(f.n, 0) AS fact_rows
FROM (SELECT store_id FROM department_week UNION SELECT store_id FROM store_week) s
LEFT JOIN (SELECT store_id, count(*) AS n FROM department_week GROUP BY 1) d ON d.store_id = s.store_id
LEFT JOIN (SELECT store_id, count(*) AS n FROM store_week GROUP BY 1) f ON f.store_id = s.store_id
WHERE s.store_id NOT IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)
"""


def _unknown_update_keys_sql() -> str:
    from retail_marts.plans.integrate_sql import integrated_cte

    return "WITH " + integrated_cte() + """
SELECT unique_key, store_id, department_id, date_id,
       concat_ws(',',
         CASE WHEN fact_update_dts IS NULL THEN 'fact' END,
         CASE WHEN dept_update_dts IS NULL THEN 'department' END,
         CASE WHEN store_insert_dts IS NOT NULL AND store_update_dts IS NULL THEN 'store' END,
         CASE WHEN store_insert_dts IS NULL THEN 'store_missing' END) AS missing
FROM integrated
WHERE unique_key IS NOT NULL AND record_last_updated_ts = TIMESTAMP '2030-01-01 00:00:00'
"""


UNKNOWN_UPDATE_KEYS_SQL = _unknown_update_keys_sql()
