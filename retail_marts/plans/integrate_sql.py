"""Integration and marts written as plain SQL (DuckDB dialect), as CTE prefixes.

``marts_cte(run_ts, grain)`` yields ``WITH ... `` defining stg_store,
stg_department, stg_fact, integrated, fact, date_dim and store_dim, so a
report's SQL can be appended.  The store grain is written as the plain
store-only join (large, but direct).
"""

from retail_marts.plans.staging_sql import STAGE_DEPARTMENT_SQL, STAGE_FACT_SQL, STAGE_STORE_SQL

DEFAULT_RUN_TS = "2030-01-01 00:00:00"

_CAND_COLUMNS = """
    f.store_id, d.department_id,
    CAST(strftime(f.fact_date, '%Y%m%d') AS INTEGER) AS date_id,
    CAST(f.store_id AS VARCHAR) || '-' || CAST(d.department_id AS VARCHAR) || '-' || strftime(f.fact_date, '%Y%m%d')
        AS unique_key,
    f.fact_date, d.weekly_sales, s.store_type, s.store_size,
    f.temperature, f.fuel_price, f.cpi, coalesce(f.unemployment, 0.0) AS unemployment,
    f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.is_holiday,
    f.insert_dts AS fact_insert_dts, f.update_dts AS fact_update_dts,
    d.insert_dts AS dept_insert_dts, d.update_dts AS dept_update_dts,
    s.insert_dts AS store_insert_dts, s.update_dts AS store_update_dts,
    CASE WHEN f.update_dts IS NULL OR d.update_dts IS NULL OR s.store_id IS NULL OR s.update_dts IS NULL
         THEN TIMESTAMP '{run_ts}' ELSE greatest(f.update_dts, d.update_dts, s.update_dts) END
        AS record_last_updated_ts,
    f.source_file_name AS f_file, f.source_file_row_number AS f_row,
    d.date AS d_date, d.source_file_name AS d_file, d.source_file_row_number AS d_row
"""

_INTEGRATED_COLUMNS = """store_id, department_id, date_id, unique_key, fact_date, weekly_sales, store_type,
    store_size, temperature, fuel_price, cpi, unemployment, markdown1, markdown2, markdown3, markdown4, markdown5,
    is_holiday, fact_insert_dts, fact_update_dts, dept_insert_dts, dept_update_dts, store_insert_dts,
    store_update_dts, record_last_updated_ts"""


def integrated_cte(run_ts: str = DEFAULT_RUN_TS, grain: str = "store_date") -> str:
    if grain == "store_date":
        on = "d.store_id = f.store_id AND d.date = f.fact_date"
        order = "record_last_updated_ts DESC, fact_update_dts DESC NULLS FIRST, f_file DESC, f_row DESC"
    else:
        on = "d.store_id = f.store_id"
        order = ("record_last_updated_ts DESC, fact_update_dts DESC NULLS FIRST, f_file DESC, f_row DESC, "
                 "dept_update_dts DESC NULLS FIRST, d_date DESC, d_file DESC, d_row DESC, weekly_sales DESC")
    cols = _CAND_COLUMNS.format(run_ts=run_ts)
    return f"""
stg_store AS ({STAGE_STORE_SQL}),
stg_department AS ({STAGE_DEPARTMENT_SQL}),
stg_fact AS ({STAGE_FACT_SQL}),
candidates AS (
  SELECT {cols}
  FROM stg_fact f
  LEFT JOIN stg_department d ON {on}
  LEFT JOIN stg_store s ON s.store_id = f.store_id
),
integrated AS (
  SELECT {_INTEGRATED_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, department_id, date_id ORDER BY {order}) AS rn
    FROM candidates) WHERE rn = 1
)"""


def marts_cte(run_ts: str = DEFAULT_RUN_TS, grain: str = "store_date") -> str:
    return "WITH " + integrated_cte(run_ts, grain) + f""",
fact AS (
  SELECT store_id, department_id, date_id, store_size, weekly_sales AS store_weekly_sales, fuel_price,
         temperature, unemployment, cpi, markdown1, markdown2, markdown3, markdown4, markdown5,
         record_last_updated_ts AS vrsn_start_date, CAST(NULL AS TIMESTAMP) AS vrsn_end_date,
         fact_insert_dts AS insert_date, fact_update_dts AS update_date
  FROM integrated WHERE unique_key IS NOT NULL
),
date_dim AS (
  SELECT DISTINCT date_id, fact_date AS store_date, is_holiday,
         TIMESTAMP '{run_ts}' AS insert_date, TIMESTAMP '{run_ts}' AS update_date
  FROM integrated
),
store_dim AS (
  SELECT store_id, department_id, max(store_type) AS store_type, max(store_size) AS store_size,
         TIMESTAMP '{run_ts}' AS insert_date, TIMESTAMP '{run_ts}' AS update_date
  FROM integrated GROUP BY store_id, department_id
),
current_fact AS (SELECT * FROM fact WHERE vrsn_end_date IS NULL)
"""


INTEGRATE_STORE_DATE_SQL = "WITH " + integrated_cte() + " SELECT * FROM integrated"
INTEGRATE_STORE_GRAIN_SQL = "WITH " + integrated_cte(grain="store") + " SELECT * FROM integrated"
BUILD_FACT_TABLE_SQL = marts_cte() + " SELECT * FROM fact"
BUILD_DATE_DIM_SQL = marts_cte() + " SELECT * FROM date_dim"
BUILD_STORE_DIM_SQL = marts_cte() + " SELECT * FROM store_dim"
SNAPSHOT_FIRST_LOAD_SQL = "WITH " + integrated_cte() + """
SELECT unique_key, store_id, department_id, date_id, fact_date, store_type, store_size,
       weekly_sales AS store_weekly_sales, fuel_price, temperature, unemployment, cpi,
       markdown1, markdown2, markdown3, markdown4, markdown5, is_holiday,
       fact_insert_dts AS insert_date, fact_update_dts AS update_date, record_last_updated_ts,
       record_last_updated_ts AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM integrated WHERE unique_key IS NOT NULL"""
