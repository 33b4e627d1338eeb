"""Staging written as plain SQL (DuckDB dialect) over the bronze tables.

Used by the tests as an independent statement of what the staging jobs return.
"""

LATEST_ORDER = "update_dts DESC NULLS FIRST, insert_dts DESC, source_file_name DESC, source_file_row_number DESC"

STAGE_STORE_SQL = f"""
SELECT store_id,
       upper(trim(store_type)) AS store_type,
       CASE WHEN regexp_full_match(trim(store_size), '[+-]?[0-9]+') THEN TRY_CAST(trim(store_size) AS INTEGER) END
           AS store_size,
       insert_dts, update_dts, source_file_name, source_file_row_number
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY {LATEST_ORDER}) AS rn FROM store_master)
WHERE rn = 1
"""

STAGE_DEPARTMENT_SQL = f"""
SELECT store_id, department_id, CAST(department_date AS DATE) AS date, weekly_sales, is_holiday,
       insert_dts, update_dts, source_file_name, source_file_row_number
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, department_id, department_date ORDER BY {LATEST_ORDER}) AS rn
      FROM department_week)
WHERE rn = 1
"""

NUM = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {NUM}) THEN CAST(trim({c}) AS DOUBLE) END"


def _ok(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), {NUM}), false)"


STAGE_FACT_SQL = f"""
SELECT store_id, CAST(fact_date AS DATE) AS fact_date,
       {_num('temperature')} AS temperature, {_num('fuel_price')} AS fuel_price,
       {_num('markdown1')} AS markdown1, {_num('markdown2')} AS markdown2, {_num('markdown3')} AS markdown3,
       {_num('markdown4')} AS markdown4, {_num('markdown5')} AS markdown5,
       {_num('cpi')} AS cpi, {_num('unemployment')} AS unemployment,
       is_holiday, insert_dts, update_dts, source_file_name, source_file_row_number
FROM store_week
WHERE {_ok('temperature')} AND {_ok('fuel_price')}
"""

REJECT_FACT_ROWS_SQL = f"""
SELECT store_id, CAST(fact_date AS DATE) AS fact_date, temperature, fuel_price, source_file_name,
       source_file_row_number,
       CASE WHEN NOT {_ok('temperature')} AND NOT {_ok('fuel_price')} THEN 'temperature,fuel_price'
            WHEN NOT {_ok('temperature')} THEN 'temperature' ELSE 'fuel_price' END AS reason
FROM store_week
WHERE NOT ({_ok('temperature')} AND {_ok('fuel_price')})
"""
