"""The reports written as plain SQL (DuckDB dialect) over the bronze tables.

Each constant is a full statement: the marts as CTEs, then the report.
"""

from retail_marts.plans.integrate_sql import marts_cte

_M = marts_cte()
_FD = "current_fact f JOIN date_dim dd ON f.date_id = dd.date_id"
_FS = "current_fact f JOIN store_dim sd ON f.store_id = sd.store_id AND f.department_id = sd.department_id"
_MONTH = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

SALES_BY_YEAR_SQL = _M + f"SELECT CAST(year(store_date) AS INT) AS year, sum(store_weekly_sales) AS sales FROM {_FD} GROUP BY 1"
SALES_BY_YEAR_STORE_GRAIN_SQL = marts_cte(grain="store") + (
    f"SELECT CAST(year(store_date) AS INT) AS year, sum(store_weekly_sales) AS sales FROM {_FD} GROUP BY 1"
)
SALES_BY_MONTH_SQL = _M + (
    f"SELECT CAST(month(store_date) AS INT) AS month, {_MONTH}[month(store_date)] AS month_name, "
    f"sum(store_weekly_sales) AS sales FROM {_FD} GROUP BY 1, 2"
)
SALES_BY_DAY_SQL = _M + f"SELECT CAST(day(store_date) AS INT) AS day, sum(store_weekly_sales) AS sales FROM {_FD} GROUP BY 1"
CALENDAR_ROLLUP_SQL = _M + f"""
SELECT 'year' AS level, CAST(year(store_date) AS INT) AS value, NULL AS month_name, sum(store_weekly_sales) AS sales
FROM {_FD} GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(store_date) AS INT), {_MONTH}[month(store_date)], sum(store_weekly_sales) FROM {_FD} GROUP BY 2, 3
UNION ALL
SELECT 'day', CAST(day(store_date) AS INT), NULL, sum(store_weekly_sales) FROM {_FD} GROUP BY 2
"""
SALES_BY_TYPE_STORE_SQL = _M + f"SELECT sd.store_type, f.store_id, sum(store_weekly_sales) AS sales FROM {_FS} GROUP BY 1, 2"
_TS = f"(SELECT sd.store_type, f.store_id, sum(store_weekly_sales) AS sales FROM {_FS} GROUP BY 1, 2)"
SALES_BY_TYPE_SQL = _M + (
    f"SELECT store_type, coalesce(sum(coalesce(sales, 0)), 0) AS sales FROM {_TS} t "
    "WHERE store_type IS NOT NULL GROUP BY 1"
)
STORE_COUNT_BY_TYPE_SQL = _M + (
    f"SELECT store_type, count(DISTINCT store_id) AS stores FROM {_TS} t WHERE store_type IS NOT NULL GROUP BY 1"
)
SALES_BY_TYPE_MONTH_SQL = _M + f"""
SELECT m.month, {_MONTH}[m.month] AS month_name, w.sales_a, w.sales_b, w.sales_c
FROM (SELECT CAST(range AS INT) AS month FROM range(1, 13)) m
LEFT JOIN (
  SELECT month(dd.store_date) AS month,
         sum(store_weekly_sales) FILTER (WHERE sd.store_type = 'A') AS sales_a,
         sum(store_weekly_sales) FILTER (WHERE sd.store_type = 'B') AS sales_b,
         sum(store_weekly_sales) FILTER (WHERE sd.store_type = 'C') AS sales_c
  FROM {_FS} JOIN date_dim dd ON f.date_id = dd.date_id
  GROUP BY 1) w ON w.month = m.month
"""
SALES_BY_SIZE_SQL = _M + "SELECT store_id, store_size, sum(store_weekly_sales) AS sales FROM current_fact GROUP BY 1, 2"
HOLIDAY_SPLIT_SQL = _M + f"""
SELECT store_id, non_holiday_sales, holiday_sales, total_sales,
       CAST(row_number() OVER (ORDER BY total_sales DESC, store_id) AS INT) AS rank
FROM (
  SELECT store_id, nh AS non_holiday_sales, h AS holiday_sales, coalesce(nh, 0) + coalesce(h, 0) AS total_sales
  FROM (
    SELECT f.store_id,
           CASE WHEN count(*) FILTER (WHERE NOT dd.is_holiday) > 0
                THEN coalesce(sum(store_weekly_sales) FILTER (WHERE NOT dd.is_holiday), 0) END AS nh,
           CASE WHEN count(*) FILTER (WHERE dd.is_holiday) > 0
                THEN coalesce(sum(store_weekly_sales) FILTER (WHERE dd.is_holiday), 0) END AS h
    FROM {_FD} WHERE dd.is_holiday IS NOT NULL GROUP BY 1))
"""
SALES_BY_TEMP_YEAR_SQL = _M + """
SELECT CAST(date_id // 10000 AS INT) AS year,
       CASE WHEN temperature < 0 THEN '< 0' WHEN temperature <= 20 THEN '0-20' WHEN temperature <= 40 THEN '20-40'
            WHEN temperature <= 60 THEN '40-60' ELSE '60+' END AS temp_bucket,
       sum(store_weekly_sales) AS sales
FROM fact GROUP BY 1, 2
"""
SALES_BY_DEPARTMENT_SQL = _M + "SELECT department_id, sum(store_weekly_sales) AS sales FROM current_fact GROUP BY 1"
_DEPT = "(SELECT department_id, sum(store_weekly_sales) AS sales FROM current_fact GROUP BY 1)"
TOP_DEPARTMENTS_SQL = _M + (
    f"SELECT department_id, sales, CAST(row_number() OVER (ORDER BY sales DESC, department_id) AS INT) AS rank "
    f"FROM {_DEPT} d WHERE department_id IS NOT NULL AND sales IS NOT NULL ORDER BY sales DESC, department_id LIMIT 5"
)
FIRST_DEPARTMENTS_SQL = _M + (
    f"SELECT department_id, sales, CAST(row_number() OVER (ORDER BY department_id) AS INT) AS position "
    f"FROM {_DEPT} d WHERE department_id IS NOT NULL ORDER BY department_id LIMIT 10"
)
SALES_GRAND_TOTAL_SQL = _M + "SELECT coalesce(sum(store_weekly_sales), 0) AS total_sales FROM current_fact"
_FUEL = f"(SELECT f.store_id, CAST(year(dd.store_date) AS INT) AS year, sum(fuel_price) AS fuel_price_sum FROM {_FD} GROUP BY 1, 2)"
FUEL_BY_STORE_YEAR_SQL = _M + f"SELECT * FROM {_FUEL} x"
FUEL_BY_STORE_YEAR_PER_STORE_DATE_SQL = _M + f"""
SELECT store_id, CAST(year(store_date) AS INT) AS year, sum(fuel_price) AS fuel_price_sum
FROM (SELECT DISTINCT f.store_id, f.date_id, dd.store_date, f.fuel_price FROM {_FD}) GROUP BY 1, 2
"""
FUEL_MATRIX_SQL = _M + f"""
SELECT store_id, year, false AS store_total, false AS year_total, fuel_price_sum FROM {_FUEL} a
UNION ALL SELECT store_id, NULL, false, true, sum(coalesce(fuel_price_sum, 0)) FROM {_FUEL} b GROUP BY 1
UNION ALL SELECT NULL, year, true, false, sum(coalesce(fuel_price_sum, 0)) FROM {_FUEL} c GROUP BY 2
UNION ALL SELECT NULL, NULL, true, true, coalesce(sum(coalesce(fuel_price_sum, 0)), 0) FROM {_FUEL} d
"""
FUEL_BY_YEAR_SQL = _M + f"""
SELECT year, false AS is_total, sum(coalesce(fuel_price_sum, 0)) AS fuel_price_sum FROM {_FUEL} a GROUP BY 1
UNION ALL SELECT NULL, true, coalesce(sum(coalesce(fuel_price_sum, 0)), 0) FROM {_FUEL} b
"""
_MD_ROWS = f"{_FS} JOIN date_dim dd ON f.date_id = dd.date_id"
_MD_SUMS = """CAST(year(store_date) AS INT) AS year, store_id,
       sum(markdown1) AS markdown1_sales, sum(markdown2) AS markdown2_sales, sum(markdown3) AS markdown3_sales,
       sum(markdown4) AS markdown4_sales, sum(markdown5) AS markdown5_sales,
       sum(coalesce(markdown1, 0) + coalesce(markdown2, 0) + coalesce(markdown3, 0) + coalesce(markdown4, 0)
           + coalesce(markdown5, 0)) AS total_markdown_all"""
_MDSY = f"(SELECT {_MD_SUMS} FROM (SELECT f.store_id, f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, dd.store_date FROM {_MD_ROWS}) GROUP BY 1, 2)"
MARKDOWN_BY_STORE_YEAR_SQL = _M + f"SELECT * FROM {_MDSY} x"
MARKDOWN_BY_STORE_YEAR_PER_STORE_DATE_SQL = _M + f"""
SELECT {_MD_SUMS}
FROM (SELECT DISTINCT f.store_id, f.date_id, dd.store_date, f.markdown1, f.markdown2, f.markdown3, f.markdown4,
             f.markdown5 FROM {_MD_ROWS}) GROUP BY 1, 2
"""
_MD5 = ", ".join(f"sum(coalesce(markdown{i}_sales, 0)) AS markdown{i}_sales" for i in range(1, 6))
_MD5T = ", ".join(f"coalesce(sum(coalesce(markdown{i}_sales, 0)), 0)" for i in range(1, 6))
MARKDOWN_BY_STORE_SQL = _M + f"""
SELECT store_id, false AS is_total, {_MD5} FROM {_MDSY} a GROUP BY 1
UNION ALL SELECT NULL, true, {_MD5T} FROM {_MDSY} b
"""
MARKDOWN_BY_YEAR_SQL = _M + f"SELECT year, {_MD5} FROM {_MDSY} a GROUP BY 1"
STORE_SALES_RANK_SQL = _M + f"""
SELECT store_id, store_type, store_size, sales,
       CAST(row_number() OVER (PARTITION BY store_type ORDER BY sales DESC, store_id) AS INT) AS type_rank
FROM (SELECT f.store_id, max(sd.store_type) AS store_type, max(sd.store_size) AS store_size,
             coalesce(sum(f.store_weekly_sales), 0) AS sales
      FROM {_FS} GROUP BY 1)
"""
FILTER_CHOICES_SQL = _M + f"""
SELECT DISTINCT 'year' AS choice, CAST(year(store_date) AS VARCHAR) AS value FROM {_FD}
UNION SELECT DISTINCT 'store_type', store_type FROM store_dim WHERE store_type IS NOT NULL
UNION SELECT DISTINCT 'store', CAST(store_id AS VARCHAR) FROM current_fact
"""
