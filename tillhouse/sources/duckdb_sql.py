"""DuckDB SQL equivalents of the source jobs that do not depend on JSON parsing."""

from tillhouse.functions.duckdb_sql import PRODUCTS, USERS, cents, day, to_dollars

RETENTION_REPORT = """
SELECT entity, dt, CAST(DATE '2026-03-06' - dt AS INTEGER) AS age_days,
       if(age_days > 30, 'deleted', 'kept') AS action,
       count(*) AS lines_before, if(age_days > 30, 0, count(*)) AS lines_after
FROM landing_lines GROUP BY entity, dt"""

REPAIRED_DAYS = f"""
SELECT dt, CAST(sum(copies) AS BIGINT) AS rows_before,
       CAST(if(rewritten, count(*), sum(copies)) AS BIGINT) AS rows_after, rewritten
FROM (
    SELECT *, {day("ingestion_ts")} AS dt, dt BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AS rewritten
    FROM (SELECT *, count(*) AS copies FROM raw_order_items GROUP BY ALL))
GROUP BY dt, rewritten"""

FIRST_PAGES = f"""
SELECT entity, id, CAST(row_number() OVER (PARTITION BY entity ORDER BY id) AS INTEGER) AS position, name
FROM (SELECT 'users' AS entity, id, username AS name FROM {USERS}
      UNION ALL SELECT 'products', id, title FROM {PRODUCTS})
QUALIFY position <= 100"""

MONTHLY_LOADS = f"""
SELECT strftime({day("ingestion_ts")}, '%Y-%m') AS year_month, count(DISTINCT ingestion_ts) AS loads,
       count(*) AS row_count, count(DISTINCT order_item_id) AS distinct_lines,
       {to_dollars(f"coalesce(sum({cents('final_price')}), 0)")} AS total_amount
FROM raw_order_items GROUP BY year_month"""
