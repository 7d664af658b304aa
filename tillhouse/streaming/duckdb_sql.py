"""DuckDB reference queries for each stream's expected output after all input is processed."""

from tillhouse.functions.duckdb_sql import ORDERS, PRODUCTS, cents, day, to_dollars
from tillhouse.models.duckdb_sql import (
    CUSTOMER_VERSIONS,
    SALES_FACT,
    TRACKED_COLUMNS_SQL,
)

UPSERTED_FACT = f"""
SELECT order_item_id, order_id, user_id, product_id, category, order_date, order_status, quantity,
       final_price_local, final_price_usd
FROM ({SALES_FACT})"""

ORDER_LINE_PAIRS = """
SELECT order_item_id, l.ingestion_ts AS line_ts, o.ingestion_ts AS order_ts, order_id, user_id,
       order_status, product_id, final_price
FROM (SELECT DISTINCT * FROM raw_order_items) l JOIN (SELECT DISTINCT * FROM raw_orders) o USING (order_id)
WHERE abs(epoch_us(l.ingestion_ts) - epoch_us(o.ingestion_ts)) <= 48 * 3600000000"""

DAILY_CURRENCY_SALES = f"""
SELECT {day("order_date")} AS sale_date, coalesce(currency, 'Unknown') AS currency, count(*) AS total_orders,
       count(*) FILTER (order_status = 'returned') AS returned_orders,
       {to_dollars(f"coalesce(sum({cents('total_amount_usd')}), 0)")} AS total_amount_usd
FROM {ORDERS} WHERE order_date IS NOT NULL GROUP BY 1, 2"""

HOURLY_ORDERS = f"""
WITH placed AS (
    SELECT *, epoch_us(ingestion_ts) - epoch_us(order_date) > 72 * 3600000000 AS is_late
    FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_ts) = 1)
SELECT to_timestamp(floor(epoch(order_date) / 3600) * 3600) AS window_start,
       count(*) FILTER (NOT is_late) AS on_time_orders, count(*) FILTER (is_late) AS late_orders,
       {to_dollars(f"coalesce(sum({cents('total_amount_usd')}) FILTER (NOT is_late), 0)")} AS on_time_usd
FROM placed WHERE order_date IS NOT NULL GROUP BY 1"""

DISTINCT_LINE_DELIVERIES = "SELECT DISTINCT * FROM raw_order_items"

ORDER_STATUS_CHANGES = f"""
SELECT order_id, ingestion_ts AS changed_at, lag(order_status) OVER by_time AS from_status, order_status AS to_status,
       total_amount_usd,
       CAST({day("ingestion_ts")} - {day("min(ingestion_ts) OVER by_time")} AS INTEGER) AS days_since_first
FROM (SELECT DISTINCT * FROM raw_orders)
WINDOW by_time AS (PARTITION BY order_id ORDER BY ingestion_ts)
QUALIFY row_number() OVER by_time > 1 AND from_status IS DISTINCT FROM to_status"""

CUSTOMER_HISTORY = f"SELECT user_id, valid_from, valid_to, close_reason, {TRACKED_COLUMNS_SQL} FROM ({CUSTOMER_VERSIONS})"

LINE_QUALITY_LOG = f"""
SELECT ingestion_ts, count(*) AS total_rows, count(*) FILTER (null_reference) AS null_references,
       count(*) FILTER (bad_quantity) AS bad_quantities, count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (unknown_product) AS unknown_products,
       count(*) FILTER (null_reference OR bad_quantity OR bad_amount OR unknown_product) AS failing_rows
FROM (SELECT ingestion_ts, order_id IS NULL OR product_id IS NULL AS null_reference,
             coalesce(quantity, 0) <= 0 AS bad_quantity, final_price <= 0 AS bad_amount,
             product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM {PRODUCTS}) AS unknown_product
      FROM raw_order_items)
GROUP BY ingestion_ts"""
