"""DuckDB SQL equivalents of the silver and gold models."""

from tillhouse.functions.duckdb_sql import (
    ORDERS,
    PRODUCTS,
    SALES_MEASURES,
    before,
    categorised_sales,
    latest_snapshot,
    day,
    to_dollars,
    newest,
    sales,
)

DECEMBER, JANUARY = "2025-12-01", "2026-01-01"
TRACKED_COLUMNS_SQL = (
    "first_name, last_name, email, phone, gender, age, birth_date, role"
)

STAGED_ORDERS = "SELECT * FROM raw_orders"

STAGED_ORDER_ITEMS = "SELECT * FROM raw_order_items"

STAGED_USERS = f"""
SELECT id AS user_id, firstname AS first_name, lastname AS last_name, email, phone, gender, age,
       birthdate AS birth_date, role, source, ingestion_ts
FROM {newest("user_extracts")}"""

STAGED_PRODUCTS = f"""
SELECT id AS product_id, title, category, brand, price, discountpercentage AS discount_percentage,
       rating, stock, source, ingestion_ts
FROM {newest("product_extracts")}"""

USER_EXTRACT_ROWS = """
SELECT DISTINCT id AS user_id, dense_rank() OVER (ORDER BY ingestion_ts) AS extract_number,
       firstname AS first_name, lastname AS last_name, email, phone, gender, age,
       birthdate AS birth_date, role
FROM user_extracts"""

USER_EXTRACT_TIMES = """
SELECT DISTINCT dense_rank() OVER (ORDER BY ingestion_ts) AS extract_number, ingestion_ts FROM user_extracts"""

# Gaps and islands: extract_number - row_number() is constant for identical rows in consecutive extracts.
CUSTOMER_VERSIONS = f"""
WITH seen AS ({USER_EXTRACT_ROWS}), times AS ({USER_EXTRACT_TIMES}),
islands AS (
    SELECT *, extract_number - row_number() OVER (PARTITION BY user_id, {TRACKED_COLUMNS_SQL} ORDER BY extract_number) AS island
    FROM seen),
runs AS (
    SELECT user_id, {TRACKED_COLUMNS_SQL}, min(extract_number) AS opened, max(extract_number) + 1 AS closed
    FROM islands GROUP BY user_id, {TRACKED_COLUMNS_SQL}, island)
SELECT 1000000 + row_number() OVER (ORDER BY opened, user_id) AS customer_key, user_id,
       md5(user_id || '-' || epoch_us(opening.ingestion_ts)) AS scd_id,
       opening.ingestion_ts AS valid_from, closing.ingestion_ts AS valid_to,
       CASE WHEN EXISTS (FROM seen WHERE seen.user_id = runs.user_id AND seen.extract_number = closed) THEN 'changed'
            WHEN closing.ingestion_ts IS NOT NULL THEN 'deleted' END AS close_reason,
       {TRACKED_COLUMNS_SQL}
FROM runs JOIN times opening ON opening.extract_number = opened
LEFT JOIN times closing ON closing.extract_number = closed"""

CUSTOMER_SNAPSHOT = f"SELECT user_id, valid_from, valid_to, scd_id, {TRACKED_COLUMNS_SQL} FROM ({CUSTOMER_VERSIONS})"

_DIMENSION_COLUMNS = f"""customer_key, user_id, scd_id, valid_from,
    coalesce({day("v.valid_to")}, DATE '9999-12-31') AS valid_to, v.valid_to IS NULL AS is_current, {TRACKED_COLUMNS_SQL}"""

CUSTOMER_DIMENSION = f"SELECT {_DIMENSION_COLUMNS} FROM ({CUSTOMER_VERSIONS}) v"

CUSTOMER_DIMENSION_WITH_ACTIONS = f"""
SELECT {_DIMENSION_COLUMNS},
       CASE WHEN {day("valid_from")} >= DATE '{JANUARY}' THEN 'inserted'
            WHEN {day("v.valid_to")} >= DATE '{JANUARY}' THEN 'closed' ELSE 'kept' END AS action
FROM ({CUSTOMER_VERSIONS}) v"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in sorted(TRACKED_COLUMNS_SQL.split(", "))
)

CUSTOMER_CHANGES = f"""
WITH seen AS ({USER_EXTRACT_ROWS}),
compared AS (
    SELECT coalesce(later.user_id, earlier.user_id) AS user_id,
           coalesce(later.extract_number, earlier.extract_number + 1) AS extract_number,
           CASE WHEN earlier.user_id IS NULL THEN 'insert' WHEN later.user_id IS NULL THEN 'delete'
                ELSE 'update' END AS change_type,
           [name FOR name IN [{_CHANGED_COLUMN_EXPRS}] IF name IS NOT NULL] AS differing
    FROM seen later FULL JOIN seen earlier
      ON later.user_id = earlier.user_id AND later.extract_number = earlier.extract_number + 1)
SELECT user_id, ingestion_ts AS extract_ts, change_type,
       CASE WHEN change_type = 'update' THEN differing ELSE [] END AS changed_columns
FROM compared JOIN ({USER_EXTRACT_TIMES}) USING (extract_number)
WHERE change_type <> 'update' OR len(differing) > 0"""

PRODUCT_SNAPSHOT = """
WITH starts AS (
    FROM (SELECT DISTINCT id, ingestion_ts, title, category, brand, price FROM product_extracts)
    QUALIFY [title, category, brand, CAST(price AS VARCHAR)] IS DISTINCT FROM
            lag([title, category, brand, CAST(price AS VARCHAR)]) OVER (PARTITION BY id ORDER BY ingestion_ts))
SELECT id AS product_id, ingestion_ts AS valid_from, lead(ingestion_ts) OVER by_time AS valid_to,
       CAST(row_number() OVER by_time AS INTEGER) AS version_num, title, category, brand, price
FROM starts WINDOW by_time AS (PARTITION BY id ORDER BY ingestion_ts)"""

PRODUCT_DIMENSION = f"""
SELECT id AS product_id, md5(CAST(id AS VARCHAR)) AS product_key, title, category, brand, price,
       discountpercentage AS discount_percentage, rating, stock
FROM {PRODUCTS}"""

DATE_DIMENSION = f"""
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year_num, CAST(month(date_day) AS INTEGER) AS month_num,
       CAST(day(date_day) AS INTEGER) AS day_of_month, dayname(date_day) AS day_of_week_name,
       CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week_num, strftime(date_day, '%Y-%m') AS year_month
FROM (SELECT DISTINCT {day("order_date")} AS date_day FROM raw_orders)"""

ORDER_PRODUCT_KEYS = """
SELECT order_id, product_id,
       md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(CAST(product_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS surrogate_key,
       count(DISTINCT order_item_id) AS line_count
FROM raw_order_items GROUP BY order_id, product_id"""

SALES_FACT = f"""
SELECT order_item_id, order_id, s.user_id, c.customer_key, product_id, md5(CAST(p.id AS VARCHAR)) AS product_key,
       p.category, order_date, order_status, currency, quantity, unit_price, discount_pct,
       final_price AS final_price_local, {to_dollars("usd")} AS final_price_usd, s.ingestion_ts
FROM {sales()} s
LEFT JOIN (FROM ({CUSTOMER_VERSIONS}) WHERE valid_to IS NULL) c ON c.user_id = s.user_id
LEFT JOIN {PRODUCTS} p ON p.id = s.product_id"""


def sales_with_product(cutoff: str | None) -> str:
    return f"""
    SELECT s.*, md5(CAST(p.id AS VARCHAR)) AS product_key, p.category
    FROM {sales(cutoff)} s LEFT JOIN {latest_snapshot(before("product_extracts", cutoff))} p ON p.id = s.product_id"""


HIGH_WATER_MARK_ROWS = f"""
WITH first_run AS ({sales_with_product(JANUARY)}),
second_run AS (
    FROM ({sales_with_product(None)})
    WHERE coalesce(least(ingestion_ts, line_ts) > (SELECT max(ingestion_ts) FROM first_run), true))
FROM first_run WHERE order_item_id NOT IN (SELECT order_item_id FROM second_run)
UNION ALL
SELECT s.* REPLACE (CASE WHEN f.order_item_id IS NULL THEN s.product_key ELSE f.product_key END AS product_key)
FROM second_run s LEFT JOIN first_run f ON f.order_item_id = s.order_item_id"""

HIGH_WATER_MARK_FACT = f"""
SELECT order_item_id, order_id, user_id, product_id, product_key, category, order_date, order_status, quantity,
       {to_dollars("usd")} AS final_price_usd, ingestion_ts
FROM ({HIGH_WATER_MARK_ROWS})"""

SALES_WITH_LAST_RUN = f"""
WITH arrivals AS (
    SELECT order_id, {day("max(ingestion_ts)")} AS newest
    FROM (SELECT order_id, ingestion_ts FROM raw_orders UNION ALL SELECT order_id, ingestion_ts FROM raw_order_items)
    GROUP BY order_id)
SELECT order_item_id, order_id, user_id, product_id, order_date, order_status, quantity,
       final_price AS final_price_local, {to_dollars("usd")} AS final_price_usd,
       CASE WHEN newest < DATE '{DECEMBER}' THEN 1 WHEN newest < DATE '{JANUARY}' THEN 2 ELSE 3 END AS last_run
FROM {sales()} JOIN arrivals USING (order_id)"""

POINT_IN_TIME_SALES = f"""
WITH versions AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY user_id) AS is_first FROM ({CUSTOMER_VERSIONS})),
dated AS (
    SELECT *, (SELECT max(p.ingestion_ts) FROM product_extracts p WHERE p.ingestion_ts <= s.order_date) AS listed_at
    FROM {sales()} s)
SELECT order_item_id, s.user_id, product_id, order_date, customer_key, role, category, price AS list_price
FROM dated s
LEFT JOIN versions v ON v.user_id = s.user_id AND order_date IS NOT NULL
    AND (is_first OR valid_from <= order_date) AND (valid_to IS NULL OR order_date < valid_to)
LEFT JOIN (SELECT DISTINCT id, ingestion_ts, category, price FROM product_extracts) p
    ON p.id = s.product_id AND p.ingestion_ts = s.listed_at"""


def daily_totals(facts: str) -> str:
    return f"SELECT sale_date, {SALES_MEASURES} FROM {facts} GROUP BY sale_date"


def category_totals(facts: str) -> str:
    return f"SELECT sale_date, category, {SALES_MEASURES} FROM {facts} GROUP BY sale_date, category"


def trailing_merge(first_run_sql: str, second_run_sql: str, merge_keys: str) -> str:
    return f"""
    WITH first_run AS ({first_run_sql}),
    merged AS (
        FROM ({second_run_sql})
        WHERE sale_date >= (SELECT coalesce(max(sale_date) - 1, DATE '0001-01-01') FROM first_run))
    SELECT *, true AS refreshed FROM merged
    UNION ALL
    SELECT *, false FROM first_run ANTI JOIN merged USING ({merge_keys})"""


DAILY_SALES = daily_totals(sales())

CATEGORY_SALES = category_totals(categorised_sales())

TRAILING_DAILY_SALES = trailing_merge(
    daily_totals(sales(JANUARY)), DAILY_SALES, "sale_date"
)

TRAILING_CATEGORY_SALES = trailing_merge(
    category_totals(categorised_sales(JANUARY)), CATEGORY_SALES, "sale_date, category"
)

DAILY_SALES_WITH_CHANGED_LINES = f"""
WITH first_run AS (SELECT sale_date, order_item_id, order_id, quantity, usd FROM {sales(JANUARY)}),
second_run AS (SELECT sale_date, order_item_id, order_id, quantity, usd FROM {sales()}),
changes AS (
    SELECT sale_date, count(DISTINCT order_item_id) AS changed
    FROM ((FROM first_run EXCEPT FROM second_run) UNION ALL (FROM second_run EXCEPT FROM first_run))
    GROUP BY sale_date)
SELECT days.*, coalesce(changed, 0) AS changed_lines
FROM ({daily_totals("second_run")}) days LEFT JOIN changes USING (sale_date)
WHERE sale_date IS NOT NULL"""

CURRENT_ORDERS = f"""
SELECT order_id, user_id, order_date, order_status, payment_method, total_amount_usd, ingestion_ts,
       first_status, first_ingestion_ts, deliveries
FROM {ORDERS} JOIN (
    SELECT order_id, first(order_status ORDER BY ingestion_ts) AS first_status,
           min(ingestion_ts) AS first_ingestion_ts, count(DISTINCT ingestion_ts) AS deliveries
    FROM raw_orders GROUP BY order_id) USING (order_id)"""

RECATEGORISED_SALES = f"""
WITH facts AS (
    SELECT s.*, coalesce(p.category, 'Unknown') AS old_category
    FROM {categorised_sales()} s LEFT JOIN {latest_snapshot(before("product_extracts", JANUARY))} p ON p.id = s.product_id),
groups AS (
    SELECT sale_date, category, count(*) AS total_lines, {SALES_MEASURES},
           count(*) FILTER (old_category <> category) AS lines_in
    FROM facts GROUP BY sale_date, category),
departures AS (SELECT sale_date, old_category, count(*) AS moved FROM facts WHERE old_category <> category GROUP BY ALL)
SELECT g.*, coalesce(moved, 0) AS lines_out
FROM groups g LEFT JOIN departures d ON d.sale_date IS NOT DISTINCT FROM g.sale_date AND old_category = category"""
