"""DuckDB SQL equivalents of the outputs of end-to-end warehouse runs."""

from tillhouse.functions.duckdb_sql import (
    PRODUCTS,
    SALES_MEASURES,
    USERS,
    day,
    newest,
    sales,
)
from tillhouse.models.duckdb_sql import (
    CATEGORY_SALES,
    CUSTOMER_VERSIONS,
    DAILY_SALES,
    DATE_DIMENSION,
    HIGH_WATER_MARK_ROWS,
    JANUARY,
    daily_totals,
    trailing_merge,
    sales_with_product,
)

_MODELS = (
    ("stg_orders", "silver", "raw_orders"),
    ("stg_order_items", "silver", "raw_order_items"),
    ("stg_users", "silver", newest("user_extracts")),
    ("stg_products", "silver", newest("product_extracts")),
    ("scd_customers", "snapshots", USERS),
    ("dim_customers", "gold", USERS),
    ("dim_products", "gold", PRODUCTS),
    ("dim_date", "gold", f"({DATE_DIMENSION})"),
    ("fct_sales", "gold", sales()),
    ("agg_daily_sales", "gold", f"({DAILY_SALES})"),
    ("agg_sales_by_category", "gold", f"({CATEGORY_SALES})"),
)

MODEL_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{model}' AS model, '{layer}' AS layer, count(*) AS row_count FROM {relation}"
    for model, layer, relation in _MODELS
)

SCHEDULED_DAILY_SALES = f"""
SELECT * EXCLUDE (refreshed)
FROM ({trailing_merge(daily_totals(sales(JANUARY)), daily_totals(f"({HIGH_WATER_MARK_ROWS})"), "sale_date")})"""

DAILY_SALES_WITH_LINES = f"""
SELECT sale_date, count(*) AS total_lines, {SALES_MEASURES} FROM {sales()} GROUP BY sale_date"""

SCHEDULE_DRIFT = f"""
SELECT coalesce(r.sale_date, s.sale_date) AS sale_date,
       CASE WHEN s.total_orders IS NULL THEN 'missing' WHEN r.total_orders IS NULL THEN 'obsolete'
            ELSE 'stale' END AS kind,
       coalesce(r.total_orders, 0) - coalesce(s.total_orders, 0) AS missing_orders,
       coalesce(r.total_items, 0) - coalesce(s.total_items, 0) AS missing_items,
       round(coalesce(r.total_amount_usd, 0) - coalesce(s.total_amount_usd, 0), 2) AS missing_usd
FROM ({DAILY_SALES}) r FULL JOIN ({SCHEDULED_DAILY_SALES}) s ON r.sale_date IS NOT DISTINCT FROM s.sale_date
WHERE missing_orders <> 0 OR missing_items <> 0 OR missing_usd <> 0"""


def _key_action(dimension: str) -> str:
    return f"""CASE WHEN is_new THEN 'new' WHEN first_{dimension}_key IS NOT DISTINCT FROM {dimension}_key THEN 'kept'
                    WHEN first_{dimension}_key IS NULL THEN 'filled' ELSE 'repointed' END AS {dimension}_action"""


REPAIRED_KEYS = f"""
WITH versions AS ({CUSTOMER_VERSIONS}),
first_run AS (
    SELECT s.*, customer_key FROM ({sales_with_product(JANUARY)}) s
    LEFT JOIN versions v ON v.user_id = s.user_id AND {day("valid_from")} < DATE '{JANUARY}'
        AND coalesce({day("valid_to")} >= DATE '{JANUARY}', true)),
second_run AS (
    SELECT s.*, customer_key FROM ({sales_with_product(None)}) s
    LEFT JOIN versions v ON v.user_id = s.user_id AND valid_to IS NULL),
keyed AS (
    SELECT s.order_item_id, s.user_id, s.product_id, f.order_item_id IS NULL AS is_new,
           f.customer_key AS first_customer_key, f.product_key AS first_product_key,
           coalesce(if(f.user_id = s.user_id, f.customer_key, NULL), s.customer_key) AS customer_key,
           coalesce(if(f.product_id = s.product_id, f.product_key, NULL), s.product_key) AS product_key
    FROM second_run s LEFT JOIN first_run f ON f.order_item_id = s.order_item_id)
SELECT order_item_id, user_id, customer_key, {_key_action("customer")},
       product_id, product_key, {_key_action("product")}
FROM keyed"""
