"""DuckDB SQL equivalents of the test suites and audits."""

from tillhouse.functions.duckdb_sql import (
    PRODUCTS,
    cents,
    day,
    to_dollars,
    newest,
    sales,
)
from tillhouse.models import duckdb_sql as models

_BRONZE = {
    "orders": "FROM raw_orders",
    "order_items": "FROM raw_order_items",
    "users": f"FROM {newest('user_extracts')}",
    "products": f"FROM {newest('product_extracts')}",
}
_BRONZE_KEYS = {
    "orders": "order_id",
    "order_items": "order_item_id",
    "users": "id",
    "products": "id",
}

_SILVER = {
    "stg_orders": models.STAGED_ORDERS,
    "stg_order_items": models.STAGED_ORDER_ITEMS,
    "stg_users": models.STAGED_USERS,
    "stg_products": models.STAGED_PRODUCTS,
}

_GOLD = {
    "dim_customers": models.CUSTOMER_DIMENSION,
    "dim_products": models.PRODUCT_DIMENSION,
    "dim_date": models.DATE_DIMENSION,
    "fct_sales": models.SALES_FACT,
    "agg_daily_sales": models.DAILY_SALES,
    "agg_sales_by_category": models.CATEGORY_SALES,
}


def _with_clause(ctes: dict[str, str]) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())


def _failure_count_sql(table: str, column: str, rule: str, failures_query: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS failures
               FROM ({failures_query})"""


def _not_null_checks(table: str, *columns: str) -> list[str]:
    return [
        _failure_count_sql(
            table, column, "not_null", f"FROM {table} WHERE {column} IS NULL"
        )
        for column in columns
    ]


def _unique_checks(table: str, *columns: str) -> list[str]:
    duplicates_query = (
        "SELECT {0} FROM {1} WHERE {0} IS NOT NULL GROUP BY {0} HAVING count(*) > 1"
    )
    return [
        _failure_count_sql(
            table, column, "unique", duplicates_query.format(column, table)
        )
        for column in columns
    ]


def _orphan_rows_sql(table: str, key_expr: str, parent_query: str) -> str:
    return f"FROM {table} ANTI JOIN ({parent_query}) parents(parent) ON {key_expr} = parent WHERE {key_expr} IS NOT NULL"


def _relationship_check(
    table: str, column: str, parent_query: str, key_expr: str | None = None
) -> str:
    return _failure_count_sql(
        table,
        column,
        "relationships",
        _orphan_rows_sql(table, key_expr or column, parent_query),
    )


def _suite_sql(ctes: dict[str, str], checks: list[str]) -> str:
    return f"{_with_clause(ctes)} SELECT *, failures = 0 AS passed FROM ({' UNION ALL '.join(checks)})"


BRONZE_FAILURES = _suite_sql(
    _BRONZE,
    [
        *(
            check
            for table, key in _BRONZE_KEYS.items()
            for check in _not_null_checks(table, key) + _unique_checks(table, key)
        ),
        *_not_null_checks("order_items", "order_id", "product_id"),
    ],
)

SILVER_FAILURES = _suite_sql(
    _SILVER,
    [
        *_not_null_checks("stg_orders", "order_id", "user_id"),
        *_not_null_checks("stg_order_items", "order_item_id", "order_id", "product_id"),
        *_not_null_checks("stg_users", "user_id", "email"),
        *_not_null_checks("stg_products", "product_id", "category"),
        *_unique_checks("stg_orders", "order_id"),
        *_unique_checks("stg_order_items", "order_item_id"),
        *_unique_checks("stg_users", "user_id"),
        *_unique_checks("stg_products", "product_id"),
        _relationship_check(
            "stg_order_items", "order_id", "SELECT order_id FROM stg_orders"
        ),
        _relationship_check(
            "stg_order_items", "product_id", "SELECT product_id FROM stg_products"
        ),
        _relationship_check("stg_orders", "user_id", "SELECT user_id FROM stg_users"),
        _failure_count_sql(
            "stg_orders",
            "total_amount_usd",
            "positive",
            "FROM stg_orders WHERE total_amount_usd <= 0",
        ),
        _failure_count_sql(
            "stg_order_items",
            "final_price",
            "positive",
            "FROM stg_order_items WHERE final_price <= 0",
        ),
    ],
)

_FACT_DAYS = f"SELECT {day('order_date')} FROM fct_sales"

GOLD_FAILURES = _suite_sql(
    _GOLD,
    [
        *_not_null_checks("dim_customers", "user_id", "customer_key"),
        *_not_null_checks("dim_products", "product_key", "product_id"),
        *_not_null_checks("dim_date", "date_day"),
        *_not_null_checks(
            "fct_sales", "order_item_id", "order_id", "user_id", "product_id"
        ),
        *_not_null_checks("agg_daily_sales", "sale_date"),
        *_not_null_checks("agg_sales_by_category", "sale_date", "category"),
        *_unique_checks("dim_customers", "customer_key"),
        *_unique_checks("dim_products", "product_key", "product_id"),
        *_unique_checks("dim_date", "date_day"),
        *_unique_checks("fct_sales", "order_item_id"),
        *_unique_checks("agg_daily_sales", "sale_date"),
        _relationship_check(
            "fct_sales", "user_id", "SELECT user_id FROM dim_customers"
        ),
        _relationship_check(
            "fct_sales", "product_id", "SELECT product_id FROM dim_products"
        ),
        _relationship_check(
            "fct_sales",
            "order_date",
            "SELECT date_day FROM dim_date",
            day("order_date"),
        ),
        _relationship_check("agg_daily_sales", "sale_date", _FACT_DAYS),
        _relationship_check("agg_sales_by_category", "sale_date", _FACT_DAYS),
        _failure_count_sql(
            "fct_sales",
            "order_status",
            "accepted_values",
            "SELECT DISTINCT order_status FROM fct_sales WHERE order_status NOT IN ('completed', 'returned')",
        ),
        _failure_count_sql(
            "fct_sales",
            "quantity",
            "positive",
            "FROM fct_sales WHERE coalesce(quantity, 0) <= 0",
        ),
        _failure_count_sql(
            "agg_daily_sales",
            "total_amount_usd",
            "non_negative",
            "FROM agg_daily_sales WHERE total_amount_usd < 0",
        ),
    ],
)

_BRONZE_KEY_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, ingestion_ts FROM {table}"
    for table, key in _BRONZE_KEYS.items()
)

DUPLICATE_KEYS = f"""{_with_clause(_BRONZE)}
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT ingestion_ts) AS deliveries,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts,
       CASE WHEN deliveries = 1 THEN 'repeated' WHEN deliveries = row_count THEN 'resent' ELSE 'both' END AS kind
FROM ({_BRONZE_KEY_VALUES}) GROUP BY table_name, key_value HAVING row_count > 1"""

ORPHAN_REFERENCES = _with_clause(_SILVER) + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS missing_value,
           count(*) AS row_count, {known_earlier} AS known_earlier
    FROM ({_orphan_rows_sql(table, column, f"SELECT {column} FROM {parent}")}) GROUP BY {column}"""
    for table, column, parent, known_earlier in (
        ("stg_order_items", "order_id", "stg_orders", "false"),
        (
            "stg_order_items",
            "product_id",
            "stg_products",
            "product_id IN (SELECT id FROM product_extracts)",
        ),
        (
            "stg_orders",
            "user_id",
            "stg_users",
            "user_id IN (SELECT id FROM user_extracts)",
        ),
    )
)

NON_POSITIVE_AMOUNTS = """
SELECT 'stg_orders' AS model_name, order_id AS key, total_amount_usd AS amount
FROM raw_orders WHERE total_amount_usd <= 0
UNION ALL
SELECT 'stg_order_items', order_item_id, final_price FROM raw_order_items WHERE final_price <= 0"""

_SALES_WITH_VIOLATIONS = f"""
SELECT order_item_id, order_id, user_id, product_id, quantity, order_status,
       [rule FOR rule IN [
           if(coalesce(quantity, 0) <= 0, 'bad_quantity', NULL),
           if(order_status NOT IN ('completed', 'returned'), 'bad_status', NULL),
           if(product_id IS NULL, 'null_product', NULL),
           if(user_id IS NULL, 'null_user', NULL),
           if(product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM {PRODUCTS}), 'unknown_product', NULL),
           if(user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_extracts), 'unknown_user', NULL)
       ] IF rule IS NOT NULL] AS violations
FROM {sales()}"""

FACT_VIOLATIONS = f"SELECT * FROM ({_SALES_WITH_VIOLATIONS}) WHERE len(violations) > 0"

SOURCE_FRESHNESS = """
WITH loads AS (
    SELECT 'orders' AS name, ingestion_ts FROM raw_orders
    UNION SELECT 'order_items', ingestion_ts FROM raw_order_items
    UNION SELECT 'users', ingestion_ts FROM user_extracts
    UNION SELECT 'products', ingestion_ts FROM product_extracts),
checks AS (
    SELECT table_name, unnest([
        to_timestamp(epoch(TIMESTAMP '2025-08-01 12:00:00') + 86400 * offset_days)
        FOR offset_days IN range(DATE '2026-02-04' - DATE '2025-08-01' + 1)]) AS checked_at
    FROM unnest(['orders', 'order_items', 'users', 'products']) sources(table_name))
SELECT table_name, checked_at, max(ingestion_ts) AS max_loaded_at,
       (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 3600000000 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM checks LEFT JOIN loads ON name = table_name AND ingestion_ts <= checked_at
GROUP BY table_name, checked_at"""

LATE_ARRIVALS = f"""
SELECT sale_date, count(*) AS total_lines,
       count(*) FILTER (line_arrival > order_arrival) AS line_late,
       count(*) FILTER (line_arrival < order_arrival) AS order_late,
       count(*) FILTER (greatest(line_arrival, order_arrival) - sale_date > 2) AS beyond_window,
       CAST(max(greatest(line_arrival, order_arrival) - sale_date) AS INTEGER) AS max_lag_days
FROM {sales()}
JOIN (SELECT order_item_id, {day("min(ingestion_ts)")} AS line_arrival FROM raw_order_items GROUP BY 1)
    USING (order_item_id)
JOIN (SELECT order_id, {day("min(ingestion_ts)")} AS order_arrival FROM raw_orders GROUP BY 1) USING (order_id)
WHERE sale_date IS NOT NULL GROUP BY sale_date"""

ALLOCATION_RESIDUALS = f"""
SELECT order_id, count(*) AS line_count, total_amount_usd, {to_dollars("coalesce(sum(usd), 0)")} AS allocated_usd,
       {to_dollars(f"{cents('total_amount_usd')} - coalesce(sum(usd), 0)")} AS residual_usd,
       if(coalesce(line_total, 0) = 0, 'no_basis', 'rounding') AS cause
FROM {sales()} GROUP BY order_id, total_amount_usd, line_total HAVING residual_usd <> 0"""
