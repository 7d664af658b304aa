"""Data quality rules for the bronze, silver and gold layers."""

from tillhouse.quality.rules import (
    Rule,
    accepted_values,
    not_null,
    relationships,
    condition_rule,
    unique,
)

ORDER_STATUSES = ("completed", "returned")
INVALID_QUANTITY_CONDITION = "quantity IS NULL OR quantity <= 0"


def primary_key(table: str, column: str) -> tuple[Rule, Rule]:
    return not_null(table, column), unique(table, column)


def positive_amount(table: str, column: str) -> Rule:
    return condition_rule(table, column, "positive", f"{column} <= 0")


BRONZE_RULES = (
    *primary_key("orders", "order_id"),
    *primary_key("order_items", "order_item_id"),
    not_null("order_items", "order_id"),
    not_null("order_items", "product_id"),
    *primary_key("users", "id"),
    *primary_key("products", "id"),
)

SILVER_RULES = (
    *primary_key("stg_orders", "order_id"),
    not_null("stg_orders", "user_id"),
    relationships("stg_orders", "user_id", "stg_users", "user_id"),
    positive_amount("stg_orders", "total_amount_usd"),
    *primary_key("stg_order_items", "order_item_id"),
    not_null("stg_order_items", "order_id"),
    not_null("stg_order_items", "product_id"),
    relationships("stg_order_items", "order_id", "stg_orders", "order_id"),
    relationships("stg_order_items", "product_id", "stg_products", "product_id"),
    positive_amount("stg_order_items", "final_price"),
    *primary_key("stg_users", "user_id"),
    not_null("stg_users", "email"),
    *primary_key("stg_products", "product_id"),
    not_null("stg_products", "category"),
)

GOLD_RULES = (
    *primary_key("dim_customers", "customer_key"),
    not_null("dim_customers", "user_id"),
    *primary_key("dim_products", "product_key"),
    *primary_key("dim_products", "product_id"),
    *primary_key("dim_date", "date_day"),
    *primary_key("fct_sales", "order_item_id"),
    not_null("fct_sales", "order_id"),
    not_null("fct_sales", "user_id"),
    not_null("fct_sales", "product_id"),
    relationships("fct_sales", "user_id", "dim_customers", "user_id"),
    relationships("fct_sales", "product_id", "dim_products", "product_id"),
    relationships("fct_sales", "order_date", "dim_date", "date_day", value="sale_date"),
    accepted_values("fct_sales", "order_status", ORDER_STATUSES),
    condition_rule("fct_sales", "quantity", "positive", INVALID_QUANTITY_CONDITION),
    *primary_key("agg_daily_sales", "sale_date"),
    relationships("agg_daily_sales", "sale_date", "fct_sales", "sale_date"),
    condition_rule(
        "agg_daily_sales", "total_amount_usd", "non_negative", "total_amount_usd < 0"
    ),
    not_null("agg_sales_by_category", "sale_date"),
    not_null("agg_sales_by_category", "category"),
    relationships("agg_sales_by_category", "sale_date", "fct_sales", "sale_date"),
)

ALL_RULES = BRONZE_RULES + SILVER_RULES + GOLD_RULES
