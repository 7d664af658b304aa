"""Point-in-time sales: each line with its customer and product attributes as of order time."""

from pyspark.sql import DataFrame

from tillhouse.models.customers import CUSTOMER_HISTORY, with_customer_keys
from tillhouse.models.sales import get_latest_lines, get_latest_orders
from tillhouse.operators.history import HistoryRule, backdate_first_versions
from tillhouse.operators.joins import point_in_time_join, skew_join
from tillhouse.session import run_concurrently

# A product has no valid version before it was listed or while it was missing from the catalog.
CATALOG_HISTORY = HistoryRule("product_id", ("category", "price"), close_missing=True)


def _customer_versions(user_extracts: DataFrame) -> DataFrame:
    """Return customer versions, backdating each user's first because orders can predate their first extract."""
    versions = CUSTOMER_HISTORY.versions(user_extracts).select(
        "user_id", "valid_from", "valid_to", "role"
    )
    return backdate_first_versions(with_customer_keys(versions), "user_id")


def _catalog_versions(product_extracts: DataFrame) -> DataFrame:
    versions = CATALOG_HISTORY.versions(product_extracts)
    return versions.selectExpr(
        "product_id", "valid_from", "valid_to", "category", "price AS list_price"
    )


def point_in_time_sales(
    orders: DataFrame,
    lines: DataFrame,
    user_extracts: DataFrame,
    product_extracts: DataFrame,
) -> DataFrame:
    """Join each sales line to the customer and product versions valid at order time."""
    customers, products = run_concurrently(
        orders.sparkSession,
        lambda: _customer_versions(user_extracts),
        lambda: _catalog_versions(product_extracts),
    )
    headers = point_in_time_join(
        get_latest_orders(orders, "user_id", "order_date"),
        customers,
        "user_id",
        at="order_date",
    )
    sales = skew_join(get_latest_lines(lines, "product_id"), headers, "order_id")
    return point_in_time_join(sales, products, "product_id", at="order_date").select(
        "order_item_id",
        "user_id",
        "product_id",
        "order_date",
        "customer_key",
        "role",
        "category",
        "list_price",
    )
