"""Jobs that compute each report from a directory of exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.models.aggregates import daily_sales
from tillhouse.models.dimensions import current_categories, current_products
from tillhouse.models.sales import (
    Deliveries,
    categorised_sales,
    get_latest_orders,
    sales_lines,
    units_sold,
    with_category,
)
from tillhouse.models.staging import STG_USERS
from tillhouse.operators.joins import skew_join
from tillhouse.operators.latest import get_latest_rows
from tillhouse.reports import customers, products, sales, sketches
from tillhouse.sources.entities import PRODUCTS
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import create_run_folder, save


def _categorised_sales(bronze: Exports, headers: DataFrame) -> DataFrame:
    return categorised_sales(
        Deliveries.in_bronze(bronze), current_categories(bronze), headers
    )


def daily_kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily KPI dashboard metrics, including average order value and rolling trends.

    Returns one row per calendar day, so that a day without sales counts as 0 in the trends.
    """
    bronze = Exports(spark, data_dir)
    return sales.kpi_trends(daily_sales(sales_lines(Deliveries.in_bronze(bronze))))


def category_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category dashboard metrics: monthly revenue, returns, share and rank.

    Returns one row per month and category with sales, including the previous month's revenue.
    """
    bronze = Exports(spark, data_dir)
    headers = get_latest_orders(
        bronze.orders, "order_date", "order_status", "total_amount_usd"
    )
    return sales.monthly_category_performance(_categorised_sales(bronze, headers))


def star_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, category and customer state, with every subtotal.

    A rolled-up dimension is null, while a missing value is 'Unknown'.
    """
    bronze = Exports(spark, data_dir)
    user_states = bronze.users.selectExpr(
        "id AS user_id", "address.state", "ingestion_ts"
    )
    headers = get_latest_orders(
        bronze.orders, "user_id", "order_date", "total_amount_usd"
    )
    headers = skew_join(
        headers, get_latest_rows(user_states, "user_id", ["state"]), "user_id", "left"
    )
    return sales.sales_cube(_categorised_sales(bronze, headers))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products of each category by USD revenue.

    Ties are broken by ascending product id.
    """
    bronze = Exports(spark, data_dir)
    lines = sales_lines(Deliveries.in_bronze(bronze), (), ("product_id", "quantity"))
    return sales.best_sellers(lines, current_products(bronze, "title", "category"))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's lift in units sold on promotion days.

    The baseline is the mean for the same weekday over the previous four weeks. A lift of 1 means no effect.
    """
    bronze = Exports(spark, data_dir)
    units = units_sold(bronze, sales.is_promotion_or_baseline_day())
    return sales.compute_promotion_lift(
        with_category(units, current_categories(bronze))
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend.

    Only completed orders count, and buyers with equal values get equal scores.
    """
    return customers.rfm_scores(Exports(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time buyers.

    Returns active users and revenue for each cohort and month with orders.
    """
    return customers.cohort_retention(Exports(spark, data_dir).orders)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers by matching current and historical emails and phone numbers.

    Returns one row per account. The cluster id is the minimum user id in the cluster.
    """
    return customers.identity_clusters(STG_USERS.history(Exports(spark, data_dir)))


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's nested reviews and tags into one row.

    Reviews are deduplicated, and their mean rating is reported alongside the catalog rating.
    """
    return products.review_summary(Exports(spark, data_dir).products)


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each product's stock will last, as of the latest catalog extract.

    The sales rate is based on the preceding 28 days. Products with no sales in that window get a null estimate.
    """
    bronze = Exports(spark, data_dir)
    snapshot_date = (
        bronze.history(PRODUCTS).select(utc_date(F.max("ingestion_ts"))).scalar()
    )
    recent_units = units_sold(bronze, products.in_cover_window(snapshot_date))
    return products.stock_cover(current_products(bronze, "stock"), recent_units)


def basket_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = products.MIN_PAIR_ORDERS
) -> DataFrame:
    """Find products that are bought together, with confidence and lift.

    The counts are exact and include orders of any size.
    """
    return products.bought_together(Exports(spark, data_dir).order_items, min_orders)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products bought in the same order.

    Itemsets of every size are returned, including single products.
    """
    return products.frequent_bundles(Exports(spark, data_dir).order_items)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily HLL sketches and use them to estimate distinct orders and buyers per period.

    Distinct counts are not additive across days, but their sketches can be merged.
    """
    daily_sketches = sketches.build_daily_buyer_sketches(
        Exports(spark, data_dir).orders
    )
    return sketches.estimate_distinct_buyers(
        save(daily_sketches, create_run_folder(spark, "sketches") / "daily_buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and currency.

    Each estimate is an actual order value, computed without sorting the orders.
    """
    return sketches.estimate_order_value_quantiles(Exports(spark, data_dir).orders)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products in the raw order lines, to identify best sellers and skewed keys.

    Lines are not deduplicated, since a join on the raw table would process every row.
    """
    return sketches.find_heavy_hitter_products(Exports(spark, data_dir).order_items)
