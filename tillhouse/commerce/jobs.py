"""Jobs that apply the business rules to a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.commerce import behaviour, pricing
from tillhouse.commerce.calendar import compare_volume_to_calendar
from tillhouse.models.dimensions import current_categories, current_products
from tillhouse.models.staging import STG_USERS
from tillhouse.sources.exports import Exports


def reprice_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice order lines at current catalog prices and compare with the booked amounts.

    Quantity and discount are held constant, so any difference is due to price alone.
    """
    bronze = Exports(spark, data_dir)
    return pricing.reprice(bronze.order_items, current_products(bronze, "price"))


def promotion_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's discount into base and promotional parts and compute the promotion cost.

    Promotions fall on the same dates every year.
    """
    return pricing.split_promotion_discounts(Exports(spark, data_dir).order_items)


def convert_order_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order totals to USD at the daily FX rate and compare with the booked USD amounts.

    Dates without a valid quote use a fixed fallback rate; ``rate_source`` records which was used.
    """
    exports = Exports(spark, data_dir)
    return pricing.convert_to_usd(exports.orders, exports.fx_rates)


def order_header_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line totals and discounts by order and reconcile them with the order headers.

    Uses a full outer join on order ID, so missing headers and missing lines are also reported.
    """
    bronze = Exports(spark, data_dir)
    return pricing.reconcile_headers(bronze.orders, bronze.order_items)


def price_tier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by price and assign most of the merchandising weight to the top quintile.

    Each tier's weight is split evenly among its products.
    """
    return pricing.assign_price_tiers(
        current_products(Exports(spark, data_dir), "price")
    )


def expected_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order counts with the volume expected from the retail calendar.

    Dates with no orders are included so that missed loads can be detected.
    """
    return compare_volume_to_calendar(Exports(spark, data_dir).orders)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current users to high, medium and low segments.

    The segment depends only on a hash of the user ID, so other systems can reproduce it.
    """
    return behaviour.with_segment(
        STG_USERS.of(Exports(spark, data_dir)).select("user_id").distinct()
    )


def weighted_currency_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a currency from the target currency mix for what-if analysis.

    The assignment depends only on a hash of the order ID, so it is deterministic across runs.
    """
    return behaviour.assign_currencies(Exports(spark, data_dir).orders)


def segment_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of orders, stratified by customer segment.

    Sampling rates vary by segment. Multiply by ``sample_weight`` to estimate totals over all orders.
    """
    return behaviour.stratified_sample(Exports(spark, data_dir).orders)


def order_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's rule-based return rate and expected return amount in USD.

    An order uses the highest return rate among its lines.
    """
    bronze = Exports(spark, data_dir)
    return behaviour.estimate_returns(
        bronze.orders, bronze.order_items, current_categories(bronze)
    )
