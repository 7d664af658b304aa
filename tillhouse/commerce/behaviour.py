"""Rule-based customer behaviour: segmentation, currency mix, sampling and expected returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.commerce import rules
from tillhouse.functions.keys import hash_to_uniform, weighted_choice
from tillhouse.functions.money import divide_rounded, from_cents, to_cents
from tillhouse.functions.text import ascii_lower
from tillhouse.models.sales import get_latest_lines, get_latest_orders
from tillhouse.operators.joins import skew_join


def _lookup(key: Column, mapping: dict) -> Column:
    return coalesce(*(when(key == name, value) for name, value in mapping.items()))


def with_segment(df: DataFrame) -> DataFrame:
    """Add ``segment`` and ``purchase_probability``, derived deterministically from ``user_id``."""
    hashed_df = df.withColumn("_draw", hash_to_uniform("segment", "user_id"))
    segmented_df = hashed_df.withColumn(
        "segment", weighted_choice(col("_draw"), rules.SEGMENT_WEIGHTS)
    )
    probability = _lookup(col("segment"), rules.PURCHASE_PROBABILITIES)
    return segmented_df.withColumn("purchase_probability", probability).drop("_draw")


def assign_currencies(
    orders: DataFrame, weights: dict[str, float] = rules.CURRENCY_WEIGHTS
) -> DataFrame:
    """Assign each order a currency by weighted choice and compare it with the booked currency."""
    hashed_df = get_latest_orders(orders, "currency").withColumn(
        "_draw", hash_to_uniform("currency", "order_id")
    )
    assigned_df = hashed_df.select(
        "order_id",
        col("currency").alias("booked_currency"),
        weighted_choice(col("_draw"), weights).alias("assigned_currency"),
    )
    return assigned_df.withColumn(
        "is_changed", expr("NOT booked_currency <=> assigned_currency")
    )


def stratified_sample(orders: DataFrame) -> DataFrame:
    """Sample orders at their customer's purchase probability and add inverse probability weights."""
    headers = get_latest_orders(orders, "user_id", "total_amount_usd").where(
        "user_id IS NOT NULL"
    )
    rate = col("purchase_probability")
    sampled_df = with_segment(headers).where(
        hash_to_uniform("sample", "order_id") < rate
    )
    return sampled_df.select(
        "order_id",
        "user_id",
        "segment",
        "total_amount_usd",
        (1 / rate).alias("sample_weight"),
    )


def estimate_returns(
    orders: DataFrame, order_lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate each order's return amount in USD using the highest return rate among its lines."""
    rate_overrides = categories.select(
        "product_id",
        _lookup(ascii_lower("category"), rules.RETURN_PERCENT_BY_CATEGORY).alias(
            "percent"
        ),
    ).dropna()
    line_rates = skew_join(
        get_latest_lines(order_lines, "product_id"),
        rate_overrides,
        "product_id",
        "left",
    )
    max_percent = F.max(coalesce("percent", lit(rules.RETURN_PERCENT))).alias("percent")
    headers = get_latest_orders(orders, "total_amount_usd", "order_status")
    expected_cents = divide_rounded(to_cents("total_amount_usd") * col("percent"), 100)
    return headers.join(
        line_rates.groupBy("order_id").agg(max_percent), "order_id"
    ).select(
        "order_id",
        (col("percent") / 100).alias("return_rate"),
        from_cents(expected_cents).alias("expected_return_usd"),
        col("order_status").eqNullSafe("returned").alias("is_returned"),
    )
