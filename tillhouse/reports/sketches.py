"""Approximate reports built on mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.dates import month_start, utc_date, year_month
from tillhouse.functions.text import coalesce_unknown
from tillhouse.models.sales import get_latest_orders

# 2^14 registers give a standard error of 0.8 percent and use about 8 KiB.
HLL_PRECISION = 14

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters the count error is at most 0.03 percent of all rows, so a 0.45 percent
# threshold includes every product with at least 0.5 percent and none with less than 0.4.
MAX_TRACKED_PRODUCTS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0045
MAX_HEAVY_HITTERS = 250
SKETCH_GROUPS = 256


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return one row per day with the raw row count and HLL sketches of distinct orders and buyers."""
    dated_orders = orders.where("order_date IS NOT NULL")
    return dated_orders.groupBy(utc_date("order_date").alias("day")).agg(
        count("*").alias("row_count"),
        # Hash the id first: HLL sketches ignore empty strings, but an empty order id must still count.
        hll_sketch_agg(xxhash64("order_id"), HLL_PRECISION).alias("orders"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
    )


def estimate_distinct_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers per day, per month and overall by merging the daily sketches."""
    periods = create_map(
        lit("day"),
        col("day").cast("string"),
        lit("month"),
        year_month("day"),
        lit("all"),
        lit("all"),
    )
    exploded = daily_sketches.select("*", explode(periods).alias("grain", "period"))
    return exploded.groupBy("grain", "period").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and currency."""
    valid_orders = get_latest_orders(
        orders, "order_date", "currency", "total_amount_usd"
    ).where("sale_date IS NOT NULL AND total_amount_usd IS NOT NULL")
    monthly_stats = valid_orders.groupBy(
        month_start("sale_date").alias("month"),
        coalesce_unknown("currency").alias("currency"),
    ).agg(
        count("*").alias("order_count"),
        percentile_approx(
            "total_amount_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("values"),
    )
    quantiles = (
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly_stats.select(
        year_month("month").alias("year_month"), "currency", "order_count", *quantiles
    )


def find_heavy_hitter_products(lines: DataFrame) -> DataFrame:
    """Find products that account for about 0.5 percent or more of the raw order lines.

    Per-partition sketches are first merged into a fixed number of groups, so the final task
    receives one sketch per group rather than one per input partition.
    """
    valid_lines = lines.where("product_id IS NOT NULL").withColumn(
        "group", spark_partition_id() % SKETCH_GROUPS
    )
    partial_sketches = valid_lines.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        count("*").alias("lines"),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_HEAVY_HITTERS})) AS (product_id, approx_lines)",
        "total_lines",
    )
    return counts.where(
        col("approx_lines") >= col("total_lines") * HEAVY_HITTER_MIN_SHARE
    )
