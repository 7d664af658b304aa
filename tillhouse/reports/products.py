"""Product reports: reviews, stock cover and market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    size,
)

from tillhouse.models.sales import get_latest_lines
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.latest import get_latest_rows

LOW_RATING = 2
COVER_WINDOW_DAYS = 28
MIN_PAIR_ORDERS = 3
MIN_SET_ORDERS = 10
MIN_SET_SUPPORT = Fraction(1, 10_000)


def review_summary(products: DataFrame) -> DataFrame:
    """Return one row per bronze product, summarising its distinct reviews and tags.

    Reviews are deduplicated by sorting and comparing adjacent elements, because ``array_distinct``
    is quadratic on arrays of structs. The arrays are summarised before the only shuffle.
    """
    with_sorted_reviews = products.withColumn(
        "reviews", expr("sort_array(array_compact(coalesce(reviews, array())))")
    )
    distinct_reviews = expr(
        "filter(reviews, (review, i) -> NOT review <=> get(reviews, i - 1))"
    )
    with_ratings = with_sorted_reviews.withColumn(
        "reviews", distinct_reviews
    ).withColumn("stars", array_compact("reviews.rating"))
    summaries = with_ratings.selectExpr(
        "id AS product_id",
        "ingestion_ts",
        "size(reviews) AS review_count",
        "try_divide(aggregate(stars, 0D, (total, star) -> total + star), size(stars)) AS avg_stars",
        f"size(filter(stars, star -> star <= {LOW_RATING})) AS low_reviews",
        "array_max(reviews.date) AS last_review_at",
        "rating AS listed_rating",
        "sort_array(array_distinct(array_compact(coalesce(tags, array())))) AS tag_list",
    )
    return get_latest_rows(summaries, "product_id", summaries.columns[2:])


def in_cover_window(as_of: Column) -> Column:
    """Return whether ``sale_date`` falls in the 28 days before the stock snapshot date ``as_of``."""
    return datediff(as_of, "sale_date").between(1, COVER_WINDOW_DAYS)


def stock_cover(stock: DataFrame, recent_units: DataFrame) -> DataFrame:
    """Compute days of cover for each product's ``stock``, from unit sales filtered by ``in_cover_window``."""
    product_units = (
        recent_units.where("quantity > 0")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return stock.join(product_units, "product_id", "left").select(
        "product_id",
        "stock",
        coalesce("units", lit(0)).alias("units_28d"),
        (col("stock").cast("double") * COVER_WINDOW_DAYS / col("units")).alias(
            "days_of_cover"
        ),
    )


def order_baskets(lines: DataFrame) -> Baskets:
    return Baskets.of(get_latest_lines(lines, "product_id"), "order_id", "product_id")


def bought_together(lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    baskets = order_baskets(lines)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("count", "count_a", "count_b")
    )
    return (
        baskets.frequent(min_orders)
        .pairs()
        .select(
            col("a").alias("product_a"),
            col("b").alias("product_b"),
            col("count").alias("pair_orders"),
            col("count_a").alias("orders_a"),
            col("count_b").alias("orders_b"),
            (pair_count / count_a).alias("confidence_a_to_b"),
            (pair_count / count_b).alias("confidence_b_to_a"),
            (pair_count * baskets.count / (count_a * count_b)).alias("lift"),
        )
    )


def frequent_bundles(
    lines: DataFrame, min_support: Fraction = MIN_SET_SUPPORT
) -> DataFrame:
    """Return product itemsets of any size that meet ``min_support`` and occur in at least ten orders."""
    baskets = order_baskets(lines)
    min_orders = max(MIN_SET_ORDERS, ceil(baskets.count * min_support))
    return (
        baskets.frequent(min_orders)
        .sets()
        .select(
            col("items").alias("product_ids"),
            size("items").alias("set_size"),
            col("count").alias("order_count"),
            (col("count") / baskets.count).alias("support"),
        )
    )
