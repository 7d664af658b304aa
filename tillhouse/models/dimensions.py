"""The product and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    substr,
    when,
    year,
)

from tillhouse.functions.dates import get_max_timestamp_micros, utc_date, year_month
from tillhouse.functions.keys import surrogate_key
from tillhouse.models.staging import STG_PRODUCTS
from tillhouse.operators.history import HistoryRule
from tillhouse.operators.latest import arrival_column, get_latest_rows, rows_after
from tillhouse.sources.exports import BronzeTables
from tillhouse.storage.table import StoredTable

PRODUCT_COLUMNS = (
    "title",
    "category",
    "brand",
    "price",
    "discount_percentage",
    "rating",
    "stock",
)

# A product removed from the catalog keeps its last version open, since historical sales still reference it.
PRODUCT_HISTORY = HistoryRule(
    "product_id", ("title", "category", "brand", "price"), close_missing=False
)


def current_products(bronze: BronzeTables, *columns: str) -> DataFrame:
    """Return ``product_id`` and the given staging columns for each product in the current catalog."""
    return get_latest_rows(STG_PRODUCTS.of(bronze), "product_id", columns)


def current_categories(bronze: BronzeTables) -> DataFrame:
    return current_products(bronze, "category")


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Return the latest row per product, with a surrogate key derived only from ``product_id``."""
    return get_latest_rows(products, "product_id", PRODUCT_COLUMNS).select(
        "product_id", surrogate_key("product_id").alias("product_key"), *PRODUCT_COLUMNS
    )


def compress_product_keys(df: DataFrame) -> DataFrame:
    """Encode ``product_key`` to reduce shuffle size.

    Keys that can be recomputed from ``product_id`` become empty strings. Other keys are prefixed with ``=``.
    """
    is_derivable = col("product_key") == surrogate_key("product_id")
    return df.withColumn(
        "product_key", when(is_derivable, "").otherwise(concat(lit("="), "product_key"))
    )


def decompress_product_keys(
    df: DataFrame, key_column: str = "product_key", id_column: str = "product_id"
) -> DataFrame:
    """Reverse ``compress_product_keys``. Pass the column names if they were renamed after compression."""
    return df.withColumn(
        key_column,
        when(col(key_column) == "", surrogate_key(id_column)).otherwise(
            substr(key_column, lit(2))
        ),
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order date across all deliveries, plus an all-null row if any date is null."""
    dates = orders.select(utc_date("order_date").alias("date_day")).distinct()
    return dates.select(
        "date_day",
        year("date_day").alias("year_num"),
        month("date_day").alias("month_num"),
        dayofmonth("date_day").alias("day_of_month"),
        date_format("date_day", "EEEE").alias("day_of_week_name"),
        dayofweek("date_day").alias("day_of_week_num"),
        year_month("date_day").alias("year_month"),
    )


def extend_date_dimension(
    table: StoredTable, orders: DataFrame, rebuild: bool = False
) -> None:
    """Add the dates of orders that arrived after the table's watermark.

    Rebuild from all orders if ``rebuild`` is set or there is no watermark.
    """
    watermark = None if rebuild else table.state.get("orders_through")
    new_orders = rows_after(orders, arrival_column(orders), watermark)
    dates = build_date_dimension(new_orders)
    new_watermark = get_max_timestamp_micros(new_orders, arrival_column(orders))
    if watermark is None:
        table.overwrite(dates, orders_through=new_watermark)
    elif new_watermark is not None:
        table.overwrite(
            dates.union(table.read()).distinct(), orders_through=new_watermark
        )


def order_product_keys(lines: DataFrame) -> DataFrame:
    """Return a null-safe surrogate key and the distinct line count for each order and product."""
    line_counts = lines.groupBy("order_id", "product_id").agg(
        count_distinct("order_item_id").alias("line_count")
    )
    key = surrogate_key("order_id", "product_id").alias("surrogate_key")
    return line_counts.select("order_id", "product_id", key, "line_count")
