"""Sales lines: the latest record of each order line, joined to its latest order header.

Only order totals are booked in US dollars, so each total is allocated across the order's lines in
proportion to their local-currency amounts. All sales tables and reports build on this module.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.dates import timestamp_literal, utc_date
from tillhouse.functions.money import allocate_cents, from_cents, to_cents
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.skew import hot_keys
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import BronzeTables
from tillhouse.storage.scratch import Stage


def get_lines_for_orders(lines: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return only the line records needed to process the given orders.

    A later record may have moved a line to another order, so this keeps all versions of any line
    that ever referenced one of the orders.
    """
    return semi_join(lines, "order_item_id", semi_join(lines, "order_id", order_ids))


@dataclass(frozen=True)
class Deliveries:
    """Raw order and line records, plus ``huge_orders``, the few order IDs with enough lines to cause skew.

    ``sift`` is passed to ``get_latest_rows``. It avoids shuffling all lines at the cost of extra
    scans. Supplying precomputed ``resent_lines`` saves one of those scans.
    """

    orders: DataFrame
    lines: DataFrame
    huge_orders: Sequence[str]
    sift: bool = False
    resent_lines: DataFrame | None = None

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        lines: DataFrame,
        sift: bool = False,
        resent_lines: DataFrame | None = None,
    ) -> "Deliveries":
        return cls(orders, lines, hot_keys(lines, "order_id"), sift, resent_lines)

    @classmethod
    def in_bronze(cls, bronze: BronzeTables) -> "Deliveries":
        return cls.of(bronze.orders, bronze.order_items)


def get_latest_orders(
    orders: DataFrame, *columns: str, sift: bool = False
) -> DataFrame:
    """Return the latest ``columns`` per ``order_id``, adding ``sale_date`` if ``order_date`` is selected."""
    headers = get_latest_rows(orders, "order_id", columns, sift)
    if "order_date" in columns:
        return headers.withColumn("sale_date", utc_date("order_date"))
    return headers


def get_latest_lines(
    lines: DataFrame, *columns: str, sift: bool = False, resent: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``order_id`` and ``columns`` per ``order_item_id``."""
    return get_latest_rows(lines, "order_item_id", ["order_id", *columns], sift, resent)


def _join_by_shuffle(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sort-merge join lines to headers, reusing one shuffle and sort for the total, join and later order counts."""
    total = F.sum("line_cents").over(Window.partitionBy("order_id"))
    return lines.withColumn("line_total_cents", total).join(
        headers.hint("merge"), "order_id"
    )


def _join_by_broadcast(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Broadcast join a small set of headers and order totals to avoid shuffling the lines."""
    totals = lines.groupBy("order_id").agg(
        F.sum("line_cents").alias("line_total_cents")
    )
    return lines.join(broadcast(totals.join(headers, "order_id")), "order_id")


def allocate_usd(
    headers: DataFrame, lines: DataFrame, skewed_order_ids: Sequence[str]
) -> DataFrame:
    """Join the latest lines to the latest headers, and add ``line_total_cents`` and ``final_price_usd``.

    Each line is rounded independently, so their sum can differ from the order total by a few cents.
    ``skewed_order_ids`` is ``Deliveries.huge_orders``; its length is capped, which bounds the broadcast size.
    """
    priced_lines = lines.where("order_id IS NOT NULL").withColumn(
        "line_cents", to_cents("final_price")
    )
    if skewed_order_ids:
        is_skewed = col("order_id").isin(*skewed_order_ids)
        joined = _join_by_shuffle(headers, priced_lines.where(~is_skewed)).unionByName(
            _join_by_broadcast(headers.where(is_skewed), priced_lines.where(is_skewed))
        )
    else:
        joined = _join_by_shuffle(headers, priced_lines)
    allocated_cents = allocate_cents(
        to_cents("total_amount_usd"), col("line_cents"), col("line_total_cents")
    )
    return joined.withColumn("final_price_usd", from_cents(allocated_cents)).drop(
        "line_cents"
    )


def sales_lines(
    deliveries: Deliveries,
    order_columns: Sequence[str] = ("order_date",),
    line_columns: Sequence[str] = ("quantity",),
) -> DataFrame:
    """Return one row per line that has a matching order, with the selected columns and ``final_price_usd``."""
    headers = get_latest_orders(deliveries.orders, "total_amount_usd", *order_columns)
    lines = get_latest_lines(
        deliveries.lines,
        "final_price",
        *line_columns,
        sift=deliveries.sift,
        resent=deliveries.resent_lines
    )
    return allocate_usd(headers, lines, deliveries.huge_orders)


def sales_since(
    build: Callable[[Deliveries], DataFrame],
    bronze: BronzeTables,
    stage: Stage,
    first_day: date | None,
) -> DataFrame:
    """Build the sales lines dated on or after ``first_day``, or all lines if it is None.

    Only records for orders with any version in that range are sorted and shuffled; ``stage`` materializes them.
    """
    if first_day is None:
        return build(Deliveries.in_bronze(bronze))
    start = timestamp_literal(datetime.combine(first_day, time(), UTC))
    recent_orders = bronze.orders.where(col("order_date") >= start)
    filtered = (
        semi_join(bronze.orders, "order_id", recent_orders),
        get_lines_for_orders(bronze.order_items, recent_orders),
    )
    return build(Deliveries.of(*map_concurrently(bronze.spark, stage, filtered))).where(
        col("order_date") >= start
    )


def with_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each line's product ``category``, defaulting to 'Unknown' if the product or its category is missing."""
    return skew_join(lines, categories, "product_id", "left").withColumn(
        "category", coalesce_unknown("category")
    )


def categorised_sales(
    deliveries: Deliveries, categories: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return sales lines with their product, quantity and category.

    Pass ``headers`` to supply the latest orders with additional columns. Categories are joined
    first, so the result is still partitioned by order when distinct orders are counted.
    """
    if headers is None:
        headers = get_latest_orders(deliveries.orders, "order_date", "total_amount_usd")
    lines = with_category(
        get_latest_lines(deliveries.lines, "product_id", "quantity", "final_price"),
        categories,
    )
    return allocate_usd(headers, lines, deliveries.huge_orders)


def units_sold(bronze: BronzeTables, date_filter: Column | None = None) -> DataFrame:
    """Return ``sale_date``, ``product_id`` and ``quantity`` for dated sales lines, without allocating USD.

    ``date_filter`` is a predicate on ``sale_date``. Lines for other dates are filtered out during the scan.
    """
    headers = get_latest_orders(bronze.orders, "order_date").where(
        "sale_date IS NOT NULL"
    )
    lines = bronze.order_items
    if date_filter is not None:
        headers = headers.where(date_filter)
        lines = get_lines_for_orders(
            lines,
            bronze.orders.withColumn("sale_date", utc_date("order_date")).where(
                date_filter
            ),
        )
    joined = skew_join(
        get_latest_lines(lines, "product_id", "quantity"), headers, "order_id"
    )
    return joined.select("sale_date", "product_id", "quantity")
