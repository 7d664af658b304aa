"""Line prices, order totals and currency conversion, all exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from tillhouse.commerce import rules
from tillhouse.commerce.calendar import promotion_name, promotion_points
from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import divide_rounded, from_cents, to_cents
from tillhouse.models.sales import get_latest_lines, get_latest_orders
from tillhouse.operators.joins import skew_join
from tillhouse.operators.numbering import number_rows

HEADER_TOLERANCE_CENTS = 1


def _percent_of_gross(price: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return an unrounded percentage of price times quantity, in hundredths of a cent."""
    return to_cents(price) * col("quantity") * as_column(percent)


def _round_to_cents(cent_hundredths: Column) -> Column:
    return divide_rounded(cent_hundredths, 100)


def reprice(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Reprice each line at its product's ``price`` in ``prices`` and compare with the booked amount."""
    latest_lines = get_latest_lines(
        order_lines, "product_id", "quantity", "discount_pct", "final_price"
    )
    priced_lines = skew_join(
        latest_lines, prices.select("product_id", "price"), "product_id", "left"
    )
    net_cents = _round_to_cents(_percent_of_gross("price", 100 - col("discount_pct")))
    discount_cents = _round_to_cents(_percent_of_gross("price", "discount_pct"))
    return priced_lines.select(
        "order_item_id",
        "product_id",
        col("price").alias("list_price"),
        from_cents(net_cents).alias("new_final_price"),
        from_cents(discount_cents).alias("new_discount_amount"),
        from_cents(net_cents - to_cents("final_price")).alias("price_change"),
    )


def split_promotion_discounts(order_lines: DataFrame) -> DataFrame:
    """Split each line's discount into base and promotional parts and compute the promotion cost."""
    latest_lines = get_latest_lines(
        order_lines, "order_date", "discount_pct", "unit_price", "quantity"
    )
    dated_df = latest_lines.withColumn("day", utc_date("order_date"))
    enriched_df = dated_df.withColumns(
        {"promotion": promotion_name("day"), "extra_discount": promotion_points("day")}
    )
    cost_cents = _round_to_cents(_percent_of_gross("unit_price", "extra_discount"))
    return enriched_df.select(
        "order_item_id",
        "promotion",
        "extra_discount",
        (col("discount_pct") - col("extra_discount")).alias("base_discount_pct"),
        from_cents(cost_cents).alias("promotion_cost"),
    )


def reconcile_headers(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Recompute order totals from unrounded line amounts and reconcile them with the headers."""
    latest_lines = get_latest_lines(
        order_lines, "unit_price", "quantity", "discount_pct"
    ).where("order_id IS NOT NULL")
    order_totals = latest_lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        _round_to_cents(
            F.sum(_percent_of_gross("unit_price", 100 - col("discount_pct")))
        ).alias("net"),
        _round_to_cents(F.sum(_percent_of_gross("unit_price", "discount_pct"))).alias(
            "discount"
        ),
    )
    headers = get_latest_orders(orders, "total_amount_local").withColumn(
        "has_header", lit(True)
    )
    within_tolerance = (
        F.abs(col("net") - to_cents("total_amount_local")) <= HEADER_TOLERANCE_CENTS
    )
    status = (
        when(col("has_header").isNull(), "no_header")
        .when(col("lines").isNull(), "no_lines")
        .when(within_tolerance, "match")
        .otherwise("mismatch")
    )
    return order_totals.join(headers, "order_id", "full").select(
        "order_id",
        coalesce("lines", lit(0)).alias("line_count"),
        from_cents("net").alias("lines_total"),
        from_cents("discount").alias("lines_discount"),
        col("total_amount_local").alias("header_total"),
        status.alias("status"),
    )


def convert_to_usd(orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert order totals to USD at the order date's latest positive FX rate, or the fallback rate.

    Currency codes must match exactly. Unknown currencies get a null rate and converted amount.
    """
    valid_rates = fx_rates.where(
        (col("rate") > 0) & col("currency").isin(list(rules.FALLBACK_RATES))
    )
    daily_rates = valid_rates.groupBy(
        "currency", utc_date("fetched_at").alias("sale_date")
    ).agg(max_by("rate", "fetched_at").alias("quote"))
    headers = get_latest_orders(
        orders, "order_date", "currency", "total_amount_local", "total_amount_usd"
    )
    currency = col("currency")
    rates_by_source = {
        "fixed": when(currency == "USD", 1.0),
        "quote": col("quote"),
        "fallback": coalesce(
            *(
                when(currency == code, rate)
                for code, rate in rules.FALLBACK_RATES.items()
            )
        ),
    }
    orders_with_rates = skew_join(
        headers, daily_rates, ["currency", "sale_date"], "left"
    ).withColumns(
        {
            "rate": coalesce(*rates_by_source.values()),
            "rate_source": coalesce(
                *(
                    when(rate.isNotNull(), source)
                    for source, rate in rates_by_source.items()
                )
            ),
        }
    )
    usd_cents = divide_rounded(
        to_cents("total_amount_local"), col("rate").cast("decimal(38,20)")
    )
    return orders_with_rates.select(
        "order_id",
        "currency",
        "rate",
        "rate_source",
        from_cents(usd_cents).alias("converted_usd"),
        from_cents(usd_cents - to_cents("total_amount_usd")).alias("difference_usd"),
    )


def assign_price_tiers(prices: DataFrame) -> DataFrame:
    """Rank products into price tiers and split each tier's weight evenly among its products."""
    order_by = [col("price").desc_nulls_last(), "product_id"]
    ranked_df, count = number_rows(
        prices.select("product_id", "price"), order_by, "price_rank"
    )
    top_n = int(count * rules.TOP_TIER_SHARE)
    weights = {
        tier: rules.TIER_WEIGHTS[tier] / max(n, 1)
        for tier, n in (("top", top_n), ("rest", count - top_n))
    }
    is_top_tier = col("price_rank") <= top_n
    return ranked_df.withColumns(
        {
            "tier": when(is_top_tier, "top").otherwise("rest"),
            "weight": when(is_top_tier, weights["top"]).otherwise(weights["rest"]),
        }
    )
