"""Retail calendar: promotion dates and expected order volume."""

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    dayofmonth,
    dayofweek,
    lit,
    when,
)

from tillhouse.commerce import rules
from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import fill_missing_dates
from tillhouse.models.sales import get_latest_orders

SUNDAY, SATURDAY = 1, 7


def _get_promotion_field(date_col: ColumnOrName, field: str) -> Column:
    month = F.month(date_col)
    day_of_month = dayofmonth(date_col)
    return coalesce(
        *(
            when(
                (month == promotion.month) & (day_of_month == promotion.day),
                getattr(promotion, field),
            )
            for promotion in rules.PROMOTIONS
        )
    )


def promotion_name(date_col: ColumnOrName) -> Column:
    """Return the name of the promotion active on a date, or null if there is none."""
    return _get_promotion_field(date_col, "name")


def promotion_points(date_col: ColumnOrName) -> Column:
    """Return a date's extra promotional discount in percentage points, or 0 if there is none."""
    return coalesce(_get_promotion_field(date_col, "extra_discount"), lit(0)).cast(
        "bigint"
    )


def expected_orders(date_col: ColumnOrName) -> Column:
    """Return the expected order count for a date, using integer arithmetic and rounding down."""
    factors = (
        (dayofweek(date_col).isin(SATURDAY, SUNDAY), rules.WEEKEND_FACTOR),
        (dayofmonth(date_col) >= rules.MONTH_END_START_DAY, rules.MONTH_END_FACTOR),
        (promotion_name(date_col) == "black_friday", rules.BLACK_FRIDAY_FACTOR),
    )
    numerator = prod(
        (
            when(condition, factor.numerator).otherwise(factor.denominator)
            for condition, factor in factors
        ),
        start=lit(rules.BASE_DAILY_ORDERS),
    )
    return call_function(
        "div", numerator, lit(prod(factor.denominator for _, factor in factors))
    )


def compare_volume_to_calendar(orders: DataFrame) -> DataFrame:
    """Compare actual and expected order counts for every date in the period.

    A ``volume_index`` of 1 means the date's share of all orders matches its expected share.
    """
    headers = get_latest_orders(orders, "order_date").where("sale_date IS NOT NULL")
    daily_df = fill_missing_dates(
        headers.groupBy("sale_date").agg(count("*").alias("actual_orders")), "sale_date"
    )
    daily_df = daily_df.select(
        "sale_date",
        expected_orders("sale_date").alias("expected_orders"),
        "actual_orders",
    )

    def share_of_total(col_name: str) -> Column:
        return col(col_name) / F.sum(col_name).over(Window.partitionBy())

    return daily_df.withColumn(
        "volume_index",
        share_of_total("actual_orders") / share_of_total("expected_orders"),
    )
