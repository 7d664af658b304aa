"""Sales reports. Order lines are aggregated by day, month or product before any window function runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    exists,
    explode,
    lag,
    lit,
    rank,
    row_number,
    try_divide,
    when,
)

from tillhouse.commerce.calendar import promotion_name
from tillhouse.functions.dates import fill_missing_dates, month_start, year_month
from tillhouse.functions.money import from_cents, sum_or_zero, to_cents
from tillhouse.functions.text import coalesce_unknown

BASELINE_WEEKS = 4


def kpi_trends(daily_sales: DataFrame) -> DataFrame:
    """Fill date gaps in the daily aggregate, then compute average order value and rolling revenue metrics."""
    dated_sales = daily_sales.where("sale_date IS NOT NULL")
    revenue = coalesce(to_cents("total_amount_usd"), lit(0)).alias("cents")
    daily_totals = fill_missing_dates(
        dated_sales.select("sale_date", "total_orders", revenue), "sale_date"
    )
    date_window = Window.orderBy("sale_date")
    mtd_window = Window.partitionBy(month_start("sale_date")).orderBy("sale_date")
    return daily_totals.select(
        "sale_date",
        "total_orders",
        from_cents("cents").alias("revenue_usd"),
        try_divide(from_cents("cents"), "total_orders").alias("avg_order_usd"),
        from_cents(F.sum("cents").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum("cents").over(mtd_window)).alias("revenue_mtd"),
        from_cents(col("cents") - lag("cents", 7).over(date_window)).alias(
            "change_vs_last_week"
        ),
    )


def monthly_category_performance(sales: DataFrame) -> DataFrame:
    """Compute revenue, returns, share, rank and previous-month revenue per month and category."""
    cents = to_cents("final_price_usd")
    dated_sales = sales.where("sale_date IS NOT NULL")
    monthly_totals = dated_sales.groupBy(
        month_start("sale_date").alias("month"), "category"
    ).agg(
        sum_or_zero(cents).alias("cents"),
        sum_or_zero(when(col("order_status") == "returned", cents)).alias("returned"),
    )
    month_window = Window.partitionBy("month")
    category_window = Window.partitionBy("category").orderBy("month")
    has_previous_month = lag("month").over(category_window) == add_months("month", -1)
    return monthly_totals.select(
        year_month("month").alias("year_month"),
        "category",
        from_cents("cents").alias("revenue_usd"),
        from_cents("returned").alias("returned_usd"),
        try_divide("cents", F.sum("cents").over(month_window)).alias("revenue_share"),
        rank().over(month_window.orderBy(desc("cents"))).alias("revenue_rank"),
        from_cents(when(has_previous_month, lag("cents").over(category_window))).alias(
            "previous_revenue_usd"
        ),
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by every subset of month, ``category`` and ``state``; rolled-up dimensions are null.

    A plain cube with a distinct count would shuffle each line eight times. An order has one month
    and one state, so order counts are additive across those dimensions. Each line is therefore counted
    only twice, with and without its category, and the remaining subtotals come from that small aggregate.
    """
    lines = sales.select(
        "order_id",
        month_start("sale_date").alias("month"),
        coalesce_unknown("state").alias("state"),
        explode(array("category", lit(None))).alias("category"),
        "quantity",
        to_cents("final_price_usd").alias("cents"),
    )
    base_totals = lines.groupBy("month", "state", "category").agg(
        count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("items"),
        F.sum("cents").alias("cents"),
    )
    base_totals = base_totals.withColumn(
        "year_month", coalesce_unknown(year_month("month"))
    )
    grouping_sets = [
        ["category", *dimensions]
        for dimensions in (["year_month", "state"], ["year_month"], ["state"], [])
    ]
    return base_totals.groupingSets(
        grouping_sets, "year_month", "category", "state"
    ).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("items").alias("total_items"),
        from_cents(F.sum("cents")).alias("total_amount_usd"),
    )


def best_sellers(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by USD revenue in each category, breaking ties by ascending id."""
    totals = (
        sales.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            sum_or_zero(to_cents("final_price_usd")).alias("cents"),
            sum_or_zero("quantity").alias("units"),
            count_distinct("order_id").alias("total_orders"),
        )
    )
    enriched = totals.join(products, "product_id", "left").withColumn(
        "category", coalesce_unknown("category")
    )
    position = row_number().over(
        Window.partitionBy("category").orderBy(desc("cents"), "product_id")
    )
    ranked = enriched.withColumn("position", position).where(col("position") <= top_n)
    return ranked.select(
        "category",
        "position",
        "product_id",
        "title",
        from_cents("cents").alias("revenue_usd"),
        "units",
        "total_orders",
    )


def _baseline_target_dates() -> list[Column]:
    """Return ``sale_date`` and the later dates whose baselines include it."""
    return [date_add("sale_date", 7 * weeks) for weeks in range(BASELINE_WEEKS + 1)]


def is_promotion_or_baseline_day() -> Column:
    """Return whether ``sale_date`` is a promotion or baseline day needed by ``compute_promotion_lift``."""
    return exists(
        array(*_baseline_target_dates()), lambda day: promotion_name(day).isNotNull()
    )


def compute_promotion_lift(units: DataFrame) -> DataFrame:
    """Compare each category's promotion-day units with the same-weekday mean of the previous four weeks."""
    daily_units = units.groupBy("sale_date", "category").agg(
        sum_or_zero("quantity").alias("units")
    )
    candidates = daily_units.withColumn(
        "promo_date", explode(array(*_baseline_target_dates()))
    )
    candidates = candidates.withColumn("promotion", promotion_name("promo_date"))
    is_promo_day = col("sale_date") == col("promo_date")
    totals = (
        candidates.where("promotion IS NOT NULL")
        .groupBy("promo_date", "category", "promotion")
        .agg(
            sum_or_zero(when(is_promo_day, col("units"))).alias("promo_units"),
            (sum_or_zero(when(~is_promo_day, col("units"))) / BASELINE_WEEKS).alias(
                "baseline_units"
            ),
            bool_or(is_promo_day).alias("sold"),
        )
    )
    with_sales_flag = totals.withColumn(
        "sold", bool_or("sold").over(Window.partitionBy("promo_date"))
    )
    lift = when(col("baseline_units") > 0, col("promo_units") / col("baseline_units"))
    return with_sales_flag.where("sold").drop("sold").withColumn("lift", lift)
