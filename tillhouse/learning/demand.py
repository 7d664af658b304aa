"""Daily demand forecast per category: an exponentially smoothed level scaled by calendar seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, lit, sequence, when

from tillhouse.commerce.calendar import expected_orders
from tillhouse.functions.money import sum_or_zero
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 28
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 21


def forecast_demand(
    units: DataFrame, first_day: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily units per category from ``first_day``, alongside actual units and a flat baseline.

    A category's level is the exponentially weighted ratio of units sold to the calendar's expected
    orders. Days with no sales in any category indicate a missed load rather than zero demand, and
    are excluded. The forecast only uses data from before ``first_day``.
    """
    daily = (
        units.where("quantity > 0")
        .groupBy("category", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    daily = materialize(daily)
    history = daily.where(col("sale_date") < first_day)
    last_day = history.select(F.max("sale_date")).scalar()
    history = history.withColumn(
        "weight", F.pow(0.5, datediff(last_day, "sale_date") / HALF_LIFE_DAYS)
    )
    observed_days = history.select("sale_date", "weight").distinct()
    exposure = observed_days.select(
        F.sum(col("weight") * expected_orders("sale_date"))
    ).scalar()

    is_recent = col("sale_date") >= first_day - timedelta(BASELINE_DAYS)
    levels = history.groupBy("category").agg(
        F.sum(col("weight") * col("units")).alias("weighted_units"),
        (sum_or_zero(when(is_recent, col("units"))) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
    )
    forecast_dates = sequence(lit(first_day), lit(first_day + timedelta(horizon - 1)))
    forecast = col("weighted_units") / exposure * expected_orders("sale_date")
    return (
        levels.withColumn("sale_date", explode(forecast_dates))
        .join(daily, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            coalesce("units", lit(0)).alias("actual_units"),
            "baseline_units",
            F.round(forecast, 4).alias("forecast_units"),
        )
    )
