"""Machine learning jobs over a directory of exports. Each holds out data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.text import ascii_lower, coalesce_unknown
from tillhouse.learning.categories import impute_categories
from tillhouse.learning.demand import forecast_demand
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.returns import predict_returns
from tillhouse.learning.segments import cluster_customers
from tillhouse.models.dimensions import current_categories
from tillhouse.models.sales import get_latest_lines, units_sold, with_category
from tillhouse.operators.joins import skew_join
from tillhouse.reports.customers import attributable_orders
from tillhouse.sources.exports import Exports

TRAIN_CUTOFF_DATE = date(2026, 1, 1)
FORECAST_START_DATE = date(2026, 1, 4)
HOLDOUT_MODULUS = 5


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by order count, spend and recency.

    Returns one row per buyer. Unlike the hash-based segments, these reflect actual purchase behaviour.
    """
    return cluster_customers(Exports(spark, data_dir).orders)


def return_prediction(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train on orders before the cutoff and predict the return probability of the remaining orders.

    Each row includes the actual outcome for model evaluation.
    """
    bronze = Exports(spark, data_dir)
    return predict_returns(
        bronze.orders, bronze.order_items, current_categories(bronze), train_before
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast four weeks of daily units per category and compare with actual sales.

    Trains only on data before ``first_day``. A flat four-week mean is included as a baseline.
    """
    bronze = Exports(spark, data_dir)
    return forecast_demand(
        with_category(units_sold(bronze), current_categories(bronze)), first_day
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Recommend ten catalog products to each buyer, based on all purchases before the cutoff.

    Products that the buyer has already purchased are excluded.
    """
    bronze = Exports(spark, data_dir)
    headers = attributable_orders(bronze.orders).where(col("sale_date") < train_before)
    purchases = skew_join(
        get_latest_lines(bronze.order_items, "product_id"), headers, "order_id"
    )
    catalog = current_categories(bronze).withColumn(
        "category", ascii_lower(coalesce_unknown("category"))
    )
    return recommend(skew_join(purchases, catalog, "product_id"))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a 20% holdout of the catalog.

    The predictions can fill the 'Unknown' rows of the category report; the holdout measures their accuracy.
    """
    is_holdout = col("product_id") % HOLDOUT_MODULUS == 0
    return impute_categories(Exports(spark, data_dir).products, is_holdout)
