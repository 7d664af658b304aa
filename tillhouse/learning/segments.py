"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.money import from_cents
from tillhouse.reports.customers import attributable_orders, buyer_totals
from tillhouse.session import map_concurrently
from tillhouse.storage.scratch import cached

NUM_SEGMENTS = 4
SEEDS = range(6)
FEATURE_COLUMNS = ("order_count", "spend_usd", "recency_days")


def cluster_customers(orders: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each buyer's RFM features and k-means ``cluster``.

    The features are heavy-tailed, so they are log-scaled and standardised first. K-means can converge
    to a poor local optimum, so several seeds are fitted concurrently and the lowest-cost model is used.
    """
    buyers = buyer_totals(attributable_orders(orders, "total_amount_usd")).select(
        "user_id",
        col("orders").alias("order_count"),
        from_cents("cents").alias("spend_usd"),
        "recency_days",
    )
    log_features = [log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS]
    num_buyers, means, stddevs = buyers.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if num_buyers == 0:
        return buyers.withColumn("cluster", lit(0))
    scaled = (
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    points = buyers.withColumn("features", array_to_vector(array(*scaled)))

    with cached(points.select("features")) as training:

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=num_segments,
                seed=seed,
                maxIter=40,
                tol=0.005,
                predictionCol="cluster",
            ).fit(training)

        models = map_concurrently(orders.sparkSession, fit_kmeans, SEEDS)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
