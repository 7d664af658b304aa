"""Order return prediction using logistic regression trained on historical orders."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    avg,
    coalesce,
    collect_set,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sort_array,
    split,
    when,
)

from tillhouse.commerce.rules import RETURN_PERCENT
from tillhouse.functions.text import ascii_lower
from tillhouse.models.sales import get_latest_lines, get_latest_orders
from tillhouse.operators.joins import skew_join
from tillhouse.quality.suites import ORDER_STATUSES
from tillhouse.storage.scratch import materialize

# Number of feature hashing buckets for categories and payment methods.
NUM_HASH_FEATURES = 2**14

# Prior weight, in orders, for smoothing a customer's return rate towards the global rate.
PRIOR_ORDERS = 20


def _hash_feature(column: str) -> Column:
    """Hash a column's value into one of NUM_HASH_FEATURES buckets, bounding the number of tokens per order."""
    return when(
        F.col(column).isNotNull(), pmod(F.hash(lit(column), column), NUM_HASH_FEATURES)
    )


def _aggregate_line_features(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the line count, maximum discount and distinct category tokens for each order."""
    tokens = categories.select("product_id", _hash_feature("category").alias("token"))
    enriched_lines = skew_join(
        get_latest_lines(lines, "product_id", "discount_pct"),
        tokens,
        "product_id",
        "left",
    )
    return enriched_lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.max("discount_pct").alias("discount"),
        collect_set("token").alias("categories"),
    )


def _with_customer_return_rate(orders: DataFrame, global_rate: float) -> DataFrame:
    """Add the log of the customer's smoothed, leave-one-out return rate over the training orders."""
    history = (
        orders.where("label IS NOT NULL")
        .groupBy("user_id")
        .agg(count("*").alias("past_orders"), F.sum("label").alias("past_returns"))
    )
    other_orders = expr("coalesce(past_orders - if(label IS NULL, 0, 1), 0)")
    other_returns = expr("coalesce(past_returns - coalesce(label, 0), 0)")
    smoothed_rate = (other_returns + global_rate * PRIOR_ORDERS) / (
        other_orders + PRIOR_ORDERS
    )
    return skew_join(orders, history, "user_id", "left").withColumn(
        "customer_rate", log(smoothed_rate)
    )


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over the training schema."""
    numeric_cols = [
        F.col("customer_rate"),
        log1p(greatest("total_amount_usd", lit(0))),
        log1p("lines"),
        least(greatest("discount", lit(0)), lit(50)),
    ]
    numeric_cols = [coalesce(col.cast("double"), lit(0.0)) for col in numeric_cols]
    tokens = array_append(
        coalesce("categories", array()), _hash_feature("payment_method")
    )
    tokens = sort_array(array_compact(tokens))

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=NUM_HASH_FEATURES
    )
    assembler = VectorAssembler(inputCols=["measures", "hashed"], outputCol="features")
    inputs = training.select(
        "label",
        array_to_vector(array(*numeric_cols)).alias("measures"),
        tokens.alias("tokens"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(
        assembler.transform(hashing_tf.transform(inputs))
    )

    # Round the weights for reproducibility: floating-point sums across partitions vary slightly between runs.
    weights = model.coefficients.toArray().round(5).tolist()
    token_weights = split(
        lit(" ".join(map(str, weights[len(numeric_cols) :]))), " "
    ).cast("array<double>")
    margin = aggregate(
        tokens,
        sum(
            (weight * col for weight, col in zip(weights, numeric_cols)),
            lit(round(model.intercept, 5)),
        ),
        lambda acc, token: acc + token_weights[pmod(F.hash(token), NUM_HASH_FEATURES)],
    )
    return 1 / (1 + exp(-margin))


def predict_returns(
    orders: DataFrame, lines: DataFrame, categories: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on orders before ``cutoff_date`` and predict a ``return_probability`` for the remaining orders.

    A scored order's status is only used for ``is_returned`` and never leaks into the features.
    """
    categories = categories.select(
        "product_id", ascii_lower("category").alias("category")
    )
    headers = get_latest_orders(
        orders,
        "user_id",
        "order_date",
        "order_status",
        "payment_method",
        "total_amount_usd",
    )
    headers = headers.where(
        F.col("sale_date").isNotNull() & F.col("order_status").isin(*ORDER_STATUSES)
    )
    is_returned = F.col("order_status") == "returned"
    headers = headers.withColumns(
        {
            "is_returned": is_returned,
            "label": when(F.col("sale_date") < cutoff_date, is_returned.cast("int")),
        }
    )
    features = materialize(
        headers.join(_aggregate_line_features(lines, categories), "order_id", "left")
    )

    global_rate = features.agg(avg("label")).first()[0]
    if global_rate in (None, 0, 1):
        probability = lit(RETURN_PERCENT / 100 if global_rate is None else global_rate)
    else:
        features = _with_customer_return_rate(features, global_rate)
        probability = _fit_probability_expr(features.where("label IS NOT NULL"))
    return features.where("label IS NULL").select(
        "order_id", "is_returned", probability.alias("return_probability")
    )
