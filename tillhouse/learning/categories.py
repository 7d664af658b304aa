"""Naive Bayes classification of product categories from catalog text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    VarianceThresholdSelector,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract_all,
)

from tillhouse.functions.text import UNKNOWN, ascii_lower
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.skew import repartition_for_parallelism
from tillhouse.storage.scratch import materialize

# All tokens are hashed into this many features, with no vocabulary cutoff.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.3

# Upweight title tokens: the title identifies the product, while descriptions also mention other products.
TITLE_WEIGHT = 2


def _extract_distinct_words(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(r"\p{L}+"), 0)
    )


def _build_feature_tokens() -> Column:
    """Build word, brand and price bucket tokens, plus a constant token so no feature vector is empty."""
    price_bucket = floor(log2(greatest("price", lit(1))))
    attributes = array(
        concat(lit("brand:"), "brand"),
        concat(lit("price:"), price_bucket),
        lit("product"),
    )
    return concat(
        *[_extract_distinct_words("title")] * TITLE_WEIGHT,
        _extract_distinct_words("description"),
        array_compact(attributes),
    )


def impute_categories(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Return a ``predicted_category`` for bronze products that are unlabelled or match ``is_holdout``.

    Holdout products retain their ``known_category`` for evaluation.
    Labels are lowercased, and the placeholder 'Unknown' is treated as missing.
    """
    latest_products = get_latest_rows(
        products, "id", ["category", "title", "description", "brand", "price"]
    )
    label = nullif(ascii_lower("category"), lit(UNKNOWN.lower()))
    features_df = repartition_for_parallelism(latest_products).select(
        col("id").alias("product_id"),
        label.alias("known_category"),
        _build_feature_tokens().alias("tokens"),
    )
    features_df = materialize(
        features_df.withColumn(
            "trains", col("known_category").isNotNull() & ~is_holdout
        )
    )
    features_df = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=NUM_HASH_FEATURES
    ).transform(features_df)
    train_df = features_df.where("trains")
    inference_df = features_df.where("NOT trains")

    # Drop zero-variance features: smoothing unused hash buckets would favour the largest categories.
    selector = VarianceThresholdSelector(featuresCol="hashed", outputCol="features")
    labels = [
        row[0]
        for row in train_df.select("known_category")
        .distinct()
        .orderBy("known_category")
        .take(2)
    ]
    if (
        len(labels) < 2
        or not (selector_model := selector.fit(train_df)).selectedFeatures
    ):
        fallback_label = lit(labels[0] if labels else None).cast("string")
        return inference_df.select(
            "product_id", "known_category", fallback_label.alias("predicted_category")
        )

    indexer = StringIndexer(
        inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    model = Pipeline(
        stages=[selector_model, NaiveBayes(smoothing=SMOOTHING), decoder]
    ).fit(indexer.transform(train_df))
    return model.transform(inference_df).select(
        "product_id", "known_category", "predicted_category"
    )
