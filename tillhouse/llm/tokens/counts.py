"""Exact token counts from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. There are fewer than
sqrt(2 * total tokens) such rows, and their suffix sums give totals, quantiles and truncation
statistics without rescanning the texts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillhouse.llm.tokens.encoding import ENCODING_CHUNK_BYTES, Vocabulary
from tillhouse.llm.workers import Columns, with_text_columns
from tillhouse.storage.scratch import materialize

# Lengths are pre-aggregated into buckets this wide, so the single-partition window sees only one row per bucket.
LENGTH_BUCKET_WIDTH = 64


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count ``documents`` by the token ``length`` of their full ``text``.

    Null and empty texts have length 0, duplicate rows are counted separately, and other columns are
    ignored. The histogram is materialized for reuse. Empty input gives an empty histogram, and any
    statistics derived from it are empty too.
    """

    def count_tokens(texts: pa.Array) -> Columns:
        return {"length": np.diff(vocabulary.encoder.encode(texts).bounds)}

    lengths = with_text_columns(
        docs.select("text"), "text", count_tokens, "length bigint", ENCODING_CHUNK_BYTES
    )
    return materialize(lengths.groupBy("length").agg(count("*").alias("documents")))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add the document and token counts at greater lengths, the overall totals and ``next_length`` to each row."""
    bucketed = histogram.selectExpr(
        "*", "length * documents AS tokens", f"length DIV {LENGTH_BUCKET_WIDTH} AS band"
    )
    buckets = bucketed.groupBy("band").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.min("length").alias("length"),
    )
    # Descending running sums take one pass, whereas forward-looking window frames would take one per row.
    later_buckets = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_buckets = later_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_in_bucket = (
        Window.partitionBy("band")
        .orderBy(desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = ("documents", "tokens")
    buckets = buckets.select(
        "band",
        F.min("length").over(later_buckets).alias("length_beyond"),
        *(
            zeroifnull(F.sum(name).over(later_buckets)).alias(f"{name}_beyond")
            for name in measures
        ),
        *(F.sum(name).over(all_buckets).alias(f"total_{name}") for name in measures),
    )
    suffix_sums = {
        name: zeroifnull(F.sum(name).over(later_in_bucket)) + col(f"{name}_beyond")
        for name in measures
    }
    return bucketed.join(buckets, "band").select(
        "length",
        "documents",
        coalesce(F.min("length").over(later_in_bucket), "length_beyond").alias(
            "next_length"
        ),
        *(suffix_sums[name].alias(f"longer_{name}") for name in measures),
        *(f"total_{name}" for name in measures),
    )


def context_limit_stats(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for every ``context_limit`` from the minimum to the maximum document length.

    ``documents`` counts documents of exactly that length and ``documents_cut`` counts longer ones.
    ``quantile`` is the fraction of documents that fit. ``truncated_tokens`` is how many of
    ``total_tokens`` remain after truncating every document to the limit. A limit below this range
    retains ``limit * total_documents`` tokens, and a limit above it retains all tokens.
    """
    max_limit = coalesce(col("next_length") - 1, "length")
    # Explode in two stages so that a wide gap between lengths never produces one huge array.
    steps = with_suffix_sums(histogram).withColumn(
        "step", explode(sequence("length", max_limit, lit(LENGTH_BUCKET_WIDTH)))
    )
    limits = steps.withColumn(
        "limit",
        explode(
            sequence("step", least(col("step") + LENGTH_BUCKET_WIDTH - 1, max_limit))
        ),
    )
    return limits.selectExpr(
        "limit AS context_limit",
        "if(limit = length, documents, 0) AS documents",
        "longer_documents AS documents_cut",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + limit * longer_documents AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, for each ``quantile``, the smallest ``length`` that covers at least that fraction of documents."""
    candidates = with_suffix_sums(histogram).withColumn(
        "quantile", explode(lit(list(map(float, quantiles))))
    )
    rank = greatest(
        ceil(col("quantile").cast("decimal(13, 12)") * col("total_documents")), lit(1)
    )
    cumulative_docs = col("total_documents") - col("longer_documents")
    return candidates.where(
        rank.between(cumulative_docs - col("documents") + 1, cumulative_docs)
    ).select("quantile", "length")
