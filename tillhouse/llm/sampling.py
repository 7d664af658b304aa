"""Size-limited samples for model fitting. These are the only texts ever collected to the driver."""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.llm.corpus import sanitise_utf8
from tillhouse.session import create_local_df
from tillhouse.storage.scratch import staged

MIB = 2**20


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a sample's document count and total text size in bytes."""

    rows: int
    text_bytes: int


class Sample(NamedTuple):
    """Distinct, untruncated texts with their labels and weights (the number of labelled rows each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        return Sample(
            self.texts.filter(pa.array(mask, pa.bool_())),
            self.labels[mask],
            self.weights[mask],
        )


def _stratified_label_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample roughly the same number of ids per label, each with a ``rank`` uniformly distributed in [0, 1)."""
    labels = labels.select("doc_id", "label").where("label IS NOT NULL")
    counts = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").take(max_rows)
    )
    label_values = lit([label for label, _ in counts]).cast(
        ArrayType(labels.schema["label"].dataType)
    )
    weights = lit(
        [max(1.0, count * len(counts) / max_rows) for _, count in counts]
    ).cast("array<double>")
    weight = map_from_arrays(label_values, weights)[col("label")]
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    ranked = labels.withColumns({"weight": weight, "rank": uniform_hash * weight})
    return ranked.where("rank < 1").distinct().orderBy("rank", "label").limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample non-empty texts deterministically by hashing their ids.

    ``labels`` has ``doc_id`` and ``label`` columns; null labels are ignored. Ids are sampled from it
    first, so the corpus is scanned once and only the sampled texts are shuffled. Texts larger than
    a quarter of the byte limit are excluded.
    """
    sampled_ids = _stratified_label_sample(labels, limits.rows).withColumnRenamed(
        "doc_id", "drawn_id"
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    texts = texts.where(octet_length("text").between(1, limits.text_bytes // 4))
    texts = texts.join(
        broadcast(sampled_ids), col("doc_id").eqNullSafe(col("drawn_id"))
    )
    with staged(
        texts.groupBy("text", "label", "weight").agg(F.min("rank").alias("rank"))
    ) as examples:
        candidates = examples.withColumns(
            {"tie": xxhash64("text", "label"), "size": octet_length("text")}
        )
        sizes = (
            candidates.select("rank", "tie", "size")
            .orderBy("rank", "tie")
            .take(limits.rows)
        )
        running_totals = accumulate(row["size"] for row in sizes)
        selected_keys = [
            (row["tie"],)
            for row, total in zip(sizes, running_totals, strict=True)
            if total <= limits.text_bytes
        ]
        selected = candidates.join(
            broadcast(create_local_df(docs.sparkSession, selected_keys, "tie bigint")),
            "tie",
            "left_semi",
        )
        table = selected.withColumn("text", sanitise_utf8("text")).toArrow()
    table = table.sort_by([("rank", "ascending"), ("tie", "ascending")])
    return Sample(
        table["text"].combine_chunks(),
        table["label"].to_numpy(),
        table["weight"].to_numpy(),
    )


def sample_texts(docs: DataFrame, limits: SampleLimits) -> pa.Array:
    """Return an unlabelled sample of texts from ``docs``."""
    return sample_labelled_texts(
        docs, docs.select("doc_id", lit(0).alias("label")), limits
    ).texts
