"""Corpus tables, and helpers for sorting and filtering documents that tolerate null or duplicate ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_join

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory with one ``<name>.parquet`` per table."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        )

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self._read("labels", "doc_id bigint, quality bigint, toxic bigint")

    @property
    def pages(self) -> DataFrame:
        return self._read("pages", "page_id bigint, url string, html string")

    @property
    def benchmark(self) -> DataFrame:
        """Test items that must not leak into training data."""
        return self._read("benchmark", "item_id bigint, text string")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def sanitise_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD. Spark allows bytes that Python cannot decode."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout used for model evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def select_training_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label`` for the rows in the training split."""
    return df.where(~held_out()).select("doc_id", col(label_col).alias("label"))


def document_key() -> Column:
    """Build a composite key from id and text hash, which distinguishes documents with null or duplicate ids.

    The key is cast to the exact type it has when read back from Parquet, since joining on mismatched
    types would add a shuffle.
    """
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("key")
    )


def _key_documents(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("document"))


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``key`` column of ``keys``, preserving all document columns."""
    return skew_join(
        _key_documents(docs), keys.select("key"), "key", "left_anti"
    ).select("document.*")


def select_distinct_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document per key in ``keys``. Duplicates are dropped before the shuffle, which the join reuses."""
    return (
        _key_documents(docs)
        .dropDuplicates(["key"])
        .join(keys.select("key"), "key", "left_semi")
        .select("document.*")
    )


def sort_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Sort documents globally, breaking ties by text hash. Salting may split duplicates across partitions."""
    salted = docs.select(
        *columns,
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("salt"),
        "text",
    )
    partitioned = salted.repartitionByRange(*columns, "text_hash", "salt")
    return partitioned.sortWithinPartitions(*columns, "text_hash").select(
        *columns, sanitise_utf8("text")
    )
