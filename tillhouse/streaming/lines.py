"""Deduplication and data quality checks for the order line stream."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import skew_join
from tillhouse.operators.latest import collect_distinct_hours, filter_by_hours
from tillhouse.quality.suites import INVALID_QUANTITY_CONDITION
from tillhouse.storage.table import StoredTable
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    merge_deltas_idempotently,
    append_batch_idempotently,
    start_foreach_batch,
)


class DistinctLineDeliveries:
    """Deduplicates order lines that were loaded more than once, preserving re-sent versions.

    Duplicates share an ``ingestion_ts``, so each batch is compared only with stored records from
    the same ingestion hours. No other key state is needed, and late records are never dropped.
    """

    KEYS = ["order_item_id", "ingestion_ts"]

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.deliveries = StoredTable(
            spark, f"{root}/deliveries", sort_by=["ingestion_ts"]
        )

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch(lines, self.root, trigger, self.write_batch)

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        new_lines = lines.dropDuplicates(self.KEYS)
        if self.deliveries.exists():
            new_lines = new_lines.join(
                self.remembered_for(lines), self.KEYS, "left_anti"
            )
        append_batch_idempotently(
            self.deliveries, new_lines.select(lines.columns), batch_id
        )

    def remembered_for(self, lines: DataFrame) -> DataFrame:
        """Return the stored deduplication keys for the batch's ingestion hours."""
        hours = lines.agg(collect_distinct_hours("ingestion_ts")).first()[0]
        return filter_by_hours(self.deliveries.read(), "ingestion_ts", hours).select(
            self.KEYS
        )

    def read(self) -> DataFrame:
        return self.deliveries.read()


class LineQualityLog:
    """Counts the lines that fail data quality checks per load. A load may span batches in any order."""

    CHECKS = {
        "null_references": "order_id IS NULL OR product_id IS NULL",
        "bad_quantities": INVALID_QUANTITY_CONDITION,
        "bad_amounts": "final_price <= 0",
        "unknown_products": "product_id IS NOT NULL AND listed IS NULL",
    }

    def __init__(self, spark: SparkSession, root: str, products: DataFrame):
        self.root = root
        self.listed = products.select(
            "product_id", lit(True).alias("listed")
        ).distinct()
        self.log = StoredTable(spark, f"{root}/log")

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        projected = lines.select(
            "ingestion_ts", "order_id", "product_id", "quantity", "final_price"
        )
        return start_foreach_batch(projected, self.root, trigger, self.write_batch)

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        failure_conditions = {
            name: expr(condition) for name, condition in self.CHECKS.items()
        }
        counts = (
            skew_join(lines, self.listed, "product_id", "left")
            .groupBy("ingestion_ts")
            .agg(
                count("*").alias("total_rows"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in failure_conditions.items()
                ),
                count_if(reduce(or_, failure_conditions.values())).alias(
                    "failing_rows"
                ),
            )
        )
        merge_deltas_idempotently(self.log, counts, ["ingestion_ts"], batch_id)

    def read(self) -> DataFrame:
        return self.log.read()
