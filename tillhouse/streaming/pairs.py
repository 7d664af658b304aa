"""Interval joins that match each order line to every version of its order ingested within a time window.

Both streams arrive in ``ingestion_ts`` order, and exact duplicates are dropped. ``OrderLinePairs`` suits
nightly loads and backfills; ``WatermarkedOrderLinePairs`` suits trigger intervals of seconds or minutes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal, to_micros, micros_between
from tillhouse.operators.joins import skew_join
from tillhouse.storage.table import StoredTable
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch_idempotently,
    start_foreach_batch,
    is_batch_committed,
    start,
)

JOIN_WINDOW = timedelta(hours=48)

# Records are expected in ingestion order. State is retained this much longer for slightly late ones.
OUT_OF_ORDER_TOLERANCE = timedelta(hours=1)

PAIR_COLUMN_TYPES = {
    "order_item_id": "string",
    "line_ts": "timestamp",
    "order_ts": "timestamp",
    "order_id": "string",
    "user_id": "bigint",
    "order_status": "string",
    "product_id": "bigint",
    "final_price": "double",
}
HEADER_COLUMNS = ("order_id", "order_ts", "user_id", "order_status")
LINE_COLUMNS = ("order_id", "line_ts", "order_item_id", "product_id", "final_price")


def _format_interval(duration: timedelta) -> str:
    """Format a duration for use as a watermark delay or in an INTERVAL literal."""
    return f"{duration.total_seconds():.0f} seconds"


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("ingestion_ts", "order_ts").select(*HEADER_COLUMNS)


def _select_order_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.where("order_id IS NOT NULL")
        .withColumnRenamed("ingestion_ts", "line_ts")
        .select(*LINE_COLUMNS)
    )


def _arrived_within(window: timedelta) -> Column:
    return F.abs(micros_between("order_ts", "line_ts")) <= to_micros(window)


class OrderLinePairs:
    """Joins each micro-batch with ``recent``, a state table of records that may still match.

    Using a batch join drops duplicates before the shuffle and lets Spark split partitions skewed
    by large orders. Each batch rereads the whole join window, so batches should be large.
    """

    def __init__(self, spark: SparkSession, root: str, within: timedelta = JOIN_WINDOW):
        self.root = root
        self.within = within
        self.pairs = StoredTable(spark, f"{root}/pairs")
        self.recent = StoredTable(spark, f"{root}/recent")

    def start(
        self, orders: DataFrame, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        combined = _select_order_headers(orders).unionByName(
            _select_order_lines(lines), allowMissingColumns=True
        )
        return start_foreach_batch(combined, self.root, trigger, self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append new pairs before updating the join state, so a retry sees the same state."""
        if is_batch_committed(self.recent, batch_id):
            return
        records = batch.withColumn("is_new", lit(True))
        if self.recent.exists():
            records = records.unionByName(
                self.recent.read().withColumn("is_new", lit(False))
            )
        append_batch_idempotently(self.pairs, self._new_pairs(records), batch_id)
        self.recent.overwrite(
            self._still_needed(records.drop("is_new")).distinct(), batch_id=batch_id
        )

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _new_pairs(self, records: DataFrame) -> DataFrame:
        is_new = bool_and("is_new")
        headers = (
            records.where("order_ts IS NOT NULL")
            .groupBy(*HEADER_COLUMNS)
            .agg(is_new.alias("header_is_new"))
        )
        lines = (
            records.where("line_ts IS NOT NULL")
            .groupBy(*LINE_COLUMNS)
            .agg(is_new.alias("line_is_new"))
        )
        join_condition = _arrived_within(self.within) & expr(
            "header_is_new OR line_is_new"
        )
        return skew_join(lines, headers, "order_id", where=join_condition).select(
            *PAIR_COLUMN_TYPES
        )

    def _still_needed(self, records: DataFrame) -> DataFrame:
        """Evict records that are too old to match, based on the slower stream's latest timestamp."""
        max_timestamps = records.selectExpr(
            "unix_micros(max(order_ts))", "unix_micros(max(line_ts))"
        ).first()
        if None in tuple(max_timestamps):
            return records
        cutoff = min(max_timestamps) - to_micros(self.within + OUT_OF_ORDER_TOLERANCE)
        return records.where(
            coalesce("order_ts", "line_ts") >= timestamp_literal(cutoff)
        )


class WatermarkedOrderLinePairs:
    """A watermarked stream-stream join whose processing cost is proportional to batch size.

    Stream-stream joins get no adaptive skew handling, so an order's lines are salted across ``salts``
    state keys and its header is replicated to each. ``salts`` must not change for an existing checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        within: timedelta = JOIN_WINDOW,
        salts: int = 4,
    ):
        self.spark = spark
        self.root = root
        self.within = within
        self.salts = salts

    def start(
        self, orders: DataFrame, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        delay = _format_interval(OUT_OF_ORDER_TOLERANCE)
        headers = (
            _select_order_headers(orders)
            .withWatermark("order_ts", delay)
            .dropDuplicates(["order_id", "order_ts"])
        )
        headers = headers.withColumn(
            "salt", expr(f"explode(sequence(0, {self.salts - 1}))")
        )
        items = (
            _select_order_lines(lines)
            .withWatermark("line_ts", delay)
            .dropDuplicates(["order_item_id", "line_ts"])
        )
        items = items.withColumnRenamed("order_id", "line_order_id")

        # Spark derives state retention from interval arithmetic, which follows daylight saving time in
        # the session time zone. Pad the interval by an hour and check the exact window separately.
        retention = f"INTERVAL {_format_interval(self.within + timedelta(hours=1))}"
        join_condition = expr(
            f"""line_order_id = order_id AND pmod(hash(order_item_id), {self.salts}) = salt
            AND line_ts >= order_ts - {retention} AND line_ts <= order_ts + {retention}"""
        )
        pairs = items.join(
            headers, join_condition & _arrived_within(self.within)
        ).select(*PAIR_COLUMN_TYPES)
        writer = pairs.writeStream.format("parquet").option(
            "path", f"{self.root}/pairs"
        )
        return start(self.spark, writer, self.root, trigger)

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in PAIR_COLUMN_TYPES.items()
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/pairs")
