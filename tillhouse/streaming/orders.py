"""Running totals and change events from the order stream.

An order can be re-sent after any delay, so a watermark could never safely evict its state. These
streams instead look up each batch's orders in their own keyed log, which is deduplicated to the
latest entry per order during compaction.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lag,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_micros, micros_between, utc_date, utc_hour
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.latest import get_latest_rows
from tillhouse.storage.keyed import HashPartitionedTable
from tillhouse.storage.scratch import staged
from tillhouse.storage.table import StoredTable
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    merge_deltas_idempotently,
    append_batch_idempotently,
    start_foreach_batch,
    is_batch_committed,
)

LATENESS_THRESHOLD = timedelta(hours=72)


def _get_latest_entries(log: DataFrame) -> DataFrame:
    return get_latest_rows(
        log, "order_id", [name for name in log.columns if name != "order_id"]
    )


class DailyCurrencySales:
    """Maintains order counts and revenue per day and currency. Records may arrive out of order.

    ``changes`` logs each record that became its order's latest version, with its contribution (``share``)
    and the previous one (``replaces``). The totals add the new contribution and retract the previous one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.changes = HashPartitionedTable(spark, f"{root}/changes", "order_id")
        self.totals = StoredTable(spark, f"{root}/totals")

    def start(
        self, orders: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        contribution = struct(
            utc_date("order_date").alias("sale_date"),
            coalesce_unknown("currency").alias("currency"),
            col("order_status").eqNullSafe("returned").cast("int").alias("returned"),
            coalesce(to_cents("total_amount_usd"), lit(0)).alias("cents"),
        )
        contributions = orders.select(
            "order_id", "ingestion_ts", contribution.alias("share")
        )
        return start_foreach_batch(contributions, self.root, trigger, self.write_batch)

    def write_batch(self, contributions: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            self.changes, self._changes(contributions), batch_id, _get_latest_entries
        )
        signed_changes = self.changes.read_last_write().selectExpr(
            "stack(2, 1, share, -1, replaces) AS (sign, share)"
        )
        deltas = signed_changes.where("share.sale_date IS NOT NULL").selectExpr(
            "share.sale_date",
            "share.currency",
            "sign AS total_orders",
            "sign * share.returned AS returned_orders",
            "sign * share.cents AS cents",
        )
        merge_deltas_idempotently(
            self.totals,
            deltas,
            ["sale_date", "currency"],
            batch_id,
            keep="total_orders > 0",
        )

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumn("total_amount_usd", from_cents("cents"))
            .drop("cents")
        )

    def _changes(self, contributions: DataFrame) -> DataFrame:
        latest = get_latest_rows(contributions, "order_id", ["ingestion_ts", "share"])
        existing = (
            _get_latest_entries(self.changes.lookup(contributions))
            if self.changes.exists()
            else latest.limit(0)
        )
        previous = existing.selectExpr(
            "order_id", "ingestion_ts AS previous_ts", "share AS replaces"
        )
        joined = latest.join(previous.hint("merge"), "order_id", "left")
        return joined.where("previous_ts IS NULL OR ingestion_ts > previous_ts").drop(
            "previous_ts"
        )


class HourlyOrders:
    """Counts new orders per hour of ``order_date``. Records must arrive in ``ingestion_ts`` order.

    Lateness is computed from each order's own timestamps rather than from a watermark, so it does
    not depend on batch sizes, and late orders are counted and stored instead of being dropped.
    The deduplication state in ``seen`` holds only order IDs.
    """

    def __init__(
        self, spark: SparkSession, root: str, late_after: timedelta = LATENESS_THRESHOLD
    ):
        self.spark = spark
        self.root = root
        self.late_after = late_after
        self.totals = StoredTable(spark, f"{root}/totals")
        self.late_orders = StoredTable(spark, f"{root}/late_orders")
        self.seen = HashPartitionedTable(spark, f"{root}/seen", "order_id")

    def start(
        self, orders: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        projected = orders.select(
            "order_id", "order_date", "total_amount_usd", "ingestion_ts"
        )
        return start_foreach_batch(projected, self.root, trigger, self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add new orders to the totals. ``seen`` is committed last, so a retry identifies the same orders as new."""
        if is_batch_committed(self.seen, batch_id):
            return
        arrival_rank = row_number().over(
            Window.partitionBy("order_id").orderBy("ingestion_ts")
        )
        first_versions = (
            batch.withColumn("_rank", arrival_rank).where("_rank = 1").drop("_rank")
        )
        if self.seen.exists():
            first_versions = first_versions.join(
                self.seen.lookup(batch), "order_id", "left_anti"
            )
        is_late = micros_between("order_date", "ingestion_ts") > to_micros(
            self.late_after
        )
        with staged(first_versions, reader=self.spark) as new_orders:
            dated_orders = new_orders.where("order_date IS NOT NULL")
            deltas = dated_orders.select(
                utc_hour("order_date").alias("window_start"),
                (~is_late).cast("int").alias("on_time_orders"),
                is_late.cast("int").alias("late_orders"),
                coalesce(when(~is_late, to_cents("total_amount_usd")), lit(0)).alias(
                    "cents"
                ),
            )
            append_batch_idempotently(
                self.late_orders,
                dated_orders.where(is_late).hint("rebalance"),
                batch_id,
            )
            merge_deltas_idempotently(self.totals, deltas, ["window_start"], batch_id)
            append_batch_idempotently(
                self.seen, new_orders.select("order_id"), batch_id
            )

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            .withColumn("on_time_usd", from_cents("cents"))
            .drop("cents")
        )


class OrderStatusChanges:
    """Emits an event for each order status change. Records must arrive in ``ingestion_ts`` order.

    ``statuses`` logs the first version of each order and every later status change. Other
    versions are not stored, since their status matches the logged one. Changes are also
    appended to ``events``, which retains the full history through compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.statuses = HashPartitionedTable(spark, f"{root}/statuses", "order_id")
        self.events = StoredTable(spark, f"{root}/events")

    def start(
        self, orders: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        projected = orders.select(
            "order_id", "ingestion_ts", "order_status", "total_amount_usd"
        )
        return start_foreach_batch(projected, self.root, trigger, self.write_batch)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        versions = batch.distinct().selectExpr(
            "*", "ingestion_ts AS first_ts", "true AS is_new"
        )
        if self.statuses.exists():
            existing = get_latest_rows(
                self.statuses.lookup(batch),
                "order_id",
                ["ingestion_ts", "order_status", "first_ts"],
            )
            versions = versions.unionByName(
                existing.withColumn("is_new", lit(False)), allowMissingColumns=True
            )
        order_window = Window.partitionBy("order_id").orderBy("ingestion_ts", "is_new")
        transitions = versions.withColumns(
            {
                "from_status": lag("order_status").over(order_window),
                "first_ts": F.min("first_ts").over(order_window),
                "is_first": row_number().over(order_window) == 1,
            }
        )
        new_entries = transitions.where(
            "is_new AND (is_first OR NOT order_status <=> from_status)"
        )
        append_batch_idempotently(
            self.statuses, new_entries.drop("is_new"), batch_id, _get_latest_entries
        )
        append_batch_idempotently(
            self.events, self.statuses.read_last_write().where("NOT is_first"), batch_id
        )

    def read(self) -> DataFrame:
        """Read the status change events."""
        return self.events.read().select(
            "order_id",
            col("ingestion_ts").alias("changed_at"),
            "from_status",
            col("order_status").alias("to_status"),
            "total_amount_usd",
            datediff(utc_date("ingestion_ts"), utc_date("first_ts")).alias(
                "days_since_first"
            ),
        )
