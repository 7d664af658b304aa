"""Current-state orders table with one row per order, maintained by upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by, struct

from tillhouse.functions.dates import utc_date
from tillhouse.operators.bloom import prefilter_for_join
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import upsert
from tillhouse.storage.dated import (
    DatePartitionedTable,
    PartitionGranularity,
    find_overlapping_periods,
)
from tillhouse.storage.scratch import staged
from tillhouse.storage.table import collect_partition_values

MUTABLE_COLUMNS = (
    "user_id",
    "order_date",
    "order_status",
    "payment_method",
    "total_amount_usd",
    "ingestion_ts",
)


def current_orders_table(
    spark: SparkSession,
    path: str,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DatePartitionedTable:
    """Return the orders table, partitioned by first-seen date so updates never move a row between partitions."""
    return DatePartitionedTable(spark, path, "first_seen_on", period)


def _aggregate_deliveries(records: DataFrame) -> DataFrame:
    """Aggregate distinct new records by order; ``_deliveries`` and ``_day`` come from the order's existing row."""
    initial_values = struct(
        col("order_status").alias("first_status"),
        col("ingestion_ts").alias("first_ingestion_ts"),
    )
    orders = records.groupBy("order_id").agg(
        max_by(struct(*MUTABLE_COLUMNS), "ingestion_ts").alias("latest"),
        min_by(initial_values, "ingestion_ts").alias("first"),
        (count("*") + coalesce(F.max("_deliveries"), lit(0))).alias("deliveries"),
        F.max("_day").alias("_day"),
    )
    flattened = orders.select("order_id", "latest.*", "first.*", "deliveries", "_day")
    return flattened.withColumn("first_seen_on", utc_date("first_ingestion_ts"))


def merge_orders(table: DatePartitionedTable, batch: DataFrame) -> None:
    """Upsert a batch of order records; batches must arrive in ``ingestion_ts`` order.

    The latest record overwrites the mutable columns, even with nulls, while ``first_status`` and
    ``first_ingestion_ts`` keep their initial values. Records that are not newer than the existing
    row are ignored, so the merge is idempotent. Existing keys are scanned once, and only
    partitions containing updated orders are rewritten.
    """
    incoming = batch.select("order_id", *MUTABLE_COLUMNS).distinct()
    if not table.exists():
        new_records = incoming.selectExpr("*", "0 AS _deliveries", "date(NULL) AS _day")
        table.overwrite(_aggregate_deliveries(new_records).drop("_day"))
        return
    table.compact()
    existing = table.read().selectExpr(
        "order_id",
        "ingestion_ts AS _seen",
        "deliveries AS _deliveries",
        "first_seen_on AS _day",
    )
    joined = skew_join(
        incoming, prefilter_for_join(existing, batch, ["order_id"]), "order_id", "left"
    )
    with staged(
        _aggregate_deliveries(joined.where("_seen IS NULL OR ingestion_ts > _seen"))
    ) as changes:
        affected_partitions = find_overlapping_periods(
            table.partitions(), collect_partition_values(changes, "_day")
        )
        update_columns = [*MUTABLE_COLUMNS, "deliveries"]
        merged = upsert(
            table.read_partitions(affected_partitions),
            changes.drop("_day"),
            ["order_id"],
            update_columns,
        )
        table.replace_partitions(merged, affected_partitions)
