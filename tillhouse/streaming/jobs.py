"""Jobs that backfill each stream from a folder of exports, restarting the query between batches."""

from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models.customers import TRACKED_COLUMNS
from tillhouse.models.dimensions import current_categories
from tillhouse.models.sales import Deliveries, sales_lines
from tillhouse.models.staging import STG_PRODUCTS
from tillhouse.operators.joins import skew_join
from tillhouse.session import map_concurrently
from tillhouse.sources.entities import SALES_ENTITIES, USERS, Entity
from tillhouse.sources.exports import Exports
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.listings import list_sales_records
from tillhouse.storage.scratch import create_run_folder
from tillhouse.storage.table import collect_partition_values, in_partitions
from tillhouse.streaming.lines import DistinctLineDeliveries, LineQualityLog
from tillhouse.streaming.orders import (
    DailyCurrencySales,
    HourlyOrders,
    OrderStatusChanges,
)
from tillhouse.streaming.pairs import OrderLinePairs, WatermarkedOrderLinePairs
from tillhouse.streaming.replay import PERIODS, replay
from tillhouse.streaming.tables import BronzeIngest, CustomerHistory, FactUpsert


def _backfill(
    stream_type: type, tables: list[DataFrame], *stream_args: object
) -> DataFrame:
    """Create a stream in a new run folder, replay the tables through it, and return its output."""
    spark = tables[0].sparkSession
    run_folder = create_run_folder(spark, "stream")
    stream = stream_type(spark, run_folder.path, *stream_args)
    replay(tables, run_folder / "inbox", stream.start)
    run_folder.remove(run_folder / "inbox")
    return stream.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales files from the landing zone into bronze, a few days at a time with restarts in between.

    Valid records are written exactly once and invalid ones are quarantined. Returns a listing of both tables.
    """
    run_folder = create_run_folder(spark, "stream")
    landing_zone = LandingZone(spark, run_folder / "landing")
    streams = {
        entity: BronzeIngest(landing_zone, run_folder.path, entity)
        for entity in SALES_ENTITIES
    }
    archive = Exports(spark, data_dir).landing_lines
    days = sorted(collect_partition_values(archive, "dt"))

    def ingest_entity(entity: Entity) -> None:
        for batch_days in batched(days, ceil(len(days) / PERIODS) or 1):
            landing_zone.restore(
                archive.where(in_partitions("dt", batch_days)), [entity]
            )
            streams[entity].start().awaitTermination()

    map_concurrently(spark, ingest_entity, SALES_ENTITIES)
    return list_sales_records(lambda entity: streams[entity].read(), "ingestion_ts")


def stream_fct_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order and line streams into the order line fact table.

    Unmatched lines are buffered indefinitely until their order arrives, so the result matches a full rebuild.
    """
    exports = Exports(spark, data_dir)
    categories = current_categories(exports)

    def build_fact(deliveries: Deliveries) -> DataFrame:
        sales = sales_lines(
            deliveries,
            ("user_id", "order_date", "order_status"),
            ("product_id", "quantity"),
        )
        return skew_join(sales, categories, "product_id", "left").select(
            "order_item_id",
            "order_id",
            "user_id",
            "product_id",
            "category",
            "order_date",
            "order_status",
            "quantity",
            col("final_price").alias("final_price_local"),
            "final_price_usd",
            "sale_date",
        )

    return _backfill(
        FactUpsert, [exports.orders, exports.order_items], build_fact
    ).drop("sale_date")


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order and line records ingested within 48 hours of each other.

    Exact duplicates are dropped, while a re-sent record counts as a separate version.
    """
    exports = Exports(spark, data_dir)
    return _backfill(OrderLinePairs, [exports.orders, exports.order_items])


def stream_order_line_join_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the same pairs as ``stream_order_line_join`` with a watermarked stream-stream join.

    Processing cost depends only on batch size, which suits trigger intervals of seconds or minutes.
    """
    exports = Exports(spark, data_dir)
    return _backfill(WatermarkedOrderLinePairs, [exports.orders, exports.order_items])


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per currency, retracting an order's previous contribution when it is re-sent.

    The final totals count only the latest version of each order, and empty groups are removed.
    """
    return _backfill(DailyCurrencySales, [Exports(spark, data_dir).orders])


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new orders per hour, separating those that arrive more than three days late.

    Only an order's first version counts. Late orders are counted separately and written to a side table.
    """
    return _backfill(HourlyOrders, [Exports(spark, data_dir).orders])


def stream_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines that were loaded more than once, preserving re-sent versions.

    Returns one row per line and ``ingestion_ts``, even when duplicates span batches.
    """
    return _backfill(DistinctLineDeliveries, [Exports(spark, data_dir).order_items])


def stream_order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a re-sent order changes status.

    Returned orders appear as status changes. Each event includes the days since the order was first ingested.
    """
    return _backfill(OrderStatusChanges, [Exports(spark, data_dir).orders])


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 customer history as full user snapshots arrive.

    Returns one row per version; ``close_reason`` indicates whether the user was updated or deleted.
    """
    history = _backfill(CustomerHistory, [Exports(spark, data_dir).history(USERS)])
    return history.select(
        "user_id", "valid_from", "valid_to", "close_reason", *TRACKED_COLUMNS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each incoming load of order lines and log the results.

    Returns one row per load, so a bad nightly load can be detected before the models are built.
    """
    exports = Exports(spark, data_dir)
    return _backfill(LineQualityLog, [exports.order_items], STG_PRODUCTS.of(exports))
