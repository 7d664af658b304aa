"""Streaming jobs that keep warehouse tables up to date, using the same code as the batch loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal
from tillhouse.models.customers import CUSTOMER_HISTORY
from tillhouse.models.facts import FactBuilder, FactTable, rebuild_affected_orders
from tillhouse.models.staging import STG_USERS
from tillhouse.operators.history import snapshot_table
from tillhouse.session import map_concurrently
from tillhouse.sources.bronze import BronzeStore, next_load_time, to_bronze_rows
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS, SALES_ENTITIES, Entity
from tillhouse.sources.json_forms import bad_lines, parse_lines
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import StoredTable
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch_idempotently,
    start_foreach_batch,
)


class BronzeIngest:
    """Appends a sales entity's files to bronze as they land, exactly once across restarts.

    Replaces ``BronzeStore.load`` for that entity; do not use both on the same table.
    If ``catalog`` is provided, the table's view is refreshed after each batch.
    """

    def __init__(
        self,
        zone: LandingZone,
        root: str,
        entity: Entity,
        catalog: Catalog | None = None,
    ):
        if entity.full_extract:
            raise ValueError(
                f"{entity.name} arrive as whole extracts and cannot be appended"
            )
        self.zone = zone
        self.root = root
        self.entity = entity
        self.catalog = catalog
        self.store = BronzeStore(zone.spark, root)

    def start(
        self, trigger: Trigger = AVAILABLE_NOW, options: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start ingestion, passing ``options`` such as ``maxBytesPerTrigger`` to the file source."""
        stream_df = self.zone.read_stream(self.entity, options)
        return start_foreach_batch(
            stream_df,
            f"{self.root}/streams/{self.entity.name}",
            trigger,
            self.write_batch,
        )

    def write_batch(self, text_df: DataFrame, batch_id: int) -> None:
        table = self.store.stored[self.entity]
        loaded_at = next_load_time(table)
        with cached(
            parse_lines(self.zone.split_lines(text_df), self.entity)
        ) as parsed_df:
            ordered_df = self.zone.in_file_order(parsed_df)
            append_batch_idempotently(
                self.store.quarantine[self.entity], bad_lines(ordered_df), batch_id
            )
            append_batch_idempotently(
                table,
                to_bronze_rows(ordered_df, self.entity, loaded_at),
                batch_id,
                loaded_at=loaded_at,
            )
        if self.catalog is not None:
            self.store.publish(self.entity, self.catalog)

    def read(self) -> DataFrame:
        return self.store.table(self.entity)


class CustomerHistory:
    """Maintains the customer SCD snapshot from full user extracts, oldest first, one or more per batch.

    The snapshot tracks the last applied extract, so batch retries are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.snapshot = snapshot_table(spark, f"{root}/scd_customers")

    def start(
        self, users_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch(
            STG_USERS.select(users_df), self.root, trigger, self.write_batch
        )

    def write_batch(self, extracts_df: DataFrame, batch_id: int) -> None:
        CUSTOMER_HISTORY.apply(self.snapshot, extracts_df)

    def read(self) -> DataFrame:
        return self.snapshot.read()


class FactUpsert:
    """Upserts the order-line fact table from orders and lines that may arrive out of order or arbitrarily late.

    A watermarked join would drop a line whose order arrives too late. Instead, all input is persisted
    and each batch rebuilds the affected orders, so an unmatched line is joined once its order arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        build: FactBuilder,
        period: PartitionGranularity = PartitionGranularity.DAY,
    ):
        self.spark = spark
        self.root = root
        self.build = build
        self.deliveries = {
            e: StoredTable(spark, f"{root}/{e.name}", sort_by=["loaded_at"])
            for e in SALES_ENTITIES
        }
        self.fact = FactTable(spark, f"{root}/fct_sales", period)

    def start(
        self,
        orders_df: DataFrame,
        lines_df: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> StreamingQuery:
        order_structs_df = orders_df.select(struct(*ORDERS.columns).alias(ORDERS.name))
        line_structs_df = lines_df.select(
            struct(*ORDER_ITEMS.columns).alias(ORDER_ITEMS.name)
        )
        combined_df = order_structs_df.unionByName(
            line_structs_df, allowMissingColumns=True
        )
        return start_foreach_batch(combined_df, self.root, trigger, self.write_batch)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_and_read(entity: Entity) -> DataFrame:
            table = self.deliveries[entity]
            loaded_at = next_load_time(table)
            entity_df = batch_df.where(col(entity.name).isNotNull()).select(
                f"{entity.name}.*"
            )
            append_batch_idempotently(
                table,
                entity_df.withColumn("loaded_at", timestamp_literal(loaded_at)),
                batch_id,
                loaded_at=loaded_at,
            )
            return table.read()

        orders_df, lines_df = map_concurrently(
            self.spark, append_and_read, SALES_ENTITIES
        )
        rebuild_affected_orders(self.fact, orders_df, lines_df, self.build)

    def read(self) -> DataFrame:
        return self.fact.read()
