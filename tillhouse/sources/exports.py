"""Raw historical data, stored in a folder as one Parquet table per source."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import timestamp_literal, to_micros
from tillhouse.operators.latest import get_latest_extract
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Entity
from tillhouse.storage.catalog import Catalog

TABLE_NAMES = {
    ORDERS: "raw_orders",
    ORDER_ITEMS: "raw_order_items",
    USERS: "user_extracts",
    PRODUCTS: "product_extracts",
}

type Cutoff = datetime | None
"""Exclusive upper bound on ingestion time for a replayed run, or None to include all rows."""

# Default cutoffs for the runs that incremental jobs replay.
DECEMBER = datetime(2025, 12, 1, tzinfo=UTC)
JANUARY = datetime(2026, 1, 1, tzinfo=UTC)
TWO_RUN_CUTOFFS = (JANUARY, None)
THREE_RUN_CUTOFFS = (DECEMBER, JANUARY, None)


class BronzeTables(ABC):
    """Storage-independent interface to the four bronze tables."""

    spark: SparkSession

    @abstractmethod
    def table(self, entity: Entity) -> DataFrame:
        """Return all delivered rows of a sales entity, or the current extract of users or products."""

    @abstractmethod
    def select_sql(self, entity: Entity) -> str:
        """Return a query over the table's declared columns, for use in a catalog view."""

    def withdrawn(self, entity: Entity) -> DataFrame | None:
        """Return the rows withdrawn from the table, or None if there have been no withdrawals."""
        return None

    def arrivals(self, entity: Entity) -> DataFrame:
        """Return all changes to the table: delivered rows, plus withdrawn rows with their withdrawal time."""
        withdrawn_df = self.withdrawn(entity)
        return (
            self.table(entity)
            if withdrawn_df is None
            else self.table(entity).unionByName(withdrawn_df, True)
        )

    def version(self, entity: Entity) -> int | None:
        """Return a version that changes whenever the table does, or None if changes are not tracked."""
        return None

    def extract_day(self, entity: Entity) -> str | None:
        """Return the landing day of the current extract, or None if it is not from the landing zone."""
        return None

    def publish(self, entity: Entity, catalog: Catalog) -> str:
        """Publish the table's current snapshot and return its name. Dependent views pick up the change."""
        return catalog.publish("bronze", entity.name, self.select_sql(entity))

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.table(ORDER_ITEMS)

    @property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)


@dataclass(frozen=True)
class Exports(BronzeTables):
    """The tables in ``folder``, optionally limited to rows ingested before ``cutoff``."""

    spark: SparkSession
    folder: str
    cutoff: Cutoff = None

    def before(self, cutoff: Cutoff) -> "Exports":
        """Return a point-in-time view of the tables, for replaying a past run."""
        return replace(self, cutoff=cutoff)

    def history(self, entity: Entity) -> DataFrame:
        """Return all of an entity's rows before the cutoff, including older extracts."""
        df = self.spark.read.schema(entity.schema).parquet(
            self._path(TABLE_NAMES[entity])
        )
        return (
            df.where(col("ingestion_ts") < timestamp_literal(self.cutoff))
            if self.cutoff
            else df
        )

    def table(self, entity: Entity) -> DataFrame:
        df = self.history(entity)
        return get_latest_extract(df) if entity.full_extract else df

    def select_sql(self, entity: Entity) -> str:
        source_sql = f"parquet.`{self._path(TABLE_NAMES[entity])}`"
        if self.cutoff:
            source_sql += (
                f" WHERE ingestion_ts < timestamp_micros({to_micros(self.cutoff)})"
            )
        query = f"WITH visible AS (SELECT * FROM {source_sql}) "
        query += f"SELECT {', '.join(entity.columns)} FROM visible"
        if entity.full_extract:
            query += " WHERE ingestion_ts = (SELECT max(ingestion_ts) FROM visible)"
        return query

    @property
    def landing_lines(self) -> DataFrame:
        """Landed files that have not been loaded yet, one row per text line."""
        return self._read(
            "landing_lines", "line_id bigint, entity string, dt date, line string"
        )

    @property
    def source_documents(self) -> DataFrame:
        """Raw JSON documents as fetched from the source."""
        return self._read(
            "source_documents", "doc_id bigint, entity string, dt date, body string"
        )

    @property
    def fx_rates(self) -> DataFrame:
        """Exchange rates, in currency units per US dollar."""
        return self._read(
            "fx_rates", "fetched_at timestamp, currency string, rate double"
        )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
