"""An index of delivery arrival times per order, so that an incremental refresh reads only the relevant loads.

IDs are random, so no bronze layout supports data skipping by ID. However, bronze is written one load
at a time, so scans can skip by ``ingestion_ts``. The index stores only hashed IDs and timestamps.
A hash collision only causes some unnecessary reprocessing.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct, when, xxhash64

from tillhouse.functions.dates import utc_date
from tillhouse.models.sales import Deliveries
from tillhouse.operators.bloom import (
    possibly_among,
    split_by_membership,
    split_duplicate_candidates,
)
from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.operators.latest import (
    arrival_column,
    collect_distinct_hours,
    rows_after,
    filter_by_hours,
)
from tillhouse.operators.stacking import union_with_label
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.storage.keyed import HashPartitionedTable
from tillhouse.storage.scratch import Stage
from tillhouse.storage.table import Partition

type Positions = Mapping[str, int | None]
"""High watermarks for orders and lines: the latest arrival time read from each, in epoch microseconds."""

NO_POSITIONS: Positions = {"orders_through": None, "lines_through": None}


def order_ref() -> Column:
    """Return the hash of ``order_id`` used as the index key."""
    return when(col("order_id").isNotNull(), xxhash64("order_id")).alias("order_ref")


def filter_by_orders(df: DataFrame, order_refs: DataFrame) -> DataFrame:
    """Keep the rows whose hashed ``order_id`` is in ``order_refs``."""
    return semi_join(df.select("*", order_ref()), "order_ref", order_refs).drop(
        "order_ref"
    )


def exclude_orders(df: DataFrame, order_refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``filter_by_orders`` drops: the few that needed an anti join, and the rest, unshuffled."""
    candidates_df, unmatched_df = split_by_membership(
        df.select("*", order_ref()), order_refs, ["order_ref"]
    )
    return skew_join(candidates_df, order_refs, "order_ref", "left_anti").drop(
        "order_ref"
    ), unmatched_df.drop("order_ref")


def _timestamp_columns(deliveries: DataFrame) -> list[Column]:
    return [col(arrival_column(deliveries)).alias("arrival"), col("ingestion_ts")]


def _build_line_entries(lines: DataFrame) -> DataFrame:
    return lines.select(
        xxhash64("order_item_id").alias("line_ref"),
        order_ref(),
        *_timestamp_columns(lines),
    )


def get_latest_arrivals(orders: DataFrame, lines: DataFrame) -> Positions:
    """Compute the high watermarks of both inputs in one job, omitting any input that is empty."""
    arrivals = {
        name: df.selectExpr(f"unix_micros({arrival_column(df)}) AS arrival")
        for name, df in zip(NO_POSITIONS, (orders, lines))
    }
    return dict(
        union_with_label(arrivals, "name").groupBy("name").max("arrival").collect()
    )


@dataclass(frozen=True)
class Overview:
    """A summary of all deliveries, computed once and shared by a new fact table and its index.

    ``resent_lines`` holds the IDs and timestamps of every delivery of a duplicated line, plus a few false positives.
    """

    reached: Positions
    resent_lines: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, lines: DataFrame, stage: Stage) -> "Overview":
        columns = dict.fromkeys(
            ["order_item_id", "order_id", "ingestion_ts", arrival_column(lines)]
        )
        resent_lines, _ = split_duplicate_candidates(
            lines.select(*columns), "order_item_id"
        )
        return cls(
            *run_concurrently(
                lines.sparkSession,
                lambda: get_latest_arrivals(orders, lines),
                lambda: stage(resent_lines),
            )
        )


class DeliveryIndex:
    """Two index tables: ``lines`` maps each line delivery to its order; ``orders`` lists arrivals affecting an order.

    An order is affected by a delivery of its header, or of any line that has ever referenced it, because
    correcting or moving one line changes the USD allocation of all the others.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.lines = HashPartitionedTable(spark, f"{path}/lines", "line_ref")
        self.orders = HashPartitionedTable(spark, f"{path}/orders", "order_ref")

    def catch_up(
        self,
        orders: DataFrame,
        lines: DataFrame,
        afresh: bool = False,
        overview: Overview | None = None,
        stage: Stage = lambda df: df,
    ) -> Positions:
        """Index new deliveries, or rebuild the index if ``afresh`` is set, and return the high watermarks.

        Duplicate entries are harmless, so a failure between the two table writes needs no recovery.
        The new line entries are used five times. If ``stage`` materializes them, ``lines`` is scanned only once.
        """
        afresh = afresh or not self.orders.exists()
        stored_watermarks = NO_POSITIONS if afresh else self.orders.state
        new_orders = rows_after(
            orders, arrival_column(orders), stored_watermarks["orders_through"]
        )
        new_line_entries = stage(
            _build_line_entries(
                rows_after(
                    lines, arrival_column(lines), stored_watermarks["lines_through"]
                )
            )
        )
        line_arrivals = new_line_entries.select(
            col("arrival").alias(arrival_column(lines))
        )
        watermarks, existing_line_entries = run_concurrently(
            self.spark,
            lambda: stored_watermarks
            | (
                overview.reached
                if overview
                else get_latest_arrivals(new_orders, line_arrivals)
            ),
            lambda: (
                new_line_entries.limit(0)
                if afresh
                else self.lines.lookup(new_line_entries)
            ),
        )
        if watermarks == stored_watermarks and not afresh:
            return watermarks

        write = (
            HashPartitionedTable.overwrite if afresh else HashPartitionedTable.append
        )
        write(self.lines, new_line_entries.union(existing_line_entries.distinct()))
        if overview:
            resent_entries = _build_line_entries(overview.resent_lines)
        else:
            resent_entries, _ = split_duplicate_candidates(
                self.lines.read_last_write(), "line_ref"
            )
        line_order_pairs = (
            resent_entries.select("line_ref", "order_ref").dropna().distinct()
        )
        resent_events = skew_join(
            resent_entries.drop("order_ref").distinct(), line_order_pairs, "line_ref"
        )
        # Use the entries in delivery order: an order's lines tend to be co-located and deduplicate before the shuffle.
        line_events = resent_events.unionByName(
            new_line_entries.where("order_ref IS NOT NULL")
        ).drop("line_ref")
        header_events = new_orders.select(
            order_ref(),
            *_timestamp_columns(orders),
            utc_date("order_date").alias("sale_date"),
        )
        order_entries = header_events.withColumn("is_header", lit(True)).unionByName(
            line_events.withColumn("is_header", lit(False)), allowMissingColumns=True
        )
        write(self.orders, order_entries.distinct(), **watermarks)
        map_concurrently(
            self.spark,
            lambda table: table.compact(lambda df: df.distinct()),
            (self.lines, self.orders),
        )
        return watermarks

    def affected_since(self, watermarks: Positions) -> DataFrame:
        """Return the ``order_ref`` of every order affected by deliveries after ``watermarks``. May contain duplicates."""
        order_entries = self.orders.read()
        header_events = rows_after(
            order_entries.where("is_header"),
            "arrival",
            watermarks.get("orders_through"),
        )
        line_events = rows_after(
            order_entries.where("NOT is_header"),
            "arrival",
            watermarks.get("lines_through"),
        )
        return header_events.union(line_events).select("order_ref")

    def deliveries_of(
        self, order_refs: DataFrame, orders: DataFrame, lines: DataFrame, stage: Stage
    ) -> tuple[Deliveries, set[Partition]]:
        """Return the deliveries needed to build the referenced orders, and every sale date those orders have had.

        Only the relevant loads are read, and the deliveries are materialized with ``stage``. Headers are
        filtered exactly. Lines are Bloom-filtered to avoid a shuffle, so a few may have no matching header.
        """
        sale_dates = collect_set(
            when(col("is_header"), struct(col("sale_date").cast("string")))
        )
        hours, sale_dates = (
            self.orders.lookup(order_refs)
            .agg(collect_distinct_hours("ingestion_ts"), sale_dates)
            .first()
        )
        headers = stage(
            filter_by_orders(filter_by_hours(orders, "ingestion_ts", hours), order_refs)
        )
        pruned_lines = filter_by_hours(lines, "ingestion_ts", hours)
        candidate_lines = stage(
            possibly_among(
                pruned_lines,
                possibly_among(pruned_lines, headers, ["order_id"]),
                ["order_item_id"],
            )
        )
        return Deliveries.of(headers, candidate_lines, sift=True), {
            sale_date for (sale_date,) in sale_dates
        }
