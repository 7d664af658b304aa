"""The order-line fact table and its three refresh strategies.

``rebuild_fact`` does a full refresh. ``merge_above_high_water_mark`` is a standard incremental load, which
misses rows that arrive separately from their order. ``rebuild_affected_orders`` captures all new rows. Both
incremental strategies use the delivery index to read only the affected loads and sale dates.
For dimension-only changes, ``restate_dimensions`` updates the stored rows without reading deliveries.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, struct

from tillhouse.functions.dates import get_max_timestamp_micros, timestamp_literal
from tillhouse.models.delivery_index import (
    NO_POSITIONS,
    DeliveryIndex,
    Overview,
    get_latest_arrivals,
    filter_by_orders,
    exclude_orders,
)
from tillhouse.models.dimensions import decompress_product_keys, compress_product_keys
from tillhouse.models.sales import (
    Deliveries,
    allocate_usd,
    get_latest_lines,
    get_latest_orders,
)
from tillhouse.operators.bloom import split_by_membership
from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.operators.latest import rows_after
from tillhouse.operators.merge import merge_staged
from tillhouse.session import run_concurrently, create_local_df
from tillhouse.storage.dated import (
    DatePartitionedTable,
    PartitionGranularity,
    find_overlapping_periods,
)
from tillhouse.storage.scratch import staged, staging_area
from tillhouse.storage.table import Partition

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "user_id",
    "customer_key",
    "product_id",
    "product_key",
    "category",
    "order_date",
    "order_status",
    "currency",
    "quantity",
    "unit_price",
    "discount_pct",
    "final_price_local",
    "final_price_usd",
    "ingestion_ts",
)
INSERT_ONLY_COLUMNS = ("customer_key", "product_key")

type FactBuilder = Callable[[Deliveries], DataFrame]
"""Transforms order and line deliveries into fact rows with ``order_id`` and ``sale_date``."""


class FactTable(DatePartitionedTable):
    """The fact table at ``path``, partitioned by sale date, with its delivery index."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: PartitionGranularity = PartitionGranularity.DAY,
    ):
        super().__init__(spark, path, "sale_date", period)
        self.index = DeliveryIndex(spark, f"{path}/index")

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not {("product_id", "bigint"), ("product_key", "string")} <= set(df.dtypes):
            return super()._gathered(df)
        return decompress_product_keys(super()._gathered(compress_product_keys(df)))


@dataclass(frozen=True)
class SalesFact:
    """Builds fact rows with foreign keys to the customer and product dimensions."""

    customers: DataFrame
    products: DataFrame

    @classmethod
    def without_customers(cls, products: DataFrame) -> "SalesFact":
        """Create a builder that leaves ``customer_key`` null, to be backfilled later."""
        empty_customers = create_local_df(
            products.sparkSession,
            [],
            "user_id long, customer_key long, is_current boolean",
        )
        return cls(empty_customers, products)

    def __call__(
        self, deliveries: Deliveries, lines_after: int | None = None
    ) -> DataFrame:
        """Build fact rows, optionally only for lines ingested after the ``lines_after`` watermark.

        Each line joins to the current customer version, since joining all versions would duplicate it.
        """
        order_columns = (
            "user_id",
            "order_date",
            "order_status",
            "currency",
            "total_amount_usd",
            "ingestion_ts",
        )
        line_columns = (
            "product_id",
            "quantity",
            "unit_price",
            "discount_pct",
            "final_price",
            "ingestion_ts",
        )
        headers = get_latest_orders(
            deliveries.orders, *order_columns, sift=deliveries.sift
        )
        lines = get_latest_lines(
            deliveries.lines,
            *line_columns,
            sift=deliveries.sift,
            resent=deliveries.resent_lines,
        )
        products = compress_product_keys(self._product_keys())
        facts = allocate_usd(
            skew_join(headers, self._customer_keys(), "user_id", "left"),
            skew_join(
                lines.withColumnRenamed("ingestion_ts", "line_ts"),
                products,
                "product_id",
                "left",
            ),
            deliveries.huge_orders,
        )
        filtered_facts = decompress_product_keys(
            rows_after(facts, "line_ts", lines_after)
        )
        return filtered_facts.withColumnRenamed(
            "final_price", "final_price_local"
        ).select(*FACT_COLUMNS, "sale_date")

    def restated(self, facts: DataFrame) -> DataFrame:
        """Refresh the product category and backfill null surrogate keys, leaving other columns unchanged."""
        key_aliases = {name: f"fresh_{name}" for name in INSERT_ONLY_COLUMNS}
        joined = skew_join(
            facts.drop("category"),
            self._product_keys().withColumnsRenamed(key_aliases),
            "product_id",
            "left",
        )
        joined = skew_join(
            joined,
            self._customer_keys().withColumnsRenamed(key_aliases),
            "user_id",
            "left",
        )
        return joined.withColumns(
            {name: coalesce(name, key_aliases[name]) for name in key_aliases}
        ).select(facts.columns)

    def split_outdated(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split facts into rows that ``restated`` may change and up-to-date rows, without shuffling either."""
        flagged = facts.withColumn(
            "keyless", expr("customer_key IS NULL OR product_key IS NULL")
        )
        stored_categories = flagged.selectExpr(
            "product_id", "keyless", "category AS stored_category"
        ).distinct()
        joined = stored_categories.join(self._product_keys(), "product_id", "left")
        stale_products = joined.where("keyless OR NOT (category <=> stored_category)")
        stale_rows, unchanged_rows = split_by_membership(
            flagged, stale_products, ["product_id", "keyless"]
        )
        return stale_rows.drop("keyless"), unchanged_rows.drop("keyless")

    def changes_since(self, previous: "SalesFact") -> DataFrame:
        """Return added, removed or recategorised products and new users in a ``member`` column."""
        product_counts = (
            self._product_keys()
            .union(previous._product_keys())
            .groupBy("product_id", "category")
            .count()
        )
        new_users = self._customer_keys().join(
            previous._customer_keys(), "user_id", "left_anti"
        )
        return (
            product_counts.where("count = 1")
            .selectExpr(_dimension_member_expr("product_id"))
            .union(new_users.selectExpr(_dimension_member_expr("user_id")))
        )

    def _customer_keys(self) -> DataFrame:
        return self.customers.where("is_current").select("user_id", "customer_key")

    def _product_keys(self) -> DataFrame:
        return self.products.select("product_id", "product_key", "category")


def _dimension_member_expr(column: str, id_expr: str | None = None) -> str:
    return f"named_struct('dimension', '{column}', 'id', {id_expr or column}) AS member"


def find_stale_partitions(
    table: FactTable, build: SalesFact, previous: SalesFact
) -> set[Partition] | None:
    """Return partitions containing a product changed since ``previous``, or a null key for a new user.

    This takes one scan of three integer columns. If the dimensions are unchanged, return None
    without reading the fact table.
    """
    member_exprs = (
        _dimension_member_expr("product_id"),
        _dimension_member_expr("user_id", "if(customer_key IS NULL, user_id, NULL)"),
    )
    member_column = explode(array(*map(expr, member_exprs))).alias("member")
    with staged(build.changes_since(previous)) as changes:
        if changes.isEmpty():
            return None
        return table.partitions_with(
            lambda facts: semi_join(facts.select("*", member_column), "member", changes)
        )


def restate_dimensions(
    table: FactTable,
    build: SalesFact,
    stale_partitions: Collection[Partition] | None,
    **state: Any,
) -> None:
    """Update stale partitions to match the builder's dimensions in one commit, without reading bronze.

    ``stale_partitions`` is the result of ``find_stale_partitions``.
    """
    if stale_partitions:
        stale_rows, unchanged_rows = build.split_outdated(
            table.read_partitions(stale_partitions)
        )
        table.replace_partitions(
            build.restated(stale_rows), stale_partitions, unchanged_rows, **state
        )
    elif stale_partitions is not None and state:
        table.record(**state)


def _preserve_surrogate_keys(
    rebuilt_rows: DataFrame, replaced_rows: DataFrame
) -> DataFrame:
    """Preserve each of a line's original surrogate keys while the corresponding user or product ID is unchanged.

    A product's key never changes, so the stored key is only needed once the product is removed from the catalog.
    """
    stored_keys = struct("user_id", "product_id", *INSERT_ONLY_COLUMNS).alias("stored")
    key_exprs = {
        "customer_key": expr(
            "coalesce(if(stored.user_id = user_id, stored.customer_key, NULL), customer_key)"
        ),
        "product_key": expr(
            "coalesce(product_key, if(stored.product_id = product_id, stored.product_key, NULL))"
        ),
    }
    matched_rows, new_rows = split_by_membership(
        rebuilt_rows, replaced_rows, ["order_item_id"]
    )
    joined = matched_rows.join(
        replaced_rows.select("order_item_id", stored_keys), "order_item_id", "left"
    )
    return joined.withColumns(key_exprs).select(rebuilt_rows.columns).union(new_rows)


def classify_key_changes(facts: DataFrame, previous_facts: DataFrame) -> DataFrame:
    """Classify each line's surrogate keys as 'new', 'kept', 'filled' or 'repointed' relative to ``previous_facts``."""

    def build_action_expr(dimension: str) -> str:
        return f"""CASE WHEN stored IS NULL THEN 'new'
                        WHEN stored_{dimension}_key <=> {dimension}_key THEN 'kept'
                        WHEN stored_{dimension}_key IS NULL THEN 'filled'
                        ELSE 'repointed' END AS {dimension}_action"""

    alias_exprs = (
        f"{name} AS stored_{name}" for name in ("product_id", *INSERT_ONLY_COLUMNS)
    )
    stored_keys = compress_product_keys(previous_facts).selectExpr(
        "order_item_id", "true AS stored", *alias_exprs
    )
    joined = decompress_product_keys(
        compress_product_keys(facts).join(stored_keys, "order_item_id", "left")
    )
    return decompress_product_keys(
        joined, "stored_product_key", "stored_product_id"
    ).selectExpr(
        "order_item_id",
        "user_id",
        "customer_key",
        build_action_expr("customer"),
        "product_id",
        "product_key",
        build_action_expr("product"),
    )


def rebuild_fact(
    table: FactTable,
    orders: DataFrame,
    lines: DataFrame,
    build: FactBuilder,
    overview: Overview | None = None,
    **state: Any,
) -> None:
    """Overwrite the fact table and record the source watermarks."""
    resent_lines = overview.resent_lines if overview else None
    facts, watermarks = run_concurrently(
        table.spark,
        lambda: build(
            Deliveries.of(orders, lines, sift=True, resent_lines=resent_lines)
        ),
        lambda: overview.reached if overview else get_latest_arrivals(orders, lines),
    )
    table.overwrite(facts, merged=None, **NO_POSITIONS | watermarks, **state)


def initialize_fact(
    table: FactTable,
    orders: DataFrame,
    lines: DataFrame,
    build: FactBuilder,
    **state: Any,
) -> None:
    """Rebuild the fact table and its delivery index so that the next refresh can be incremental."""
    with staging_area(table.spark) as stage:
        overview = Overview.of(orders, lines, stage)
        run_concurrently(
            table.spark,
            lambda: rebuild_fact(table, orders, lines, build, overview, **state),
            lambda: table.index.catch_up(orders, lines, afresh=True, overview=overview),
        )


def _get_high_water_mark(table: FactTable) -> int | None:
    """Return the maximum ``ingestion_ts``. Older files are only read if the last orders load produced no rows."""
    facts = table.read()
    orders_watermark = table.state.get("orders_through")
    recent_max_ts = orders_watermark and get_max_timestamp_micros(
        facts.where(col("ingestion_ts") >= timestamp_literal(orders_watermark)),
        "ingestion_ts",
    )
    return recent_max_ts or get_max_timestamp_micros(facts, "ingestion_ts")


def merge_above_high_water_mark(
    table: FactTable, orders: DataFrame, lines: DataFrame, build: SalesFact
) -> None:
    """Upsert lines where both the line and its order were ingested after the table's high-water mark.

    Updated rows keep their original surrogate keys, and nothing is deleted. The new high-water mark
    is committed with the rows, so only the first merge after another type of refresh scans for it.
    """
    merge_state = table.state.get("merged") or table.state
    high_water_mark = merge_state.get("mark") or (
        _get_high_water_mark(table) if table.exists() else None
    )
    if high_water_mark is None:
        initialize_fact(table, orders, lines, build)
        return
    with staging_area(table.spark) as stage:
        watermarks = table.index.catch_up(orders, lines, stage=stage)
        order_refs = stage(table.index.affected_since(merge_state).distinct())
        deliveries, sale_dates = table.index.deliveries_of(
            order_refs, orders, lines, stage
        )
        new_deliveries = replace(
            deliveries,
            orders=rows_after(deliveries.orders, "ingestion_ts", high_water_mark),
        )
        changes = stage(build(new_deliveries, lines_after=high_water_mark))
        update_columns = [
            name for name in changes.columns if name not in INSERT_ONLY_COLUMNS
        ]
        new_merge_state = {
            **watermarks,
            "mark": get_max_timestamp_micros(changes, "ingestion_ts")
            or high_water_mark,
        }
        merge_staged(
            table,
            changes,
            ["order_item_id"],
            update_columns,
            find_overlapping_periods(table.partitions(), sale_dates),
            merged=new_merge_state,
        )


def rebuild_affected_orders(
    table: FactTable,
    orders: DataFrame,
    lines: DataFrame,
    build: FactBuilder,
    stale_partitions: Collection[Partition] | None = None,
    **state: Any,
) -> None:
    """Rebuild only the orders affected by new deliveries. With a ``SalesFact``, also restate ``stale_partitions``.

    The result matches a full rebuild, except that lines keep their original surrogate keys. The rows
    and the new watermarks are committed together.
    """
    if not table.exists():
        initialize_fact(table, orders, lines, build, **state)
        return
    committed_state = table.state
    watermarks = table.index.catch_up(orders, lines)
    if watermarks.items() <= committed_state.items():
        restate_dimensions(table, build, stale_partitions, **state)
        return

    table.compact()
    with staging_area(table.spark) as stage:
        order_refs = stage(table.index.affected_since(committed_state).distinct())
        deliveries, sale_dates = table.index.deliveries_of(
            order_refs, orders, lines, stage
        )
        candidate_partitions = find_overlapping_periods(table.partitions(), sale_dates)
        affected_partitions = table.partitions_with(
            lambda facts: filter_by_orders(facts, order_refs), candidate_partitions
        )
        stored_rows, rebuilt_rows = table.read_partitions(affected_partitions), build(
            deliveries
        )
        if affected_partitions and "customer_key" in rebuilt_rows.columns:
            replaced_rows = filter_by_orders(stored_rows, order_refs)
            stored_keys = replaced_rows.select(
                "order_item_id", "user_id", "product_id", *INSERT_ONLY_COLUMNS
            )
            rebuilt_rows = _preserve_surrogate_keys(rebuilt_rows, stage(stored_keys))
        retained_rows, unchanged_rows = exclude_orders(stored_rows, order_refs)
        if stale_partitions:
            stale_rows, unchanged_rows = build.split_outdated(
                unchanged_rows.unionByName(
                    table.read_partitions(set(stale_partitions) - affected_partitions)
                )
            )
            retained_rows = build.restated(retained_rows.unionByName(stale_rows))
            affected_partitions.update(stale_partitions)
        table.replace_partitions(
            rebuilt_rows.unionByName(retained_rows),
            affected_partitions,
            unchanged_rows,
            merged=None,
            **watermarks,
            **state,
        )
