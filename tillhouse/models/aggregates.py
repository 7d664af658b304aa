"""Daily and per-category sales aggregates, and their refresh strategies."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.functions.text import coalesce_unknown
from tillhouse.operators.merge import merge_into
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import (
    DatePartitionedTable,
    in_periods,
    find_overlapping_periods,
)
from tillhouse.storage.table import Partition, StoredTable

TRAILING_DAYS = 1
MEASURES = ("total_orders", "total_items", "total_amount_usd")

type FactsSince = Callable[[date | None], DataFrame]
"""A reader that returns the fact rows on or after a date, or all rows if given None."""


def _measure_columns() -> list[Column]:
    """Build the measures over all order statuses, including returns. A sum is null only if all its inputs are."""
    return [
        count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        from_cents(F.sum(to_cents("final_price_usd"))).alias("total_amount_usd"),
    ]


def daily_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy("sale_date").agg(
        count("*").alias("total_lines"), *_measure_columns()
    )


def category_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        "sale_date", coalesce_unknown("category").alias("category")
    ).agg(*_measure_columns())


def category_sales_with_lines(facts: DataFrame) -> DataFrame:
    grouped = facts.groupBy("sale_date", coalesce_unknown("category").alias("category"))
    return grouped.agg(count("*").alias("total_lines"), *_measure_columns())


@dataclass(frozen=True)
class Aggregate:
    """A fact table aggregate and its dashboard view. The first of its ``keys`` is the date."""

    name: str
    keys: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    dashboard: str

    def stamped(self, **audit_values: object) -> "Aggregate":
        """Return a copy of this aggregate that adds constant audit columns to the rows a refresh writes."""
        columns = {name: lit(value) for name, value in audit_values.items()}
        return replace(
            self, summarise=lambda facts: self.summarise(facts).withColumns(columns)
        )

    def publish(self, table: StoredTable, catalog: Catalog) -> str:
        """Publish the dashboard view over the table and return the view's name."""
        query = f"SELECT {', '.join(self.keys + MEASURES)} FROM ({table.select_sql()})"
        return catalog.publish("gold", self.dashboard, query)

    def rebuild(self, table: StoredTable, fact_table: StoredTable) -> None:
        version = fact_table.version
        table.overwrite(self.summarise(fact_table.read(version)), fact_version=version)

    def merge_trailing_days(
        self,
        table: StoredTable,
        read_facts_since: FactsSince,
        days: int = TRAILING_DAYS,
    ) -> None:
        """Recompute and upsert a lookback window that starts ``days`` before the latest stored date.

        Earlier dates are not updated even if late-arriving rows have made them stale, and no rows are deleted.
        """
        if not table.exists():
            table.overwrite(self.summarise(read_facts_since(None)))
            return
        latest_date = table.read().agg(F.max("sale_date")).first()[0] or date.min
        start_date = latest_date - min(timedelta(days), latest_date - date.min)
        merge_into(table, self.summarise(read_facts_since(start_date)), self.keys)

    def replace_changed_days(
        self,
        table: StoredTable,
        fact_table: DatePartitionedTable,
        days: Collection[Partition] | None = None,
    ) -> None:
        """Replace the days rewritten in the fact table since the last refresh, regardless of age.

        Changed days come from the fact table's commits, so nothing is lost if a run fails between
        the two table writes. Groups and days with no remaining facts are removed. Pass ``days`` to
        limit the refresh when the caller knows which rewritten days actually changed.
        """
        processed_version = table.state.get("fact_version")
        version = fact_table.version
        if processed_version is None:
            self.rebuild(table, fact_table)
            return
        if processed_version == version:
            return
        periods = (
            fact_table.partitions_changed_since(processed_version)
            if days is None
            else days
        )
        recomputed_df = self.summarise(fact_table.read_periods(periods, version))
        if table.partition_by == "sale_date":
            table.replace_partitions(
                recomputed_df,
                find_overlapping_periods(table.partitions(), periods),
                fact_version=version,
            )
        else:
            unchanged_df = table.read().where(~in_periods("sale_date", periods))
            table.overwrite(
                recomputed_df.unionByName(unchanged_df), fact_version=version
            )


DAILY_SALES = Aggregate("agg_daily_sales", ("sale_date",), daily_sales, "daily_kpis")
CATEGORY_SALES = Aggregate(
    "agg_sales_by_category",
    ("sale_date", "category"),
    category_sales,
    "category_performance",
)
AGGREGATES = (DAILY_SALES, CATEGORY_SALES)


def changed_lines(fact_table: DatePartitionedTable, since: int) -> dict[Partition, int]:
    """Count the order lines per day that were added, removed, or updated in a way that affects the totals.

    Only the fact partitions rewritten after version ``since`` are compared.
    """
    changed_partitions = fact_table.partitions_changed_since(since)
    columns = ("sale_date", "order_item_id", "order_id", "quantity", "final_price_usd")
    before_df, after_df = (
        fact_table.read_partitions(changed_partitions, version).select(*columns)
        for version in (since, None)
    )
    diff_df = before_df.union(after_df).groupBy(*columns).count().where("count = 1")
    counts = diff_df.groupBy(col("sale_date").cast("string")).agg(
        count_distinct("order_item_id")
    )
    return dict(counts.collect())


def count_category_changes(fact_table: DatePartitionedTable, since: int) -> DataFrame:
    """Count the ``lines_in`` and ``lines_out`` per day and category caused by product category changes.

    All of a product's lines move together, so comparing per-product counts avoids shuffling individual lines.
    Only the fact partitions rewritten after version ``since`` are read.
    """
    changed_partitions = fact_table.partitions_changed_since(since)
    before_df = fact_table.read_partitions(changed_partitions, since).withColumn(
        "sign", lit(-1)
    )
    after_df = fact_table.read_partitions(changed_partitions).withColumn("sign", lit(1))
    by_product = before_df.unionByName(after_df).groupBy(
        "sale_date", coalesce_unknown("category").alias("category"), "product_id"
    )
    by_category = by_product.agg(F.sum("sign").alias("gained")).groupBy(
        "sale_date", "category"
    )
    return by_category.agg(
        expr("sum(greatest(gained, 0)) AS lines_in"),
        expr("sum(greatest(-gained, 0)) AS lines_out"),
    )
