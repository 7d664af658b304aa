"""Jobs that run data quality suites and audits on a directory of exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.staging import STG_PRODUCTS, STG_USERS
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.lineage import select_models
from tillhouse.plans.warehouse import RefreshStrategy, Warehouse
from tillhouse.quality import audits
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import create_run_folder, save

FIRST_CHECK_TIME = datetime(2025, 8, 1, 12, tzinfo=UTC)
LAST_CHECK_TIME = datetime(2026, 2, 4, 12, tzinfo=UTC)


def _validate_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    warehouse = Warehouse(
        Exports(spark, data_dir), create_run_folder(spark, layer).path
    )
    report = warehouse.check(select_models([layer]))
    warehouse.record_tests(layer, report)
    return report.to_frame(spark)


def dq_bronze_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each rule on the four bronze tables.

    All rules run even if some fail. The layer's pass/fail status is stored under ``audit``.
    """
    return _validate_layer(spark, data_dir, "bronze")


def dq_silver_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each rule on the four silver views.

    The rules cover keys, required columns, referential integrity and amounts.
    The layer's pass/fail status is stored under ``audit``.
    """
    return _validate_layer(spark, data_dir, "silver")


def dq_gold_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer from the full history and report its failures per rule.

    The rules cover keys, referential integrity, statuses, quantities and revenue.
    The layer's pass/fail status is stored under ``audit``.
    """
    run_folder = create_run_folder(spark, "gold")
    exports = Exports(spark, data_dir)
    warehouse = Warehouse(exports, run_folder.path)
    warehouse.backfill_customers(STG_USERS.history(exports))
    return warehouse.run("gold", RefreshStrategy.FULL, select=["gold"]).tests.to_frame(
        spark
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze keys that fail the uniqueness tests, distinguishing duplicate loads from resent records.

    A duplicate load is an error to fix, whereas resending a record is how the source system corrects it.
    """
    bronze = Exports(spark, data_dir)
    duplicates = {
        e.name: audits.find_duplicate_keys(bronze.table(e), e.key) for e in ENTITIES
    }
    return union_with_label(duplicates, "table_name")


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign key values in silver that have no matching parent row.

    ``known_earlier`` distinguishes deleted users and products from those that never existed.
    """
    bronze = Exports(spark, data_dir)
    orders, lines = bronze.orders, bronze.order_items
    line_orphans = audits.find_orphan_values(lines, orders, "order_id").unionByName(
        audits.find_orphan_values(
            lines, STG_PRODUCTS.of(bronze), "product_id", STG_PRODUCTS.history(bronze)
        )
    )
    order_orphans = audits.find_orphan_values(
        orders, STG_USERS.of(bronze), "user_id", STG_USERS.history(bronze)
    )
    return union_with_label(
        {"stg_order_items": line_orphans, "stg_orders": order_orphans}, "table_name"
    )


def dq_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver orders and lines whose amount is zero or negative.

    Every failing version of a record is reported. An empty result means that the test passes.
    """
    bronze = Exports(spark, data_dir)
    violations = {
        "stg_orders": audits.find_non_positive_amounts(
            bronze.orders, "order_id", "total_amount_usd"
        ),
        "stg_order_items": audits.find_non_positive_amounts(
            bronze.order_items, "order_item_id", "final_price"
        ),
    }
    return union_with_label(violations, "model_name")


def dq_fact_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales lines that fail a row-level gold test for inspection.

    The output has one row per line, listing every rule it violates.
    """
    bronze = Exports(spark, data_dir)
    violations = audits.fact_violations(
        bronze.orders,
        bronze.order_items,
        STG_USERS.history(bronze).select("user_id"),
        STG_PRODUCTS.of(bronze).select("product_id"),
    )
    return save(
        violations, create_run_folder(spark, "violations") / "audit/fact_violations"
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = FIRST_CHECK_TIME,
    last_check: datetime = LAST_CHECK_TIME,
) -> DataFrame:
    """Report each source's freshness at daily intervals from ``first_check`` to ``last_check``.

    A source gets a warning after 24 hours without a load, and an error after 48.
    """
    exports = Exports(spark, data_dir)
    sources = {entity.name: exports.history(entity) for entity in ENTITIES}
    return audits.freshness(
        sources, first_check, checks=(last_check - first_check).days + 1
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per sale date that arrived on a different day from their order or after the lookback window.

    A high-water-mark refresh would miss these lines, so the counts show whether that strategy is sufficient.
    """
    bronze = Exports(spark, data_dir)
    return audits.count_late_arrivals(bronze.orders, bronze.order_items)


def usd_allocation_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose allocated line amounts do not add up to the booked USD total.

    These residuals explain the revenue difference between the fact table and the order headers.
    """
    bronze = Exports(spark, data_dir)
    return audits.find_allocation_residuals(bronze.orders, bronze.order_items)
