"""End-to-end warehouse jobs that read a folder of exports and each write to a new run folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.aggregates import MEASURES
from tillhouse.models.facts import classify_key_changes
from tillhouse.models.staging import STG_USERS
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.warehouse import RefreshStrategy, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import BronzeStore
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.exports import JANUARY, TWO_RUN_CUTOFFS, Cutoff, Exports
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity
from tillhouse.storage.scratch import create_run_folder


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from the exports, run the nightly pipeline once, and return sales by category.

    The nightly run loads or quarantines the landing records, then refreshes and tests every model. The totals
    include days that are backfilled weeks late. Returns one row per sale date and category.
    """
    run_folder = create_run_folder(spark, "nightly")
    warehouse = Warehouse(
        BronzeStore(spark, run_folder.path).adopt(data_dir), run_folder.path
    )
    landing_zone = LandingZone(
        spark, run_folder / "landing", numbered=True, compressed=True
    )
    run_concurrently(
        spark,
        lambda: warehouse.run("setup", RefreshStrategy.FULL, test=False),
        lambda: landing_zone.restore(Exports(spark, data_dir).landing_lines, ENTITIES),
    )
    run_nightly(landing_zone, run_folder.path, Catalog.private_to(run_folder))
    return warehouse.read("agg_sales_by_category")


def medallion_build(
    spark: SparkSession,
    data_dir: str,
    select: Sequence[str] | None = None,
    skip_after_failed_tests: bool = False,
) -> DataFrame:
    """Build and test every model as a full refresh, then read each back and return its row count.

    This is a warehouse's initial build; ``select`` limits it to the given layers or models and their
    dependencies. Test failures are recorded under ``audit`` and are non-blocking by default.
    """
    run_folder = create_run_folder(spark, "build")
    warehouse = Warehouse(
        Exports(spark, data_dir), run_folder.path, Catalog.private_to(run_folder)
    )
    result = warehouse.run(
        "build",
        RefreshStrategy.FULL,
        select,
        skip_after_failed_tests=skip_after_failed_tests,
    )
    return warehouse.row_counts(
        [name for name, status in result.statuses.items() if status != "skipped"]
    )


def _replay_schedule(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff], test: bool
) -> Warehouse:
    run_folder = create_run_folder(spark, "scheduled")
    exports = Exports(spark, data_dir)
    for run_number, cutoff in enumerate(cutoffs, start=1):
        Warehouse(exports.before(cutoff), run_folder.path).run(
            f"run-{run_number}", RefreshStrategy.HIGH_WATER_MARK, test=test
        )
    return Warehouse(exports, run_folder.path)


def medallion_incremental_run(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Replay scheduled high-water-mark runs and return the resulting daily aggregate.

    Each run snapshots the users, merges the dimension and fact tables, refreshes a trailing day and runs the
    tests. The result shows what this low-cost strategy actually stores, including stale days.
    """
    warehouse = _replay_schedule(spark, data_dir, cutoffs, test=True)
    return warehouse.read("agg_daily_sales").select("sale_date", *MEASURES)


def aggregate_drift_audit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Report the days whose totals drift under scheduled high-water-mark runs, with the missing orders and USD.

    This quantifies the error of the low-cost strategy and shows when a lossless refresh is needed.
    """
    return _replay_schedule(spark, data_dir, cutoffs, test=False).drift()


def medallion_restart(
    spark: SparkSession,
    data_dir: str,
    built_before: datetime = JANUARY,
    stop_after: str = "fct_sales",
) -> DataFrame:
    """Simulate a restart: stop a run between two models, then resume it using only persisted state.

    Returns the daily aggregate with line counts, which matches the result of an uninterrupted rebuild.
    """
    run_folder = create_run_folder(spark, "restart")
    exports = Exports(spark, data_dir)
    Warehouse(exports.before(built_before), run_folder.path).run("run-1", test=False)
    Warehouse(exports, run_folder.path).run("run-2", test=False, stop_after=stop_after)
    resumed_warehouse = Warehouse(exports, run_folder.path)
    resumed_warehouse.run("run-2", test=False)
    return resumed_warehouse.read("agg_daily_sales")


def late_dimension_key_repair(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Load the dimension and fact tables incrementally and report how the last run changed each order line's keys.

    A line with a late-arriving customer or product gets its key once that dimension row arrives, and a reassigned
    line has its key updated. All other keys keep their original values. Requires at least two runs.
    """
    run_folder = create_run_folder(spark, "keys")
    exports = Exports(spark, data_dir)

    def run_load(run_number: int, available_exports: Exports) -> DataFrame:
        warehouse = Warehouse(available_exports, run_folder.path, period=period)
        warehouse.backfill_customers(STG_USERS.history(available_exports))
        warehouse.run(
            f"run-{run_number}",
            select=["dim_customers", "dim_products", "fct_sales"],
            test=False,
        )
        return warehouse.read("fct_sales")

    *_, before_df, after_df = (
        run_load(run_number, exports.before(cutoff))
        for run_number, cutoff in enumerate(cutoffs, start=1)
    )
    return classify_key_changes(after_df, before_df)
