"""Builds and tests the silver and gold layers from bronze."""

import hashlib
import logging
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.models.aggregates import AGGREGATES, DAILY_SALES, Aggregate
from tillhouse.models.customers import (
    CUSTOMER_HISTORY,
    customer_dimension_table,
    merge_customer_dimension,
    rebuild_customer_dimension,
    snapshot_current_users,
)
from tillhouse.models.dimensions import extend_date_dimension, build_product_dimension
from tillhouse.models.facts import (
    FactTable,
    SalesFact,
    merge_above_high_water_mark,
    find_stale_partitions,
    rebuild_affected_orders,
    initialize_fact,
)
from tillhouse.models.sales import Deliveries, sales_lines
from tillhouse.models.staging import STAGING_VIEWS
from tillhouse.operators.history import snapshot_table
from tillhouse.operators.latest import rows_after
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.lineage import (
    LAYERS,
    STAGES,
    Model,
    get_downstream_models,
    select_models,
    include_missing_parents,
)
from tillhouse.quality.audits import find_aggregate_drift
from tillhouse.quality.rules import RuleResult, QualityReport, Rule, run_rules
from tillhouse.quality.suites import ALL_RULES
from tillhouse.session import map_concurrently, run_concurrently, create_local_df
from tillhouse.sources.entities import ENTITIES, ORDERS, SALES_ENTITIES, USERS
from tillhouse.sources.exports import BronzeTables
from tillhouse.storage import files
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity
from tillhouse.storage.table import StoredTable

log = logging.getLogger(__name__)

_SOURCES = {entity.name: entity for entity in ENTITIES}
_VIEWS = {view.name: view for view in STAGING_VIEWS}
_AGGREGATES = {aggregate.name: aggregate for aggregate in AGGREGATES}
_KEYED_DIMENSIONS = ("dim_customers", "dim_products")


def _digest(rule: Rule) -> str:
    """Return a short hash of the rule's full definition."""
    return hashlib.sha256(repr(rule).encode()).hexdigest()[:16]


class RefreshStrategy(Enum):
    """How a run refreshes the customer dimension, the fact table and the aggregates."""

    FULL = "full"
    """Rebuild the tables from scratch. The snapshot holds history and is never rebuilt."""

    HIGH_WATER_MARK = "high-water-mark"
    """Merge new rows with a one-day lookback. Cheapest, but can miss late-arriving and corrected rows."""

    LOSSLESS = "lossless"
    """Reprocess every changed order and day, so that totals match a full rebuild."""


@dataclass(frozen=True)
class RunResult:
    """The result of a run. ``statuses`` maps each model in the run to 'built', 'resumed' or 'skipped'."""

    statuses: dict[str, str]
    tests: QualityReport


class Warehouse:
    """Manages the tables under ``root``, with one directory per layer.

    All state is stored under ``root``, so any process can resume an interrupted run. If a
    ``catalog`` is given, each model is also published as a view in its layer's namespace.
    ``period`` sets the granularity of the fact table's sale date partitions.
    """

    def __init__(
        self,
        bronze: BronzeTables,
        root: str,
        catalog: Catalog | None = None,
        period: PartitionGranularity = PartitionGranularity.DAY,
    ):
        spark = self.spark = bronze.spark
        self.bronze = bronze
        self.root = root
        self.catalog = catalog
        self.tables = {
            "scd_customers": snapshot_table(spark, f"{root}/snapshots/scd_customers"),
            "dim_customers": customer_dimension_table(
                spark, f"{root}/gold/dim_customers"
            ),
            "dim_products": StoredTable(spark, f"{root}/gold/dim_products"),
            "dim_date": StoredTable(
                spark, f"{root}/gold/dim_date", sort_by=["date_day"]
            ),
            "fct_sales": FactTable(spark, f"{root}/gold/fct_sales", period),
            **{
                agg.name: StoredTable(
                    spark, f"{root}/gold/{agg.name}", sort_by=agg.keys
                )
                for agg in AGGREGATES
            },
        }
        self.test_results = StoredTable(
            spark, f"{root}/audit/test_results", partition_by="run_id"
        )
        self._tested: dict[str, dict] = {}

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a model or bronze table."""
        if name in _SOURCES:
            return self.bronze.table(_SOURCES[name])
        if name in _VIEWS:
            return _VIEWS[name].of(self.bronze)
        return self.tables[name].read()

    def row_counts(self, names: Collection[str]) -> DataFrame:
        """Read the named models and return one row of ``model``, ``layer`` and ``row_count`` for each."""
        if not names:
            return create_local_df(
                self.spark, [], "model string, layer string, row_count long"
            )
        counts = {
            name: self.read(name).selectExpr(
                f"'{LAYERS[name]}' AS layer", "count(*) AS row_count"
            )
            for name in names
        }
        return union_with_label(counts, "model")

    def drift(self) -> DataFrame:
        """Return the days on which the stored daily sales differ from totals recomputed from bronze."""
        deliveries = Deliveries.of(
            self.bronze.orders, self.bronze.order_items, sift=True
        )
        rebuilt_df = DAILY_SALES.summarise(sales_lines(deliveries))
        return find_aggregate_drift(
            self.read(DAILY_SALES.name), rebuilt_df, DAILY_SALES.keys
        )

    def backfill_customers(self, user_extracts: DataFrame) -> None:
        """Backfill the snapshot from historical extracts. A regular run only reads the current extract."""
        CUSTOMER_HISTORY.apply(self.tables["scd_customers"], user_extracts)

    def run(
        self,
        run_id: str,
        refresh: RefreshStrategy = RefreshStrategy.LOSSLESS,
        select: Sequence[str] | None = None,
        *,
        test: bool = True,
        skip_after_failed_tests: bool = False,
        stop_after: str | None = None,
    ) -> RunResult:
        """Build the selected models in dependency order, test them and record the results.

        Missing upstream tables are built too. Each completed model is checkpointed under
        ``run_id``, and restarting the same run resumes from those checkpoints.
        Every step is idempotent, so an interruption just before a checkpoint is also safe.
        Test failures are recorded but only block downstream models if ``skip_after_failed_tests`` is set.
        ``stop_after`` excludes everything downstream of the given model.
        """
        if not re.fullmatch(r"\w[\w.-]*", run_id, re.ASCII):
            raise ValueError(
                f"{run_id!r} cannot name a run: use letters, digits, '_', '.' and '-'"
            )
        selected = include_missing_parents(select_models(select), self._unbuilt())
        if stop_after:
            selected -= get_downstream_models(select_models([stop_after]))

        if skip_after_failed_tests:
            result = self._build_behind_tests(selected, run_id, refresh)
        elif test:
            result = self._build_and_test(selected, run_id, refresh)
        else:
            result = RunResult(
                self._build_models(selected, run_id, refresh), QualityReport()
            )

        if result.tests.outcomes:
            self.record_tests(run_id, result.tests)
        return result

    def record_tests(self, run_id: str, report: QualityReport) -> None:
        """Write each rule result to ``test_results`` with its ``layer`` and a layer-wide ``layer_passed`` flag."""
        failed_layers = {LAYERS[name] for name in report.failed_tables}
        layer_rows = (
            (run_id, name, layer, layer not in failed_layers)
            for name, layer in LAYERS.items()
        )
        schema = "run_id string, table_name string, layer string, layer_passed boolean"
        results_df = report.to_frame(self.spark).join(
            create_local_df(self.spark, layer_rows, schema), "table_name"
        )
        self.test_results.replace_partitions(
            results_df, [run_id], tested=self._last_tests()
        )
        log.log(
            logging.INFO if report.passed else logging.WARNING,
            "run %s: %s",
            run_id,
            report,
        )

    def check(self, names: Iterable[str]) -> QualityReport:
        """Run the data tests for the named tables, skipping any that depend on an unbuilt table.

        A rule's cached result is reused if its input tables have not changed since it last ran.
        """
        names, missing = set(names), self._unbuilt()
        rules = [
            rule
            for rule in ALL_RULES
            if rule.table in names and not rule.tables & missing
        ]
        versions = {
            name: self._version(name)
            for name in set().union(*(rule.tables for rule in rules))
        }
        input_versions = {
            rule: [versions[name] for name in sorted(rule.tables)] for rule in rules
        }
        cache = self._last_tests()
        stale_rules = [
            rule
            for rule, current in input_versions.items()
            if None in current or current != cache.get(_digest(rule), {}).get("on")
        ]
        for rule, result in zip(stale_rules, self._run_rules(stale_rules).outcomes):
            cache[_digest(rule)] = self._tested[_digest(rule)] = {
                "on": input_versions[rule],
                "failures": result.failures,
            }
        results = (
            RuleResult(
                rule.table, rule.column, rule.name, cache[_digest(rule)]["failures"]
            )
            for rule in rules
        )
        return QualityReport(tuple(results))

    def _last_tests(self) -> dict[str, dict]:
        """Return cached results by rule digest: the ``failures`` count and the input table versions (``on``)."""
        return self.test_results.state.get("tested", {}) | self._tested

    def _version(self, name: str) -> int | None:
        if name in self.tables:
            return self.tables[name].version
        return self.bronze.version(_SOURCES.get(name) or _VIEWS[name].entity)

    def _run_rules(self, rules: Sequence[Rule]) -> QualityReport:
        tables = {
            name: self.read(name)
            for name in sorted(set().union(*(rule.tables for rule in rules)))
        }
        # The two large views are pass-throughs, so reuse the bronze DataFrames to count their keys only once.
        for view in STAGING_VIEWS:
            if not view.renamed and view.entity.name in tables:
                tables[view.name] = tables[view.entity.name]
        return run_rules(tables, rules)

    def _unbuilt(self) -> set[str]:
        return {name for name, table in self.tables.items() if not table.exists()}

    def _build_and_test(
        self, selected: set[str], run_id: str, refresh: RefreshStrategy
    ) -> RunResult:
        """Build and test the models. Bronze and silver tests do not depend on the build, so they run concurrently."""
        materialized = selected & self.tables.keys()
        statuses, input_report = run_concurrently(
            self.spark,
            lambda: self._build_models(selected, run_id, refresh),
            lambda: self.check(selected - materialized),
        )
        return RunResult(statuses, input_report + self.check(materialized))

    def _build_behind_tests(
        self, selected: set[str], run_id: str, refresh: RefreshStrategy
    ) -> RunResult:
        """Build and test one stage at a time, skipping models downstream of a failed table."""
        statuses = {}
        report = self.check(selected & _SOURCES.keys())
        for stage in STAGES:
            names = [model.name for model in stage if model.name in selected]
            to_build = set(names) - get_downstream_models(report.failed_tables)
            statuses |= dict.fromkeys(names, "skipped") | self._build_models(
                to_build, run_id, refresh
            )
            report += self.check(to_build)
        return RunResult(statuses, report)

    def _build_models(
        self, names: Collection[str], run_id: str, refresh: RefreshStrategy
    ) -> dict[str, str]:
        statuses = {}
        for stage in STAGES:
            to_build = [model for model in stage if model.name in names]
            statuses |= map_concurrently(
                self.spark,
                lambda model: (model.name, self._step(model, run_id, refresh)),
                to_build,
            )
        return statuses

    def _step(self, model: Model, run_id: str, refresh: RefreshStrategy) -> str:
        """Materialize a model unless this run has already checkpointed it, then publish it and return its status."""
        checkpoint_path = f"{self.root}/runs/{run_id}/{model.name}.json"
        is_complete = files.exists(self.spark, checkpoint_path)
        if not is_complete and model.name in self.tables:
            self._store(model.name, refresh)
        if self.catalog is not None:
            self._publish(model)
        if is_complete:
            return "resumed"
        files.create_json(
            self.spark, checkpoint_path, {"model": model.name, "refresh": refresh.value}
        )
        log.info("run %s built %s", run_id, model.name)
        return "built"

    def _publish(self, model: Model) -> None:
        if model.name in _VIEWS:
            _VIEWS[model.name].publish(self.bronze, self.catalog)
            return
        self.catalog.publish(
            model.layer, model.name, self.tables[model.name].select_sql()
        )
        if model.name in _AGGREGATES:
            _AGGREGATES[model.name].publish(self.tables[model.name], self.catalog)

    def _store(self, name: str, refresh: RefreshStrategy) -> None:
        table = self.tables[name]
        match name:
            case "scd_customers":
                snapshot_current_users(
                    table, self.read("stg_users"), self.bronze.extract_day(USERS)
                )
            case "dim_customers" if refresh is RefreshStrategy.FULL:
                rebuild_customer_dimension(table, self.read("scd_customers"))
            case "dim_customers":
                merge_customer_dimension(table, self.read("scd_customers"))
            case "dim_products":
                table.overwrite(build_product_dimension(self.read("stg_products")))
            case "dim_date":
                self._store_dates(table, refresh)
            case "fct_sales":
                self._store_fact(table, refresh)
            case _:
                self._store_aggregate(_AGGREGATES[name], table, refresh)

    def _store_dates(self, table: StoredTable, refresh: RefreshStrategy) -> None:
        withdrawn = self.bronze.withdrawn(ORDERS)
        if withdrawn is not None:
            withdrawn = rows_after(
                withdrawn, "loaded_at", table.state.get("orders_through")
            ).first()
        needs_rebuild = refresh is not RefreshStrategy.LOSSLESS or withdrawn is not None
        extend_date_dimension(table, self.read("stg_orders"), needs_rebuild)

    def _store_fact(self, table: FactTable, refresh: RefreshStrategy) -> None:
        orders = self.read("stg_orders")
        lines = self.read("stg_order_items")
        versions = [self.tables[name].version for name in _KEYED_DIMENSIONS]
        builder = self._fact_builder(versions)
        if any(self.bronze.withdrawn(entity) is not None for entity in SALES_ENTITIES):
            table.index.catch_up(*map(self.bronze.arrivals, SALES_ENTITIES))
        if refresh is RefreshStrategy.FULL or not table.exists():
            initialize_fact(table, orders, lines, builder, dimensions=versions)
        elif refresh is RefreshStrategy.HIGH_WATER_MARK:
            merge_above_high_water_mark(table, orders, lines, builder)
        else:
            stale_partitions = find_stale_partitions(
                table, builder, self._last_fact_builder(table)
            )
            rebuild_affected_orders(
                table, orders, lines, builder, stale_partitions, dimensions=versions
            )

    def _fact_builder(self, versions: Sequence[int]) -> SalesFact:
        return SalesFact(
            *(
                self.tables[name].read(version)
                for name, version in zip(_KEYED_DIMENSIONS, versions)
            )
        )

    def _last_fact_builder(self, table: FactTable) -> SalesFact:
        """Return a builder for the dimension versions last used, approximated from the fact rows if unavailable."""
        try:
            return self._fact_builder(table.state["dimensions"])
        except (KeyError, AnalysisException):
            products = (
                table.read()
                .where("product_key IS NOT NULL")
                .select("product_id", "product_key", "category")
            )
            return SalesFact(self.read("dim_customers").limit(0), products.distinct())

    def _store_aggregate(
        self, aggregate: Aggregate, table: StoredTable, refresh: RefreshStrategy
    ) -> None:
        fact = self.tables["fct_sales"]
        match refresh:
            case RefreshStrategy.FULL:
                aggregate.rebuild(table, fact)
            case RefreshStrategy.HIGH_WATER_MARK:
                aggregate.merge_trailing_days(table, fact.read_since)
            case RefreshStrategy.LOSSLESS:
                aggregate.replace_changed_days(table, fact)
