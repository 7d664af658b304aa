"""Bronze table storage and incremental loading from the landing zone."""

from collections.abc import Callable, Collection, Iterable
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tillhouse.functions.dates import timestamp_literal, to_micros
from tillhouse.operators.bloom import except_all_by_hash
from tillhouse.operators.joins import skew_join
from tillhouse.session import map_concurrently, default_settings, create_local_df
from tillhouse.sources.entities import ENTITIES, SALES_ENTITIES, Entity
from tillhouse.sources.exports import BronzeTables, Exports
from tillhouse.sources.json_forms import BLANK, bad_lines, good_lines, parse_lines
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.ledger import (
    DELIVERY_COLUMNS,
    FileChanges,
    FileLedger,
    Ledger,
    content_signature,
)
from tillhouse.storage.scratch import Stage, cached, staging_area
from tillhouse.storage.table import (
    COPY_SETTINGS,
    Partition,
    StoredTable,
    collect_partition_values,
    find_colocated_partitions,
    in_partitions,
    empty_relation_sql,
)


class LineCounts(NamedTuple):
    """Blank, good and bad line counts for one landed day, with an order-independent ``content`` signature."""

    blank: int = 0
    good: int = 0
    bad: int = 0
    content: str = ""


class BronzeStore(BronzeTables):
    """Bronze tables under ``root``, each with a quarantine table and a ledger of loaded days and files.

    In addition to its declared columns, each row has its source ``dt``, ``file_name`` and ``line_id``
    and a ``loaded_at`` timestamp. The ledger is committed atomically with the rows, so an
    interrupted load is safe to retry. Sales rows that are missing from a redelivered file
    are moved to ``withdrawn/<entity>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stored = {
            entity: StoredTable(
                spark,
                f"{root}/bronze/{entity.name}",
                None if entity.full_extract else "dt",
            )
            for entity in ENTITIES
        }
        self.withdrawals = {
            entity: StoredTable(spark, f"{root}/withdrawn/{entity.name}")
            for entity in ENTITIES
        }
        self.files = {
            entity: FileLedger(spark, f"{root}/loaded_files/{entity.name}")
            for entity in SALES_ENTITIES
        }
        self.quarantine = {
            entity: StoredTable(
                spark, f"{root}/quarantine/lines/{entity.name}", partition_by="dt"
            )
            for entity in ENTITIES
        }

    @property
    def revision(self) -> str:
        """A combined version string that changes whenever any of the tables does."""
        return "-".join(str(table.version) for table in self.stored.values())

    def adopt(
        self, history_folder: str, entities: Iterable[Entity] = ENTITIES
    ) -> "BronzeStore":
        """Bootstrap empty tables from existing exports, which are read in place."""
        history = Exports(self.spark, history_folder)

        def bootstrap_table(entity: Entity) -> None:
            if self.stored[entity].version == 0:
                self.stored[entity].record(
                    history=history_folder, size=history.table(entity).count()
                )

        map_concurrently(self.spark, bootstrap_table, entities)
        return self

    def table(self, entity: Entity) -> DataFrame:
        stored = self.stored[entity]
        history = self._history(entity)
        if stored.exists() and not history:
            return stored.read()
        base_df = (
            history.table(entity)
            if history
            else self.spark.sql(empty_relation_sql(entity.schema))
        )
        # A constant load time lets Spark skip the historical exports when filtering for newer loads.
        null_lineage_columns = (
            "date(NULL) AS dt",
            "string(NULL) AS file_name",
            "bigint(NULL) AS line_id",
        )
        base_df = base_df.selectExpr(
            "*", *null_lineage_columns, "timestamp_micros(0) AS loaded_at"
        )
        return base_df.unionByName(stored.read()) if stored.exists() else base_df

    def withdrawn(self, entity: Entity) -> DataFrame | None:
        return (
            self.withdrawals[entity].read()
            if self.withdrawals[entity].exists()
            else None
        )

    def version(self, entity: Entity) -> int:
        return self.stored[entity].version

    def extract_day(self, entity: Entity) -> str | None:
        return self.stored[entity].state.get("extract_day")

    def select_sql(self, entity: Entity) -> str:
        stored = self.stored[entity]
        history = self._history(entity)
        queries = [history.select_sql(entity)] if history else []
        queries += [stored.select_sql()] if stored.exists() else []
        columns = ", ".join(entity.columns)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM ({query})" for query in queries
        ) or empty_relation_sql(entity.schema)

    def load_all(self, zone: LandingZone, through: date | None = None) -> "BronzeStore":
        """Load all four entities concurrently."""
        map_concurrently(
            self.spark, lambda entity: self.load(zone, entity, through), ENTITIES
        )
        return self

    def load(
        self, zone: LandingZone, entity: Entity, through: date | None = None
    ) -> None:
        """Load the entity's days that are new or have changed files, optionally up to ``through``.

        Days with unchanged lines are skipped, regardless of file names. All other days are parsed
        in one pass. Sales are loaded per file: new files are appended, unchanged files are
        skipped, and the previous rows of changed or deleted files are removed.
        For a full extract, the latest day with good lines overwrites the table, unless the table
        already contains a newer extract.
        """
        table = self.stored[entity]
        ledger = Ledger.of(table, zone, entity, through)
        if not ledger.pending:
            return
        days = _find_changed_days(zone, entity, ledger)
        lines = _read_hashed_lines(zone, entity, days)
        with (
            default_settings(self.spark, COPY_SETTINGS),
            cached(parse_lines(lines, entity)) as parsed_df,
            staging_area(self.spark) as stage,
        ):
            blocks = _summarise_blocks(zone, parsed_df, stage)
            counts = _count_lines(blocks, days)
            loaded_at = next_load_time(table)
            day_metadata = {
                day: {"content": c.content, "good": c.good, "loaded_at": loaded_at}
                for day, c in counts.items()
            }
            state = {
                "days": ledger.with_pending_loaded(day_metadata),
                "loaded_at": loaded_at,
            }
            if not counts:
                table.record(**state, log=[])
                return
            in_file_order = partial(zone.in_file_order, blocks=blocks)
            has_bad_lines = in_partitions(
                "dt", [day for day, c in counts.items() if c.bad]
            )
            self.quarantine[entity].replace_partitions(
                bad_lines(in_file_order(parsed_df.where(has_bad_lines))), counts
            )
            bronze_df = to_bronze_rows(
                parsed_df.where(in_partitions("dt", counts)), entity, loaded_at, "block"
            )
            if entity.full_extract:
                _overwrite_extract(table, in_file_order(bronze_df), counts, state)
            else:
                file_changes = self.files[entity].advance(
                    table.state.get("files"), ledger.entries, counts, blocks, loaded_at
                )
                state |= _build_sales_log(table, counts, ledger)
                self._replace_files(
                    entity, bronze_df, file_changes, in_file_order, stage, state
                )

    def load_log(self, loads: int | None = None) -> DataFrame:
        """Return the line counts for each day of each load, optionally limited to the last ``loads`` loads."""
        entries = []
        for entity, table in self.stored.items():
            states = map(table.state_at, range(table.version, 0, -1)[:loads])
            logs = {state.get("loaded_at"): state.get("log", ()) for state in states}
            for day, *line_counts, row_count in chain(*logs.values()):
                entries.append(
                    (
                        entity.name,
                        date.fromisoformat(day),
                        sum(line_counts),
                        *line_counts,
                        row_count,
                    )
                )
        counts_ddl = (
            "total_lines long, blank_lines long, good_lines long, bad_lines long"
        )
        return create_local_df(
            self.spark,
            entries,
            f"entity string, dt date, {counts_ddl}, rows_in_table long",
        )

    def _replace_files(
        self,
        entity: Entity,
        df: DataFrame,
        file_changes: FileChanges,
        in_file_order: Callable[[DataFrame], DataFrame],
        stage: Stage,
        state: dict[str, Any],
    ) -> None:
        """Apply file changes, rewriting only days with superseded files and shuffling only fragmented days.

        Rows loaded before retention emptied a day's folder are not in the ledger and are preserved.
        """
        table = self.stored[entity]
        days_to_rewrite, retained_df = set(), None
        if "files" in table.state:
            df = skew_join(df, file_changes.fresh, DELIVERY_COLUMNS, "left_semi")
            superseded = stage(file_changes.superseded)
            days_to_rewrite = collect_partition_values(superseded, "dt")
        if days_to_rewrite:
            existing_df = table.read_partitions(days_to_rewrite)
            replaced_df, retained_df = (
                skew_join(existing_df, superseded, DELIVERY_COLUMNS, how)
                for how in ("semi", "anti")
            )
            incoming_df = df.where(in_partitions("dt", days_to_rewrite))
            withdrawn_df = except_all_by_hash(
                replaced_df.select(*entity.columns, "dt"),
                incoming_df.select(*entity.columns, "dt"),
                stage,
            )
            self.withdrawals[entity].append(
                withdrawn_df.withColumn(
                    "loaded_at", timestamp_literal(state["loaded_at"])
                )
            )
        colocated_days = find_colocated_partitions(df, "dt")
        table.replace_partitions(
            in_file_order(df),
            days_to_rewrite,
            retained_df,
            colocated_days,
            **state,
            files=file_changes.version,
        )

    def _history(self, entity: Entity) -> Exports | None:
        folder = self.stored[entity].state.get("history")
        return Exports(self.spark, folder) if folder else None


def _build_sales_log(
    table: StoredTable, counts: dict[str, LineCounts], ledger: Ledger
) -> dict[str, Any]:
    """Return the load's per-day ``log`` and the table's final row count as ``size``."""
    log, row_count = [], table.state.get("size", 0)
    for day, line_counts in counts.items():
        row_count += line_counts.good - ledger.entries.get(day, {}).get("good", 0)
        log.append(
            [day, line_counts.blank, line_counts.good, line_counts.bad, row_count]
        )
    return {"log": log, "size": row_count}


def _overwrite_extract(
    table: StoredTable,
    df: DataFrame,
    counts: dict[str, LineCounts],
    state: dict[str, Any],
) -> None:
    log = []
    row_count = table.state.get("size", 0)
    latest_day = None
    for day, line_counts in counts.items():
        if line_counts.good and day >= table.state.get("extract_day", ""):
            row_count, latest_day = line_counts.good, day
        log.append(
            [day, line_counts.blank, line_counts.good, line_counts.bad, row_count]
        )
    if latest_day is None:
        table.record(**state, log=log)
    else:
        extract_df = df.where(f"dt = DATE '{latest_day}'")
        table.overwrite(
            extract_df,
            **state,
            log=log,
            size=row_count,
            extract_day=latest_day,
            history=None,
        )


def next_load_time(table: StoredTable) -> int:
    """Return the current time in epoch microseconds, always after the last load even if the clock was set back."""
    return max(to_micros(datetime.now(UTC)), table.state.get("loaded_at", 0) + 1)


def to_bronze_rows(
    parsed_df: DataFrame, entity: Entity, loaded_at: int, *extra_columns: str
) -> DataFrame:
    """Convert the good lines to rows of the entity's bronze table."""
    df = good_lines(parsed_df).selectExpr(
        *entity.columns, "dt", "file_name", "line_id", *extra_columns
    )
    return df.withColumn("loaded_at", timestamp_literal(loaded_at))


def _read_hashed_lines(
    zone: LandingZone, entity: Entity, days: Collection[str]
) -> DataFrame:
    return zone.read(entity, days).withColumn("line_hash", xxhash64("line"))


def _find_changed_days(zone: LandingZone, entity: Entity, ledger: Ledger) -> set[str]:
    """Return pending days that are new or whose content signature changed, without parsing or caching."""
    stored_signatures = {
        day: ledger.entries[day].get("content")
        for day in ledger.pending
        if day in ledger.entries
    }
    if not stored_signatures:
        return set(ledger.pending)
    by_day = _read_hashed_lines(zone, entity, stored_signatures).groupBy(
        col("dt").cast("string")
    )
    landed_signatures = dict(by_day.agg(content_signature()).collect())
    return {
        day
        for day in ledger.pending
        if landed_signatures.get(day, LineCounts().content)
        != stored_signatures.get(day)
    }


def _line_count_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("blank", "good", "bad")),
        content_signature("content"),
    ]


def _summarise_blocks(
    zone: LandingZone, parsed_df: DataFrame, stage: Stage
) -> DataFrame:
    """Compute the rank and ``LineCounts`` of each scanned block. The counts roll up to file and day totals.

    A numbered zone needs no ranking, so aggregating is not worth a Spark job and one row per line is returned.
    """
    reason = col("reason")
    conditions = {
        "blank": reason == BLANK,
        "good": reason.isNull(),
        "bad": reason != BLANK,
    }
    flags = (
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in conditions.items()
    )
    lines = parsed_df.select(
        "dt", "file_name", "block", *flags, col("line_hash").alias("content")
    )
    if zone.numbered:
        return lines
    return stage(
        zone.ranked(
            lines.groupBy("dt", "file_name", "block").agg(*_line_count_aggregates())
        )
    )


def _count_lines(blocks: DataFrame, days: Iterable[str]) -> dict[str, LineCounts]:
    daily_counts = blocks.groupBy(col("dt").cast("string")).agg(
        *_line_count_aggregates()
    )
    return dict.fromkeys(sorted(days), LineCounts()) | {
        day: LineCounts(*counts) for day, *counts in daily_counts.collect()
    }


def deduplicate_days(table: StoredTable, days: Iterable[Partition]) -> None:
    """Deduplicate the given day partitions in one commit. Other partitions are not rewritten."""
    days = set(days)
    table.replace_partitions(table.read_partitions(days).distinct(), days)
