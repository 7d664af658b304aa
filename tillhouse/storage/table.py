"""A versioned Parquet table with atomic commits.

Plain Parquet cannot overwrite a folder that the same job reads, and a failed overwrite leaves
partial data. Here each write goes to a new folder and only becomes visible once a small
numbered commit file lists it. Partitions that a write does not replace keep their files::

    <table>/data/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/commits/<version>.json

A commit also stores the writer's ``state``, such as a load offset, so data and progress are
committed atomically. A table supports one writer at a time. Writers that append frequently
call ``compact`` to limit the number of folders per partition.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit
from pyspark.sql.types import StructType

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.text import sql_literal
from tillhouse.session import WRITE_SETTINGS, batched_listing, default_settings
from tillhouse.storage import files

type Partition = str | None

type Condenser = Callable[[DataFrame], DataFrame]
"""Drops superseded rows from the data being compacted."""

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a file can cost more than writing its rows, so even a small write to many partitions uses every core.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# A partition with this many folders is compacted into one folder.
FOLDERS_PER_MERGE = 8

# Rows retained in a replaced partition are copied without a shuffle until it has this many files.
FILES_PER_MERGE = 16

# Each task sorts the rows it copies by partition, so cap its compressed input at what it can sort in memory.
COPY_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# A partition written without a shuffle is allowed one extra file per this many rows.
ROWS_PER_EXTRA_FILE = 50_000


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 represents a table that has never been written."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    state: dict[str, Any] = field(default_factory=dict)


def parse_partition_value(folder: str) -> Partition:
    """Parse the partition value from a Hive-style folder name."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)


def collect_partition_values(rows: DataFrame, column: str) -> set[Partition]:
    """Collect the distinct values of a partition column as strings, the form that tables expect."""
    return {
        row[0]
        for row in rows.selectExpr(f"CAST({column} AS string)").distinct().collect()
    }


def find_colocated_partitions(rows: DataFrame, column: str) -> set[Partition]:
    """Return the partition values whose rows span few enough tasks to be written without a shuffle."""
    task_rows = rows.selectExpr(
        f"CAST({column} AS string) AS value", "spark_partition_id() AS task"
    )
    stats = task_rows.groupBy("value").agg(
        count_distinct("task").alias("tasks"), F.count("*").alias("size")
    )
    return {
        row.value
        for row in stats.where(f"tasks <= 1 + size DIV {ROWS_PER_EXTRA_FILE}").collect()
    }


def in_partitions(column: ColumnOrName, values: Collection[Partition]) -> Column:
    """Build a predicate that tests whether a partition column is in ``values``. Null matches None."""
    string_values = sorted(
        NULL_PARTITION if value is None else value for value in values
    )
    return coalesce(as_column(column).cast("string"), lit(NULL_PARTITION)).isin(
        string_values
    )


def empty_relation_sql(schema: StructType) -> str:
    """Build a query that returns an empty result with the given schema."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return f"SELECT {', '.join(columns)} WHERE false"


class StoredTable:
    """A versioned table at ``path``, with each file sorted by ``sort_by``.

    Partition values are passed as strings, such as '2025-08-01'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self._newest_seen = Commit()
        self._last_scan: tuple[int, DataFrame] | None = None

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._commit().version

    @property
    def state(self) -> dict[str, Any]:
        """The writer state committed with the data."""
        return dict(self._commit().state)

    def state_at(self, version: int) -> dict[str, Any]:
        return dict(self._commit(version).state)

    def exists(self) -> bool:
        return self._commit().schema is not None

    def partitions(self, version: int | None = None) -> set[Partition]:
        return {
            parse_partition_value(folder) for folder in self._commit(version).folders
        }

    def partitions_with(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        candidates: Collection[Partition] | None = None,
    ) -> set[Partition]:
        """Return the partitions with rows that pass ``row_filter``, scanning only ``candidates`` if given."""
        if candidates is not None and not candidates:
            return set()
        return collect_partition_values(
            row_filter(self._scan(self._commit(), candidates)), self.partition_by
        )

    def partitions_changed_since(self, version: int) -> set[Partition]:
        """Return the partitions whose files were added, removed or replaced after ``version``."""
        old_folders = set(self._commit(version).folders)
        current_folders = set(self._commit().folders)
        return {
            parse_partition_value(folder) for folder in old_folders ^ current_folders
        }

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version. Later commits do not affect the result."""
        return self._from_layout(self._scan(self._commit(version)))

    def read_partitions(
        self, partitions: Collection[Partition], version: int | None = None
    ) -> DataFrame:
        return self._from_layout(self._scan(self._commit(version), partitions))

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        commit = self._commit()
        previous_folders = set(self._commit(commit.version - 1).folders)
        added_folders = [
            folder for folder in commit.folders if folder not in previous_folders
        ]
        return self._from_layout(self._open(replace(commit, folders=added_folders)))

    def read_with_places(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read rows with their file path as ``file_name`` and 1-based index within the file as ``file_row``."""
        commit = self._commit()
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or parse_partition_value(folder) in partitions
        ]
        path_sql, row_sql = (
            ("_metadata.file_path", "_metadata.row_index + 1")
            if folders
            else ("string(NULL)", "bigint(NULL)")
        )
        rows = self._open(replace(commit, folders=folders))
        return self._from_layout(
            rows.selectExpr("*", f"{path_sql} AS file_name", f"{row_sql} AS file_row")
        )

    def select_sql(self) -> str:
        """Build a query over the current version for use in a catalog view definition."""
        commit = self._commit()
        schema = self.read(commit.version).schema
        if not commit.folders:
            return empty_relation_sql(schema)
        # A view has no declared schema, so cast the partition column instead of relying on type inference.
        columns = (
            (
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                if f.name == self.partition_by
                else f.name
            )
            for f in schema
        )
        pattern = f"{self.path}/data/{{{','.join(commit.folders)}}}"
        options = f"'basePath' = {sql_literal(f'{self.path}/data')}"
        return f"SELECT {', '.join(columns)} FROM parquet.`{pattern}` WITH ({options})"

    def unreferenced_folders(self) -> list[str]:
        """List data folders that belong only to older versions or failed writes. This class never deletes them."""
        active_folders = set(self._commit().folders)
        all_folders = self._list("write=*/*=*" if self.partition_by else "write=*")
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def overwrite(self, rows: DataFrame, **state: Any) -> None:
        self._write(rows, lambda folder: False, state)

    def append(self, rows: DataFrame, **state: Any) -> None:
        self._write(rows, lambda folder: True, state)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        staying: DataFrame | None = None,
        colocated: Collection[Partition] = (),
        **state: Any,
    ) -> None:
        """Drop the given partitions and append ``rows``, which may also belong to other partitions.

        ``staying`` holds existing rows to retain, filtered from a scan of those partitions. They are already
        partitioned, so they are shuffled only when a partition has too many files. Any ``rows`` in
        ``colocated`` partitions are likewise written without a shuffle.
        """

        def keep_folder(folder: str) -> bool:
            return parse_partition_value(folder) not in partitions

        storage_df = self._to_layout(rows)
        if staying is None or not partitions:
            self._store(self._arranged(storage_df, colocated), keep_folder, state)
            return
        staying = self._to_layout(staying)
        uris = self.read_partitions(partitions).inputFiles()
        file_counts = Counter(
            parse_partition_value(unquote(uri.rpartition("/")[0])) for uri in uris
        )
        if to_compact := [
            partition
            for partition, count in file_counts.items()
            if count >= FILES_PER_MERGE
        ]:
            should_compact = in_partitions(self.partition_by, to_compact)
            storage_df = storage_df.unionByName(staying.where(should_compact))
            staying = staying.where(~should_compact)
        with default_settings(storage_df.sparkSession, COPY_SETTINGS):
            self._store(
                self._arranged(
                    storage_df, set(colocated) - set(to_compact)
                ).unionByName(staying),
                keep_folder,
                state,
            )

    def compact(self, deduplicate: Condenser | None = None) -> None:
        """Compact partitions with too many folders in one job. An unpartitioned table counts as one partition."""
        commit = self._commit()
        partitions = {
            folder: self.partition_by and parse_partition_value(folder)
            for folder in commit.folders
        }
        folder_counts = Counter(partitions.values())
        if to_compact := {
            folder
            for folder, partition in partitions.items()
            if folder_counts[partition] >= FOLDERS_PER_MERGE
        }:
            rows = self._from_layout(
                self._open(replace(commit, folders=sorted(to_compact)))
            )
            self._write(
                deduplicate(rows) if deduplicate else rows,
                lambda folder: folder not in to_compact,
                {},
            )

    def record(self, **state: Any) -> None:
        """Commit a state update without changing the data."""
        base = self._commit()
        self._publish(
            Commit(base.version + 1, base.schema, base.folders, base.state | state)
        )

    def _to_layout(self, rows: DataFrame) -> DataFrame:
        """Convert rows to the storage layout. Subclasses may add their own partition column."""
        return rows

    def _from_layout(self, storage_df: DataFrame) -> DataFrame:
        return storage_df

    def _gathered(self, storage_df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files while still splitting oversized partitions."""
        return storage_df.hint("rebalance", self.partition_by)

    def _arranged(
        self, storage_df: DataFrame, colocated: Collection[Partition] = ()
    ) -> DataFrame:
        """Distribute rows across write tasks, skipping the shuffle for ``colocated`` partitions."""
        if not colocated:
            return self._gathered(storage_df) if self.partition_by else storage_df
        is_colocated = in_partitions(self.partition_by, colocated)
        return self._gathered(storage_df.where(~is_colocated)).unionByName(
            storage_df.where(is_colocated)
        )

    def _write(
        self, rows: DataFrame, keep_folder: Callable[[str], bool], state: dict[str, Any]
    ) -> None:
        self._store(self._arranged(self._to_layout(rows)), keep_folder, state)

    def _store(
        self,
        storage_df: DataFrame,
        keep_folder: Callable[[str], bool],
        state: dict[str, Any],
    ) -> None:
        """Write rows without repartitioning and commit them with the existing folders that pass ``keep_folder``."""
        base = self._commit()
        write_folder = f"write=w{uuid.uuid4().hex[:16]}"
        partition_cols, settings = [], WRITE_SETTINGS
        if self.partition_by:
            partition_cols = [self.partition_by]
            settings = WRITE_SETTINGS | PARTITIONED_WRITE_SETTINGS
        sorted_df = (
            storage_df.sortWithinPartitions(*partition_cols, *self.sort_by)
            if self.sort_by
            else storage_df
        )
        with default_settings(storage_df.sparkSession, settings):
            sorted_df.write.partitionBy(partition_cols).parquet(
                f"{self.path}/data/{write_folder}"
            )
        added_folders = (
            self._list(f"{write_folder}/*=*") if self.partition_by else [write_folder]
        )
        folders = [*filter(keep_folder, base.folders), *added_folders]
        schema = storage_df.schema.toNullable().jsonValue()
        self._publish(Commit(base.version + 1, schema, folders, base.state | state))

    def _publish(self, commit: Commit) -> None:
        files.create_json(self.spark, self._commit_path(commit.version), asdict(commit))
        self._newest_seen = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012}.json"

    def _commit(self, version: int | None = None) -> Commit:
        """Load the commit for ``version``, or the latest by default. Commits are immutable, so the latest is cached."""
        cached = self._newest_seen
        if (
            version is None
            and (latest_version := self._newest_version(cached.version))
            > cached.version
        ):
            cached = self._newest_seen = Commit(
                **files.read_json(self.spark, self._commit_path(latest_version))
            )
        if version in (None, cached.version):
            return cached
        return (
            Commit(**files.read_json(self.spark, self._commit_path(version)))
            if version
            else Commit()
        )

    def _newest_version(self, known_version: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        step = 1
        while step:
            if files.exists(self.spark, self._commit_path(known_version + step)):
                known_version = known_version + step
                step = step * 2
            else:
                step //= 2
        return known_version

    def _list(self, pattern: str) -> list[str]:
        paths = files.glob_paths(self.spark, f"{self.path}/data/{pattern}")
        return [path.rpartition("/data/")[2] for path in paths]

    def _scan(
        self, commit: Commit, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Scan a commit, listing files only for the requested partitions. The last full-table listing is reused."""
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if partitions is not None:
            return self._open(
                replace(
                    commit,
                    folders=[
                        f
                        for f in commit.folders
                        if parse_partition_value(f) in partitions
                    ],
                )
            )
        cached_scan = self._last_scan
        if cached_scan is None or cached_scan[0] != commit.version:
            cached_scan = self._last_scan = commit.version, self._open(commit)
        return cached_scan[1]

    def _open(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return self.spark.sql(empty_relation_sql(schema))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        with batched_listing(self.spark):
            rows = reader.parquet(
                *(f"{self.path}/data/{folder}" for folder in commit.folders)
            )
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))
