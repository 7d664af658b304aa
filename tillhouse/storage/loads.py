"""A table with one partition per load and on-demand compaction of each month's small files.

Every load writes at least one file, regardless of row count, and each file adds scan overhead.
Compaction preserves load order, so a filter on the load timestamp still skips most of a month.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    expr,
    floor,
    lit,
    regexp_extract,
    unix_micros,
)

from tillhouse.functions.dates import utc_date, year_month
from tillhouse.storage.scratch import staged
from tillhouse.storage.table import StoredTable, parse_partition_value

# Roughly 250 MB of order items.
ROWS_PER_FILE = 4_000_000


class LoadPartitionedTable(StoredTable):
    """A table partitioned by load, where a load is all rows with the same value of ``timestamp_column``.

    A partition is named after its UTC month and the load or compaction that created it.
    """

    def __init__(
        self, spark: SparkSession, path: str, timestamp_column: str = "ingestion_ts"
    ):
        super().__init__(spark, path, partition_by="batch", sort_by=[timestamp_column])
        self.stamp = timestamp_column

    @property
    def month(self) -> Column:
        return year_month(utc_date(self.stamp)).alias("year_month")

    def data_files(self) -> DataFrame:
        """Return one row per file with ``year_month``, ``batch``, ``file_name``, ``row_count`` and ``first_stamp``."""
        by_file = self.read_with_places().groupBy("file_name")
        files_df = by_file.agg(
            count("*").alias("row_count"), F.min(self.stamp).alias(self.stamp)
        )
        batch = regexp_extract("file_name", r"/batch=([^/]*)/[^/]*\z", 1).alias("batch")
        return files_df.select(
            self.month,
            batch,
            "file_name",
            "row_count",
            col(self.stamp).alias("first_stamp"),
        )

    def merge_small_files(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact each month's small files into files of about ``rows_per_file`` rows, without changing the data.

        All months are committed atomically, so readers see either the old files or the new ones, and a
        failure loses no data. Replaced partitions then appear in ``unreferenced_folders``. Partitions
        with large files are skipped, as are months that would not benefit from compaction.
        """
        with staged(_plan_compaction(self.data_files(), rows_per_file)) as plan_df:
            max_target_id, source_batches = plan_df.agg(
                F.max("target"), collect_set("batch")
            ).first()
            if not source_batches:
                return
            source_batches = set(source_batches)
            source_df = self.read_with_places(source_batches).join(
                plan_df.select("file_name", "target"), "file_name"
            )
            repartitioned_df = source_df.repartitionById(max_target_id + 1, "target")
            batch = concat(self.month, lit(f"_merge{uuid.uuid4().hex[:16]}")).alias(
                "batch"
            )
            self._store(
                repartitioned_df.select(*self.read().columns, batch),
                lambda folder: parse_partition_value(folder) not in source_batches,
                {},
            )

    def _to_layout(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "batch", concat_ws("_", self.month, unix_micros(self.stamp))
        )

    def _from_layout(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("batch")


def _plan_compaction(files_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Select the files to compact and assign each to a single ``target`` output file.

    A partition is eligible if its files average less than half of ``rows_per_file``. Compacting a month
    produces either one file or files that average above that threshold, so a second run is a no-op.
    All windows here operate on one row per file.
    """
    month_window = Window.partitionBy("year_month")
    cumulative_window = month_window.orderBy("first_stamp", "file_name")
    file_stats_df = files_df.withColumn(
        "mean_rows", avg("row_count").over(Window.partitionBy("batch"))
    )
    totals_df = file_stats_df.where(col("mean_rows") < rows_per_file / 2).withColumns(
        {
            "files": count("*").over(month_window),
            "rows": F.sum("row_count").over(month_window),
            "rows_before": F.sum("row_count").over(cumulative_window)
            - col("row_count"),
        }
    )
    num_targets = ceil(col("rows") / rows_per_file)
    to_compact_df = totals_df.where(num_targets < col("files")).withColumn(
        "part", floor(num_targets * expr("rows_before / rows"))
    )
    target_id = dense_rank().over(Window.orderBy("year_month", "part")) - 1
    return to_compact_df.select("batch", "file_name", target_id.alias("target"))
