"""Helpers for starting streaming queries and writing micro-batches to stored tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import default_settings, is_local
from tillhouse.storage import files
from tillhouse.storage.table import Condenser, StoredTable

type Trigger = Mapping[str, Any]
"""Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# State grows with order throughput, so store it on disk rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No output here waits for the watermark; the next batch with data evicts expired state anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# The local filesystem has atomic renames and Hadoop already checksums its files. There, the defaults
# would spawn several subprocesses per checkpoint file. Clusters always use the defaults.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, root: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``root``. The query retains its startup settings."""
    checkpoint_path = files.make_folder(spark, f"{root}/checkpoint")
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        settings |= (
            LOCAL_CHECKPOINT_SETTINGS if checkpoint_path.startswith("file:") else {}
        )
        # Each shuffle partition has its own state store, and stateful queries cannot coalesce partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    trigger: Trigger,
    sink: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a streaming query that calls ``sink`` with each micro-batch and its batch ID."""
    return start(
        stream_df.sparkSession, stream_df.writeStream.foreachBatch(sink), root, trigger
    )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table already contains this batch. Its ID is committed atomically with its rows."""
    return batch_id <= table.state.get("batch_id", -1)


def append_batch_idempotently(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    condenser: Condenser | None = None,
    **state: Any,
) -> None:
    """Append a micro-batch unless a previous attempt already committed it.

    Earlier batches are compacted first, using ``condenser``, so the latest write is always a batch append.
    """
    if not is_batch_committed(table, batch_id):
        table.compact(condenser)
        table.append(batch_df, batch_id=batch_id, **state)


def merge_deltas_idempotently(
    table: StoredTable,
    deltas_df: DataFrame,
    group_keys: Sequence[str],
    batch_id: int,
    keep: str = "true",
) -> None:
    """Add an uncommitted batch's integer deltas to the running totals, retaining groups that match ``keep``."""
    if not is_batch_committed(table, batch_id):
        combined_df = (
            deltas_df.unionByName(table.read()) if table.exists() else deltas_df
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in group_keys
        )
        table.overwrite(
            combined_df.groupBy(*group_keys).agg(*sum_exprs).where(keep),
            batch_id=batch_id,
        )
