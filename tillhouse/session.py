"""Spark session helpers and recommended configuration for the warehouse."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings in this module affect only performance, data size and skew handling, never results.
# The library applies WRITE_SETTINGS around its own writes, in whatever session it is given.
WRITE_SETTINGS = {
    # The default INT96 has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, and casting a nested record generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Random ids make up most of a sales row, and the default Snappy codec does not compress them.
    "spark.sql.parquet.compression.codec": "zstd",
}

SETTINGS = WRITE_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_THREADS = 16

_defaults_lock = Lock()
_active_context_counts: Counter[tuple[SparkSession, str]] = Counter()


def get_local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where parallelism is low and file listing is cheap."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master comes from spark-submit unless set in ``overrides``."""
    settings = SETTINGS | dict(overrides or {})
    return SparkSession.builder.appName("tillhouse").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not explicitly set on the session.

    Contexts may overlap across threads. Each setting is reference counted and unset when its last context exits.
    """
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _active_context_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _active_context_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _active_context_counts[spark, key] -= 1
                if not _active_context_counts[spark, key]:
                    del _active_context_counts[spark, key]
                    spark.conf.unset(key)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which parallel file listing uses one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which needs no Python workers to scan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is reliable for file scans, but not joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items in parallel threads, so independent Spark jobs share the cluster."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda action: action(), actions)
