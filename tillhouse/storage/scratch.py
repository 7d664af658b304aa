"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import WRITE_SETTINGS, default_settings, is_local
from tillhouse.storage.files import OwnedFolder

type Stage = Callable[[DataFrame], DataFrame]
"""Materializes a DataFrame to shared storage and returns a DataFrame backed by the written files."""


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def create_run_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty folder for the tables of a single run."""
    return OwnedFolder(spark, f"{get_shared_root(spark)}/tillhouse", label)


def save(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    """Write rows to a new Parquet folder and read them back, using the ``reader`` session if given."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage to truncate lineage. The result survives executor loss."""
    return save(rows, create_run_folder(rows.sparkSession, "rows") / "data")


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    folder = create_run_folder(spark, "staged")
    counter = count()
    try:
        yield lambda rows: save(rows, folder / str(next(counter)), spark)
    finally:
        folder.remove(folder.path)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of the context."""
    with staging_area(reader or rows.sparkSession) as stage:
        yield stage(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across writes within the context. Lost partitions are recomputed."""
    try:
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            yield rows.persist()
    finally:
        rows.unpersist()
