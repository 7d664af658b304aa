"""Utilities for backfilling a stream from historical data."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal
from tillhouse.session import WRITE_SETTINGS, map_concurrently, default_settings
from tillhouse.storage import files

PERIODS = 3


def split_into_periods(
    tables: Sequence[DataFrame], num_periods: int
) -> Iterator[list[DataFrame]]:
    """Split tables into equal-length periods with shared ``ingestion_ts`` boundaries, oldest first."""
    timestamps = reduce(
        DataFrame.union,
        (t.select(unix_micros("ingestion_ts").alias("at")) for t in tables),
    )
    min_ts, max_ts = timestamps.agg(F.min("at"), F.max("at")).first()
    if min_ts is None:
        yield list(tables)
        return
    boundaries = sorted(
        {
            min_ts + (max_ts + 1 - min_ts) * step // num_periods
            for step in range(num_periods + 1)
        }
    )
    ts_col = col("ingestion_ts")
    for start, end in zip(boundaries, boundaries[1:]):
        yield [
            table.where(
                (ts_col >= timestamp_literal(start)) & (ts_col < timestamp_literal(end))
            )
            for table in tables
        ]


def replay(
    tables: Sequence[DataFrame],
    input_dir: str,
    start_query: Callable[..., StreamingQuery],
    num_periods: int = PERIODS,
) -> None:
    """Write tables to ``input_dir`` one period at a time and run a streaming query over each period.

    ``start_query`` receives one streaming DataFrame per table and must use an available-now trigger.
    The query stops after each period and resumes from its checkpoint for the next, so periods are
    processed completely and in order regardless of how many files they contain.
    """
    spark = tables[0].sparkSession
    folders = [
        files.make_folder(spark, f"{input_dir}/{index}") for index in range(len(tables))
    ]

    def append_to_source(source: tuple[DataFrame, str]) -> DataFrame:
        rows, folder = source
        with default_settings(spark, WRITE_SETTINGS):
            rows.write.mode("append").parquet(folder)
        return spark.readStream.schema(rows.schema).parquet(folder)

    for period in split_into_periods(tables, num_periods):
        start_query(
            *map_concurrently(spark, append_to_source, zip(period, folders))
        ).awaitTermination()
