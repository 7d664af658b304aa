"""Deduplication and time-based filtering of ingested records.

Bronze retains every ingested row, including exact duplicates, repeated loads and corrections. Tables
written by the loader also record each row's load time and source line, which serve as tie-breakers.
"""

from collections.abc import Collection, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, row_number, unix_seconds

from tillhouse.functions.dates import timestamp_literal, utc_hour
from tillhouse.operators.bloom import split_duplicate_candidates

LINEAGE_COLUMNS = ("loaded_at", "line_id")

# A filter with more time ranges than this would cost more to plan than it saves.
MAX_SPANS = 32


def lineage_columns(df: DataFrame) -> list[str]:
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


def arrival_column(df: DataFrame) -> str:
    """Return the column that increases with each load. Backfills have an old ``ingestion_ts`` but a new ``loaded_at``."""
    return "loaded_at" if "loaded_at" in df.columns else "ingestion_ts"


def rows_after(df: DataFrame, column: str, watermark: int | None) -> DataFrame:
    """Return rows strictly after ``watermark`` (epoch microseconds), or all rows if it is None."""
    return (
        df
        if watermark is None
        else df.where(col(column) > timestamp_literal(watermark))
    )


def collect_distinct_hours(column: str) -> Column:
    """Return an aggregate expression that collects a timestamp column's distinct hours as epoch seconds."""
    return collect_set(unix_seconds(utc_hour(column)))


def filter_by_hours(df: DataFrame, column: str, hours: Iterable[int]) -> DataFrame:
    """Filter to rows in the given hours. The result may also include rows between those hours.

    The hours are merged into a few literal ranges so Parquet predicate pushdown skips other loads' files and pages.
    """
    hours = sorted(hours)
    widest_gaps = sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[
        : MAX_SPANS - 1
    ]
    bounds = sorted(
        [*hours[:1], *(hour for gap in widest_gaps for hour in gap), *hours[-1:]]
    )
    range_predicates = (
        f"{column} >= timestamp_seconds({first}) AND {column} < timestamp_seconds({last + 3600})"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return df.where(" OR ".join(range_predicates) or "false")


def get_latest_rows(
    df: DataFrame,
    key: str,
    columns: Collection[str],
    sift: bool = False,
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key, returning the key and the given columns.

    Spark applies the rank limit within each input partition before the shuffle, so a key with millions
    of duplicates shuffles one row per partition. With ``sift``, keys that occur only once skip the
    shuffle. This costs two extra scans and pays off for wide rows that are later shuffled by another key.
    Passing ``duplicates``, which must have a row for every occurrence of each duplicated key, saves one scan.
    """
    if sift:
        duplicate_candidates, unique_df = split_duplicate_candidates(
            df, key, duplicates
        )
        return get_latest_rows(duplicate_candidates, key, columns).union(
            unique_df.selectExpr(key, *columns)
        )
    newest_first = [desc(name) for name in ("ingestion_ts", *lineage_columns(df))]
    rank = row_number().over(Window.partitionBy(key).orderBy(*newest_first))
    return df.withColumn("_rank", rank).where("_rank = 1").selectExpr(key, *columns)


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return all rows of the latest full extract, including duplicates."""
    latest_ts = extracts.select(F.max("ingestion_ts")).scalar()
    return extracts.where(col("ingestion_ts") == latest_ts)
