"""UTC date and timestamp functions that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    floor,
    lead,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime | int) -> Column:
    """Create a timestamp literal from a timezone-aware datetime or epoch microseconds."""
    return timestamp_micros(
        lit(to_micros(value) if isinstance(value, datetime) else value)
    )


def date_literal(value: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports ``date.min``."""
    return expr(f"DATE '{value.isoformat()}'")


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, e.g. 2025-08."""
    return date_format(date_col, "yyyy-MM")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(as_column(end)) - unix_micros(as_column(start))


def get_max_timestamp_micros(df: DataFrame, timestamp_col: str) -> int | None:
    """Collect the maximum timestamp as epoch microseconds so later scans can filter on a literal."""
    return df.agg(unix_micros(F.max(timestamp_col))).first()[0]


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add rows for missing dates between the earliest and latest, with 0 in all other columns.

    ``df`` must have one row per date, so the unpartitioned window is bounded by the date range.
    """
    next_date = lead(date_col).over(Window.orderBy(date_col))
    ranges_df = df.withColumn("_last", coalesce(date_sub(next_date, 1), date_col))
    exploded_df = ranges_df.withColumn("_day", explode(sequence(date_col, "_last")))
    measures = [
        when(col("_day") == col(date_col), col(col_name)).otherwise(0).alias(col_name)
        for col_name in df.columns
        if col_name != date_col
    ]
    return exploded_df.select(col("_day").alias(date_col), *measures)
