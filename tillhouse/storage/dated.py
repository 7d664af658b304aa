"""Tables partitioned by day or month, so that a refresh touches only the affected dates."""

from collections.abc import Collection
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import date_literal
from tillhouse.storage.table import Partition, StoredTable, in_partitions

MONTH_LENGTH = len("2025-08")


class PartitionGranularity(Enum):
    """The period that a partition covers, which is also the smallest unit that a refresh rewrites.

    Partition values look like '2025-08-01' or '2025-08'. Use monthly partitions when daily ones would
    produce files of only a few megabytes.
    """

    DAY = "day"
    MONTH = "month"

    def of(self, day: str) -> Column:
        """Return the partition value for the date column ``day``."""
        date_string_sql = f"CAST({day} AS string)"
        return expr(
            date_string_sql
            if self is PartitionGranularity.DAY
            else f"left({date_string_sql}, {MONTH_LENGTH})"
        )


def _month_of(period: Partition) -> Partition:
    return period and period[:MONTH_LENGTH]


def find_overlapping_periods(
    candidates: Collection[Partition], periods: Collection[Partition]
) -> set[Partition]:
    """Return the candidate periods that overlap any of ``periods``."""
    months = set(map(_month_of, periods))
    return {
        period
        for period in candidates
        if period in periods or period in months or _month_of(period) in periods
    }


def in_periods(day: str, periods: Collection[Partition]) -> Column:
    """Build a predicate for a date column falling in any of the given days or months. None matches null dates."""
    return in_partitions(PartitionGranularity.DAY.of(day), periods) | in_partitions(
        PartitionGranularity.MONTH.of(day), periods
    )


class DatePartitionedTable(StoredTable):
    """A table partitioned by the day or month of its date column ``day``.

    ``period`` sets the granularity of new writes only. Daily and monthly partitions can coexist, so a
    growing table can switch from monthly to daily partitions without a rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        period: PartitionGranularity = PartitionGranularity.DAY,
    ):
        super().__init__(spark, path, partition_by="period")
        self.day = day
        self.period = period

    def read_periods(
        self, periods: Collection[Partition], version: int | None = None
    ) -> DataFrame:
        """Read all rows in the given days and months, regardless of partition granularity."""
        partitions = find_overlapping_periods(self.partitions(version), periods)
        return self.read_partitions(partitions, version).where(
            in_periods(self.day, periods)
        )

    def read_since(self, first_day: date | None) -> DataFrame:
        """Read rows dated on or after ``first_day``. If it is None, read all rows, including those with null dates."""
        if first_day is None:
            return self.read()
        partitions = {
            period
            for period in self.partitions()
            if period and period >= first_day.isoformat()[: len(period)]
        }
        return self.read_partitions(partitions).where(
            col(self.day) >= date_literal(first_day)
        )

    def _to_layout(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, self.period.of(self.day))

    def _from_layout(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop(self.partition_by)
