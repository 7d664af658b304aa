"""Incremental load state: tracks which landed days and files have been loaded into a table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.functions.dates import timestamp_literal
from tillhouse.session import create_local_df
from tillhouse.sources.landing import Feed, LandingZone
from tillhouse.storage.table import StoredTable, in_partitions

# Lineage columns that link a stored row to a specific delivery of its source file.
DELIVERY_COLUMNS = ("dt", "file_name", "loaded_at")


def content_signature(hash_column: str = "line_hash") -> Column:
    """Build a checksum aggregate that is independent of line order but sensitive to duplicates.

    ``hash_column`` holds either line hashes or partial checksums of groups of lines.
    """
    return F.sum(col(hash_column).cast("decimal(38)")).cast("string").alias("content")


@dataclass(frozen=True)
class Ledger:
    """Load state per day.

    ``entries`` holds one small entry per loaded day, and ``pending`` the listing hashes of the days to load.
    Entries are committed with the table's rows, under the ``days`` state key. A day is pending if its
    file listing differs from the recorded one, and is then read in full. Days removed by retention
    are dropped, so the ledger never has more days than the landing zone.
    """

    entries: dict[str, dict[str, Any]]
    pending: dict[str, int]

    @classmethod
    def of(
        cls,
        table: StoredTable,
        zone: LandingZone,
        feed: Feed,
        through: date | None = None,
    ) -> "Ledger":
        listing_hashes = zone.listings(feed)
        last_day = (through or date.max).isoformat()
        entries = {
            day: entry
            for day, entry in table.state.get("days", {}).items()
            if day in listing_hashes
        }
        changed_days = (
            day
            for day in sorted(listing_hashes)
            if entries.get(day, {}).get("listing") != listing_hashes[day]
        )
        return cls(
            entries,
            {day: listing_hashes[day] for day in changed_days if day <= last_day},
        )

    def with_pending_loaded(
        self, metadata_by_day: dict[str, dict[str, Any]] | None = None
    ) -> dict[str, dict[str, Any]]:
        """Return the entries to commit, with pending days marked as loaded and any metadata for them merged in."""
        return self.entries | {
            day: self.entries.get(day, {})
            | (metadata_by_day or {}).get(day, {})
            | {"listing": listing_hash}
            for day, listing_hash in self.pending.items()
        }


class FileChanges(NamedTuple):
    """Changes in a ledger ``version``: new or modified files (``fresh``), and replaced or removed ones (``superseded``)."""

    version: int
    fresh: DataFrame
    superseded: DataFrame


class FileLedger:
    """Tracks each loaded file and its ``content`` checksum in a table, so it scales to any number of files.

    The loader commits the ledger version together with its rows. A version that no commit
    references comes from a failed load and is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return create_local_df(
                self.table.spark,
                [],
                "dt date, file_name string, content string, loaded_at timestamp",
            )
        return self.table.read(version)

    def advance(
        self,
        version: int | None,
        known_days: Collection[str],
        days: Collection[str],
        blocks: DataFrame,
        loaded_at: int,
    ) -> FileChanges:
        """Replace the entries for ``days`` with the files in ``blocks``, and return the file changes.

        Files with unchanged content keep their load time. Existing entries outside ``known_days`` are dropped.
        """
        ledger_df = self.read(version).where(in_partitions("dt", known_days))
        previous_df = ledger_df.where(in_partitions("dt", days))
        join_keys = ["dt", "file_name", "content"]
        landed_df = (
            blocks.groupBy("dt", "file_name")
            .agg(content_signature("content"))
            .join(previous_df, join_keys, "left")
        )
        timestamped_df = landed_df.withColumn(
            "loaded_at", coalesce("loaded_at", timestamp_literal(loaded_at))
        )
        self.table.overwrite(
            timestamped_df.unionByName(
                ledger_df.where(~in_partitions("dt", days))
            ).hint("rebalance")
        )
        current_df = self.table.read()
        new_df = current_df.where(col("loaded_at") == timestamp_literal(loaded_at))
        superseded_df = previous_df.join(current_df, join_keys, "left_anti")
        return FileChanges(
            self.table.version,
            new_df.select(*DELIVERY_COLUMNS),
            superseded_df.select(*DELIVERY_COLUMNS),
        )
