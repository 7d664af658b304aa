"""Retention policy for landed files."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, datediff, lit, when

from tillhouse.operators.stacking import union_with_label
from tillhouse.sources.landing import Feed, LandingZone
from tillhouse.storage.scratch import materialize

RETENTION_DAYS = 30


def find_expired_folders(
    zone: LandingZone,
    feeds: Collection[Feed],
    as_of: date,
    retention_days: int = RETENTION_DAYS,
) -> list[str]:
    """Return the paths of day partitions older than ``retention_days``."""
    return [
        path
        for feed in feeds
        for day, path in zone.day_folders(feed).items()
        if (as_of - day).days > retention_days
    ]


def apply_retention(
    zone: LandingZone,
    feeds: Collection[Feed],
    as_of: date,
    remove_folder: Callable[[str], None],
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete expired partitions and report each partition's line count before and after.

    ``remove_folder`` is supplied by the zone's creator, since only the creator may delete from it.
    """

    def count_lines(alias: str) -> DataFrame:
        lines_df = union_with_label(
            {str(feed): zone.read(feed).select("dt") for feed in feeds}, "entity"
        )
        return lines_df.groupBy("entity", "dt").agg(count("*").alias(alias))

    before_df = materialize(count_lines("lines_before"))
    for path in find_expired_folders(zone, feeds, as_of, retention_days):
        remove_folder(path)
    age_days = datediff(lit(as_of), "dt")
    return before_df.join(count_lines("lines_after"), ["entity", "dt"], "left").select(
        "entity",
        "dt",
        age_days.alias("age_days"),
        when(age_days > retention_days, "deleted").otherwise("kept").alias("action"),
        "lines_before",
        coalesce("lines_after", lit(0)).alias("lines_after"),
    )
