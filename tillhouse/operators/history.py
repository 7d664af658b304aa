"""Slowly changing dimension (SCD) Type 2 history built from successive full extracts.

An extract is the set of rows that share an ``ingestion_ts``. After deduplication a key has at most
one row per extract, so window sizes are bounded by the number of extracts rather than the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    last,
    lead,
    lit,
    nullif,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.latest import rows_after
from tillhouse.session import create_local_df
from tillhouse.storage.scratch import Stage, materialize, staging_area
from tillhouse.storage.table import StoredTable

# Limits the extract timestamps collected and broadcast per pass. Remaining extracts go to later passes.
EXTRACTS_PER_PASS = 100_000

OPEN_PARTITION = ("true",)


def _next_extract_timestamps(extracts: DataFrame) -> list[int]:
    """Return the extract timestamps for the next pass, oldest first, in epoch microseconds."""
    timestamps = (
        extracts.select(unix_micros("ingestion_ts").alias("time")).dropna().distinct()
    )
    return [row.time for row in timestamps.orderBy("time").take(EXTRACTS_PER_PASS)]


@dataclass(frozen=True)
class HistoryRule:
    """SCD Type 2 rule that starts a new version when a ``tracked`` column changes (null-safe comparison).

    With ``close_missing``, a version is also closed when its key is missing from an extract.
    """

    key: str
    tracked: Sequence[str]
    close_missing: bool

    def versions(self, extracts: DataFrame) -> DataFrame:
        """Build the full version history from the extracts.

        In addition to the key and tracked columns, each version has ``scd_id``, ``valid_from``,
        ``valid_to`` (null while open) and ``close_reason`` ('changed' or 'deleted').
        """
        return self._advance(None, extracts, materialize)[0]

    def apply(self, table: StoredTable, extracts: DataFrame, **state: Any) -> None:
        """Incrementally apply unprocessed extracts to a table from ``snapshot_table``.

        Only open versions are read and replaced; previously closed versions keep their files.
        """
        pending = rows_after(
            extracts, "ingestion_ts", table.state.get("applied_through")
        )
        with staging_area(table.spark) as stage:
            versions, watermark = self._advance(
                table.read_partitions(OPEN_PARTITION) if table.exists() else None,
                pending,
                stage,
            )
            if watermark is not None or not table.exists():
                table.compact()
                table.replace_partitions(
                    _with_is_open(versions),
                    OPEN_PARTITION,
                    applied_through=watermark,
                    **state,
                )

    def apply_current(
        self, table: StoredTable, df: DataFrame, extract_name: str | None = None
    ) -> None:
        """Apply a source's current state (one row per key) as a single extract at its latest ``ingestion_ts``.

        If the last applied extract had the same timestamp or ``extract_name`` but different rows, it was incomplete
        or has been corrected. It is rolled back first, so late-arriving keys are not recorded as deleted.
        """
        row_hash = xxhash64(
            to_json(struct(self.key, *self.tracked), {"timeZone": "UTC"})
        )
        extracted_at, signature = df.agg(
            unix_micros(F.max("ingestion_ts")), bit_xor(row_hash)
        ).first()
        previous_state = table.state
        new_state = {"extract": extract_name, "signature": signature}
        watermark = previous_state.get("applied_through")
        is_same_extract = extracted_at == watermark or (
            extract_name is not None and extract_name == previous_state.get("extract")
        )
        if extracted_at is None or not is_same_extract:
            self.apply(
                table,
                df.withColumn("ingestion_ts", timestamp_literal(extracted_at or 0)),
                **new_state,
            )
        elif signature != previous_state.get("signature"):
            watermark_ts = timestamp_literal(watermark)
            prior_versions = table.read().where(col("valid_from") < watermark_ts)
            was_closed = coalesce(col("valid_to") < watermark_ts, lit(False))
            observations = self._sightings(
                df.withColumn("ingestion_ts", watermark_ts),
                [watermark],
                prior_versions.where(~was_closed),
            )
            table.overwrite(
                _with_is_open(self._runs(observations)).unionByName(
                    prior_versions.where(was_closed)
                ),
                **new_state,
            )

    def changes(self, versions: DataFrame) -> DataFrame:
        """Derive insert, update and delete events from a history, listing the changed columns of each update."""
        key_window = Window.partitionBy(self.key).orderBy("valid_from")
        is_update = lag("valid_to").over(key_window) == col("valid_from")
        changed_columns = [
            when(is_update & ~col(name).eqNullSafe(lag(name).over(key_window)), name)
            for name in sorted(self.tracked)
        ]
        upsert_event = struct(
            col("valid_from").alias("extract_ts"),
            when(is_update, "update").otherwise("insert").alias("change_type"),
            array_compact(array(*changed_columns)).alias("changed_columns"),
        )
        delete_event = struct(
            when(col("close_reason") == "deleted", col("valid_to")).alias("extract_ts"),
            lit("delete").alias("change_type"),
            array().cast("array<string>").alias("changed_columns"),
        )
        events = versions.select(
            self.key, array(upsert_event, delete_event).alias("_events")
        )
        return events.select(self.key, inline("_events")).where(
            "extract_ts IS NOT NULL"
        )

    def _advance(
        self, open_versions: DataFrame | None, extracts: DataFrame, stage: Stage
    ) -> tuple[DataFrame, int | None]:
        """Apply extracts to the open versions; return those and all new versions, and the last extract's timestamp."""
        closed_dfs, watermark = [], None
        while True:
            timestamps = _next_extract_timestamps(
                rows_after(extracts, "ingestion_ts", watermark)
            )
            versions = self._runs(self._sightings(extracts, timestamps, open_versions))
            watermark = max(timestamps, default=watermark)
            if len(timestamps) < EXTRACTS_PER_PASS:
                return reduce(DataFrame.unionByName, closed_dfs, versions), watermark
            versions = stage(versions)
            closed_dfs.append(versions.where("valid_to IS NOT NULL"))
            open_versions = versions.where("valid_to IS NULL")

    def _sightings(
        self,
        extracts: DataFrame,
        timestamps: list[int],
        open_versions: DataFrame | None,
    ) -> DataFrame:
        """Return one row per open version and per key and extract in ``timestamps``, with the next extract's timestamp."""
        timestamp_pairs = create_local_df(
            extracts.sparkSession,
            zip_longest(timestamps, timestamps[1:]),
            "a long, b long",
        )
        extract_intervals = timestamp_pairs.select(
            timestamp_micros("a").alias("valid_from"),
            timestamp_micros("b").alias("_next_extract"),
        )
        records = extracts.select(
            self.key, col("ingestion_ts").alias("valid_from"), *self.tracked
        )
        observations = records.distinct().join(
            broadcast(extract_intervals), "valid_from"
        )
        if open_versions is None:
            return observations
        first_extract_ts = timestamp_micros(
            lit(min(timestamps, default=None)).cast("bigint")
        ).alias("_next_extract")
        return observations.unionByName(
            open_versions.select(
                self.key, "valid_from", *self.tracked, first_extract_ts
            )
        )

    def _runs(self, observations: DataFrame) -> DataFrame:
        """Collapse each key's consecutive observations with equal tracked values into versions."""
        key_window = Window.partitionBy(self.key).orderBy("valid_from")
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        tracked_values = struct(*self.tracked)
        expected_at = lag("_next_extract").over(key_window)
        is_same_version = tracked_values.eqNullSafe(
            lag(tracked_values).over(key_window)
        )
        if self.close_missing:
            is_same_version &= expected_at == col("valid_from")
        version_starts = observations.withColumns(
            {
                "_continues": is_same_version,
                "_previous_ended": expected_at,
                "_last_ended": last("_next_extract").over(unbounded_window),
            }
        ).where("NOT _continues")

        next_start = lead("valid_from").over(key_window)
        valid_to = next_start
        if self.close_missing:
            valid_to = coalesce(lead("_previous_ended").over(key_window), "_last_ended")
        close_reason = when(valid_to == next_start, "changed").when(
            valid_to.isNotNull(), "deleted"
        )
        return version_starts.select(
            self.key,
            surrogate_key(self.key, unix_micros("valid_from")).alias("scd_id"),
            "valid_from",
            valid_to.alias("valid_to"),
            close_reason.alias("close_reason"),
            *self.tracked,
        )


def _with_is_open(versions: DataFrame) -> DataFrame:
    return versions.withColumn("is_open", col("valid_to").isNull())


def snapshot_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a history table partitioned by ``is_open``, so open versions can be replaced independently."""
    return StoredTable(spark, path, partition_by="is_open")


def backdate_first_versions(versions: DataFrame, key: str) -> DataFrame:
    """Set ``valid_from`` to null on each key's first version so it covers events that precede any extract."""
    first_valid_from = F.min("valid_from").over(Window.partitionBy(key))
    return versions.withColumn(
        "valid_from", nullif(col("valid_from"), first_valid_from)
    )
