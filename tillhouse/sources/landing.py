"""The landing zone: newline-delimited JSON under ``<root>/<entity>/dt=<day>/``."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    expr,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    split,
    xxhash64,
)

from tillhouse.operators.numbering import POSITION_BITS
from tillhouse.session import batched_listing, map_concurrently, create_local_df
from tillhouse.sources.entities import Entity
from tillhouse.storage import files

type Feed = Entity | str
"""An entity or a plain feed name, so files can be landed and expired before their schema is declared."""

_TEXT_SCHEMA = "value string, dt date"

# Gzip is not splittable (one task reads the whole file), so cap the records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "20000"}


@dataclass(frozen=True)
class LandingZone:
    """Reads and writes landed files under ``root``.

    In a ``numbered`` zone, each line is prefixed with its ``line_id`` and a tab. This preserves the
    line order of an archive split across many part files. A ``compressed`` zone writes gzip files;
    any zone can read both compressed and uncompressed files.
    """

    spark: SparkSession
    root: str
    numbered: bool = False
    compressed: bool = False

    def folder(self, feed: Feed) -> str:
        """Return the feed's folder path, with the name escaped to prevent path traversal."""
        return f"{self.root}/{quote(str(feed), safe='').replace('.', '%2E') or '(unnamed)'}"

    def day_folders(self, feed: Feed) -> dict[date, str]:
        paths = files.glob_paths(self.spark, f"{self.folder(feed)}/dt=*")
        return {date.fromisoformat(path.rpartition("=")[2]): path for path in paths}

    def listings(self, feed: Feed) -> dict[str, int]:
        """Return a hash of file paths, sizes and modification times per day, without opening any file.

        Includes every day with at least one file, even an empty one.
        """
        folders = {
            day.isoformat(): path for day, path in self.day_folders(feed).items()
        }
        if not folders:
            return {}
        with batched_listing(self.spark):
            files_df = self.spark.read.format("binaryFile").load(list(folders.values()))
        by_day = files_df.groupBy(regexp_extract("path", r"/dt=([^/]*)/[^/]*\z", 1))
        hashes = dict(
            by_day.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).collect()
        )
        # Spark does not list empty files, but they must be detected: emptying a file retracts its rows.
        unlisted_days = folders.keys() - hashes.keys()
        return hashes | {
            day: 0
            for day in unlisted_days
            if files.glob_paths(self.spark, f"{folders[day]}/[^_.]*")
        }

    def write(self, feed: Feed, lines: DataFrame) -> None:
        """Write ``line`` partitioned by ``dt``, overwriting only the partitions present in ``lines``."""
        text_col = concat_ws("\t", "line_id", "line") if self.numbered else col("line")
        writer = lines.select(text_col.alias("value"), "dt").write.partitionBy("dt")
        if self.compressed:
            writer = writer.options(**_GZIP_OPTIONS)
        writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").text(
            self.folder(feed)
        )

    def restore(self, archive_df: DataFrame, feeds: Iterable[Feed]) -> "LandingZone":
        """Restore each feed's day partitions from an archive with ``entity``, ``dt`` and ``line`` columns."""
        map_concurrently(
            self.spark,
            lambda feed: self.write(feed, archive_df.where(col("entity") == str(feed))),
            feeds,
        )
        return self

    def read(self, feed: Feed, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (all by default) as ``dt``, ``file_name``, ``block``, ``line_id`` and ``line``."""
        paths = [
            path
            for day, path in self.day_folders(feed).items()
            if days is None or day.isoformat() in days
        ]
        if not paths:
            return self.split_lines(
                create_local_df(
                    self.spark, [], f"{_TEXT_SCHEMA}, file_name string, block string"
                )
            )
        reader = self.spark.read.schema(_TEXT_SCHEMA).option("lineSep", "\n")
        with batched_listing(self.spark):
            text_df = reader.option("basePath", self.folder(feed)).text(paths)
        return self.split_lines(_with_file_block(text_df))

    def read_stream(
        self, feed: Feed, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Stream incoming files as raw text. Pass each micro-batch through ``split_lines``."""
        folder = files.make_folder(self.spark, self.folder(feed))
        reader = self.spark.readStream.schema(_TEXT_SCHEMA).options(**(options or {}))
        return _with_file_block(reader.option("lineSep", "\n").text(folder))

    def split_lines(self, text_df: DataFrame) -> DataFrame:
        """Assign each raw line a ``line_id`` from its prefix in a numbered zone, or else from its scan position."""
        if self.numbered:
            parts = split("value", "\t", 2)
            line_id, line = parts[0].cast("bigint"), parts[1]
        else:
            line_id = monotonically_increasing_id()
            line = col("value")
        return text_df.select(
            "dt", "file_name", "block", line_id.alias("line_id"), line.alias("line")
        )

    def ranked(self, blocks: DataFrame) -> DataFrame:
        """Add the ``rank`` of each ``block`` in file order. This is a no-op in a numbered zone."""
        return (
            blocks
            if self.numbered
            else blocks.withColumn("rank", row_number().over(Window.orderBy("block")))
        )

    def in_file_order(
        self, lines: DataFrame, blocks: DataFrame | None = None
    ) -> DataFrame:
        """Renumber cached lines so that ``line_id`` is ordered by day, file name and position in the file.

        Spark scans blocks in order of size, so scan position only orders lines within a block.
        There is one block per input split, which bounds the size of the window and the broadcast.
        Ranks are recomputed on every use of the result unless ``blocks`` from ``ranked`` are passed in.
        """
        if self.numbered:
            return lines.drop("block")
        if blocks is None:
            blocks = self.ranked(lines.select("block").distinct())
        ranks_df = blocks.select("block", "rank")
        line_id = col("rank") * 2**POSITION_BITS + col("line_id") % 2**POSITION_BITS
        return (
            lines.join(broadcast(ranks_df), "block")
            .withColumn("line_id", line_id)
            .drop("block", "rank")
        )


def _with_file_block(text_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``block``, an input split identifier that sorts by day, file and offset."""
    block_sql = "concat_ws(' ', string(dt), _metadata.file_name, lpad(string(_metadata.file_block_start), 19, '0'))"
    return text_df.withColumns(
        {"file_name": col("_metadata.file_name"), "block": expr(block_sql)}
    )
