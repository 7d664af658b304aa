"""Helpers for running this package's Python code on executors over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import sanitise_utf8
from tillhouse.storage.files import create_file
from tillhouse.storage.scratch import create_run_folder

# Sized so that a chunk's per-character arrays fit in a CPU core's cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2048

# A task holds several off-heap copies of an Arrow batch, so use less than Spark's 64 MiB default.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 10**6

type Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_shipping_lock = Lock()
_shipped_to: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to the executors, unless the package was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        run_dir = create_run_folder(spark, package_dir.name)
        path = run_dir / f"{run_dir.name}.zip"
        create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and set the Arrow batch size if unset. It is not restored, because evaluation is lazy."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
            )
        )
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def split_at_breaks(breaks: np.ndarray) -> Iterator[slice]:
    """Return the row slices between breaks, where ``breaks[i]`` marks a boundary after row ``i``."""
    boundaries = (np.flatnonzero(breaks) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(breaks) + 1])


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Batch the texts into chunks of about ``chunk_bytes`` bytes, replacing nulls with empty strings."""
    return (
        texts[row_slice].fill_null("")
        for row_slice in bounded_slices(byte_lengths(texts), chunk_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and the offsets of each value."""
    _, offsets_buffer, data_buffer = (
        values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def with_text_columns(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of texts, replacing any with the same name.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            for chunk in text_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(
            [chunk.to_struct_array() for chunk in chunks], pa.struct(arrow_schema)
        ).combine_chunks()

    result = arrow_udf(process_texts, schema)(sanitise_utf8(text_column))
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields mappings of column name to values."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        ddl,
    )
