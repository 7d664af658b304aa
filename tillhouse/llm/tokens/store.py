"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own. A dictionary trained on the corpus's token id arrays
supplies the missing context, so each document can be stored as its own frame and read with one seek.

    manifest.json   id type, dictionary hash and ids per shard; written last to mark the store complete
    dictionary      the zstandard dictionary
    shards/*.bin    the dictionary's SHA-256, then one frame of little-endian ids per document
    index/          Parquet: doc_id, shard, file, byte_offset, n_bytes, ids_before (in the shard), n_tokens

Each task attempt writes a uniquely named shard file, and only files referenced by the index belong
to the store. Spark commits the index, so failed or duplicate task attempts are safe.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.corpus import sort_documents
from tillhouse.llm.sampling import MIB, SampleLimits, sample_texts
from tillhouse.llm.tokens.encoding import (
    ENCODING_CHUNK_BYTES,
    EOS_TOKEN_ID,
    EncodedBatch,
    Vocabulary,
)
from tillhouse.llm.workers import (
    Columns,
    bounded_slices,
    byte_lengths,
    slice_binaries,
    map_batches,
    split_at_breaks,
)
from tillhouse.storage import files

DICTIONARY_SAMPLE = SampleLimits(rows=2000, text_bytes=2 * MIB)
DICTIONARY_BYTES = 64 * 2**10
COMPRESSION_LEVEL = 3

# Roughly the minimum needed for dictionary training. Smaller samples are used as a raw content dictionary.
MIN_TRAINING_DOCUMENTS = 16

# Dictionary trainer parameters, in bytes: the segment size (k) and the match size used to score segments (d).
SEGMENT_BYTES = 256
MATCH_BYTES = 6

READ_BYTES = MIB

INDEX_SCHEMA = "doc_id bigint, shard int, file string, byte_offset bigint, n_bytes bigint, ids_before bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to an Arrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _serialize_token_ids(encoded: EncodedBatch) -> list[bytes]:
    return [
        encoded.ids[start:stop].tobytes()
        for start, stop in pairwise(encoded.bounds.tolist())
    ]


def train_dictionary(id_arrays: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a zstandard dictionary of at most ``size`` bytes on sample token id arrays."""
    content = b"".join(id_arrays)
    if len(id_arrays) < MIN_TRAINING_DOCUMENTS or len(content) <= size:
        return content[:size]
    dictionary = zstandard.train_dictionary(
        size, id_arrays, k=SEGMENT_BYTES, d=MATCH_BYTES, level=COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _write_shard(
    folder: str,
    dictionary: bytes,
    vocabulary: Vocabulary,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task = TaskContext.get()
    file_name = f"{task.partitionId():06d}-{task.taskAttemptId()}.bin"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
    )
    file_system, path = _resolve_file_system(f"{folder}/{file_name}")
    token_offset = 0
    with file_system.open_output_stream(path) as shard:
        shard.write(hashlib.sha256(dictionary).digest())
        for batch in chain([first_batch], batches):
            for rows in bounded_slices(
                byte_lengths(batch["text"]), ENCODING_CHUNK_BYTES
            ):
                encoded = vocabulary.encoder.encode(batch["text"][rows], end_id)
                frames = [
                    compressor.compress(ids) for ids in _serialize_token_ids(encoded)
                ]
                sizes = np.array([len(frame) for frame in frames])
                offsets = shard.tell() + np.cumsum(sizes) - sizes
                shard.write(b"".join(frames))
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "shard": [task.partitionId()] * len(frames),
                    "file": [file_name] * len(frames),
                    "byte_offset": offsets,
                    "n_bytes": sizes,
                    "ids_before": token_offset + encoded.bounds[:-1],
                    "n_tokens": np.diff(encoded.bounds),
                }
                token_offset += len(encoded.ids)


def _read_frames(
    folder: str, manifest: dict, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shard_starts = np.cumsum([0, *manifest["ids_per_shard"]])
    file_system, folder = _resolve_file_system(folder)
    for batch in batches:
        shards, offsets, sizes = (
            batch[column].to_numpy() for column in ("shard", "byte_offset", "n_bytes")
        )
        for frame_range in split_at_breaks(
            (shards[1:] != shards[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
        ):
            file_name = batch["file"][frame_range.start].as_py()
            with file_system.open_input_file(f"{folder}/{file_name}") as shard:
                if (
                    shard.read(hashlib.sha256().digest_size).hex()
                    != manifest["dictionary_sha256"]
                ):
                    raise ValueError(
                        f"shard {file_name} was compressed with another dictionary"
                    )
                shard.seek(offsets[frame_range.start])
                for rows in bounded_slices(sizes[frame_range], READ_BYTES):
                    entries = batch[frame_range][rows]
                    frame_bounds = np.cumsum([0, *sizes[frame_range][rows]]).tolist()
                    content = shard.read(frame_bounds[-1])
                    id_arrays = [
                        decompressor.decompress(content[start:stop])
                        for start, stop in pairwise(frame_bounds)
                    ]
                    ids = np.frombuffer(b"".join(id_arrays), manifest["id_type"])
                    bounds = np.cumsum([0, *map(len, id_arrays)]) // ids.itemsize
                    yield {
                        "doc_id": entries["doc_id"],
                        "start": shard_starts[shards[frame_range.start]]
                        + entries["ids_before"].to_numpy(),
                        "n_tokens": np.diff(bounds),
                        "ids": slice_binaries(ids.astype("<u4"), bounds),
                    }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a complete store written by ``write_token_store``."""

    spark: SparkSession
    path: str

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

        ``where`` is a predicate on the index, such as ``"doc_id = 7"``; only matching frames are read.
        Raises if a frame is corrupt or the dictionary differs from the one used to write the shards.
        """
        manifest = files.read_json(self.spark, f"{self.path}/manifest.json")
        dictionary = files.read_file(self.spark, f"{self.path}/dictionary")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.path} is not the one that its manifest names"
            )
        read_frames = partial(
            _read_frames,
            files.qualify_path(self.spark, f"{self.path}/shards"),
            manifest,
            dictionary,
        )
        return map_batches(self.index.where(where), read_frames, DOCUMENTS_SCHEMA)


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = EOS_TOKEN_ID,
    limits: SampleLimits = DICTIONARY_SAMPLE,
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory by ascending ``doc_id``.

    The dictionary is trained on a sample within ``limits``; it affects only file size. A null or
    empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
    stored, ordered by text hash. Empty input gives an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    encoder = vocabulary.encoder
    dictionary = train_dictionary(
        _serialize_token_ids(encoder.encode(sample_texts(docs, limits), end_id))
    )
    files.create_file(spark, f"{path}/dictionary", dictionary)
    write_shard = partial(
        _write_shard,
        files.make_folder(spark, f"{path}/shards"),
        dictionary,
        vocabulary,
        end_id,
    )
    map_batches(
        sort_documents(docs, "doc_id"), write_shard, INDEX_SCHEMA
    ).write.parquet(f"{path}/index")

    store = TokenStore(spark, path)
    shard_tokens = dict(store.index.groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "tokenizer": vocabulary.name,
        "end_id": end_id,
        "id_type": encoder.id_type.str,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "ids_per_shard": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
    }
    files.create_json(spark, f"{path}/manifest.json", manifest)
    return store
