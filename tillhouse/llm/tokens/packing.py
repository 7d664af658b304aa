"""Pack documents into training sequences that each match a target source mixture.

Each source is a queue of tokens, ordered by document id. Deficit round-robin merges the queues
into one stream, which is split into context windows, so only the last window needs padding. The
queues are range-partitioned, which spreads even a dominant source over many tasks, and each task
positions its own segment using the shared schedule. The result is independent of the partitioning.

Sources whose share is less than one token per window cannot appear in every window. They are
concatenated into one shared queue, weighted by the sum of their shares.
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.corpus import sort_documents
from tillhouse.llm.tokens.encoding import ENCODING_CHUNK_BYTES, EOS_TOKEN_ID, Vocabulary
from tillhouse.llm.tokens.round_robin import Schedule
from tillhouse.llm.workers import (
    Columns,
    bounded_slices,
    byte_lengths,
    slice_binaries,
    flatten_bytes,
    map_batches,
    split_at_breaks,
)
from tillhouse.storage.scratch import materialize

CONTEXT_LENGTH = 4096
TOKEN_ID_BYTES = 4

QUEUED_DOCS_SCHEMA = "doc_id bigint, source string, part int, ids_before bigint, doc_tokens bigint, ids binary"
PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class QueueLayout(NamedTuple):
    """Token ranges of the queues in the sorted corpus. The last queue is shared and covers all remaining tokens."""

    names: list[str | None]
    lengths: list[int]
    starts: list[int]
    part_starts: np.ndarray

    def locate(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's queue index and its token offset within that queue."""
        global_offsets = (
            self.part_starts[docs["part"].to_numpy()] + docs["ids_before"].to_numpy()
        )
        order = np.argsort(self.starts)
        starts = np.array(self.starts)[order]
        lengths = np.array(self.lengths)[order]
        range_idx = np.searchsorted(starts + lengths, global_offsets, "right")
        is_dedicated = global_offsets >= starts[range_idx]
        skipped_tokens = np.where(
            is_dedicated, starts[range_idx], (np.cumsum(lengths) - lengths)[range_idx]
        )
        return (
            np.where(is_dedicated, order[range_idx], len(order) - 1),
            global_offsets - skipped_tokens,
        )


def _plan_queue_layout(
    encoded_docs: DataFrame, targets: Mapping[str, float], window: int
) -> QueueLayout:
    """Assign a dedicated queue to each source with a target share or at least one token per window.

    At most ``window`` sources can meet the token threshold.
    """
    partition_tokens = dict(encoded_docs.groupBy("part").sum("doc_tokens").collect())
    part_starts = np.cumsum(
        [
            0,
            *(
                partition_tokens.get(part, 0)
                for part in range(max(partition_tokens, default=0))
            ),
        ]
    )
    total = sum(partition_tokens.values())
    sources = encoded_docs.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens"),
        F.min(struct("part", "ids_before")).alias("first"),
    )
    dedicated_sources = sources.where(
        (col("tokens") * window >= total) | col("source").isin(list(targets))
    ).collect()
    dedicated_sources.sort(key=lambda row: (-row.tokens, row.first))
    return QueueLayout(
        names=[*(row.source for row in dedicated_sources), None],
        lengths=[
            *(row.tokens for row in dedicated_sources),
            total - sum(row.tokens for row in dedicated_sources),
        ],
        starts=[
            *(
                int(part_starts[row.first.part]) + row.first.ids_before
                for row in dedicated_sources
            ),
            total,
        ],
        part_starts=part_starts,
    )


def _compute_mixture_weights(
    names: list[str | None], lengths: list[int], targets: Mapping[str, float]
) -> list[Fraction]:
    fixed_shares = {
        name: Fraction(share).limit_denominator() for name, share in targets.items()
    }
    untargeted_tokens = sum(
        tokens
        for name, tokens in zip(names, lengths, strict=True)
        if name not in fixed_shares
    )
    share_per_token = Fraction(
        max(1 - sum(fixed_shares.values()), 0), untargeted_tokens or 1
    )
    return [
        fixed_shares.get(name, tokens * share_per_token)
        for name, tokens in zip(names, lengths, strict=True)
    ]


def _encode_partition(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    token_offset = 0
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), ENCODING_CHUNK_BYTES):
            ids, bounds = vocabulary.encoder.encode(batch["text"][rows], end_id)
            yield {
                "doc_id": batch["doc_id"][rows],
                "source": batch["source"][rows],
                "part": np.full(len(bounds) - 1, TaskContext.get().partitionId()),
                "ids_before": token_offset + bounds[:-1],
                "doc_tokens": np.diff(bounds),
                "ids": slice_binaries(ids, bounds),
            }
            token_offset += len(ids)


def _split_queue_segment(
    schedule: Schedule, queue: int, start: int, docs: pa.RecordBatch
) -> Columns:
    """Split consecutive documents in a queue, beginning at token offset ``start``, into scheduled pieces."""
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_starts = start + np.cumsum(doc_tokens) - doc_tokens
    stop = start + int(doc_tokens.sum())
    queue_offsets, output_offsets = schedule.turns(queue, start, stop)
    # No turn is longer than a window, so each crosses at most one window boundary.
    window_splits = np.minimum(
        queue_offsets + -output_offsets % schedule.window,
        np.append(queue_offsets[1:], stop),
    )
    bounds = np.unique(
        np.concatenate([doc_starts, queue_offsets, window_splits, [stop]]).clip(
            start, stop
        )
    )
    doc_idx, turn_idx = (
        np.searchsorted(starts, bounds[:-1], "right") - 1
        for starts in (doc_starts, queue_offsets)
    )
    sequence_id, offset = np.divmod(
        output_offsets[turn_idx] + bounds[:-1] - queue_offsets[turn_idx],
        schedule.window,
    )
    content, _ = flatten_bytes(docs["ids"])
    ids = content.view(f"<u{len(content) // (stop - start)}").astype(
        f"<u{TOKEN_ID_BYTES}"
    )
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "source": docs["source"].take(doc_idx),
        "start": bounds[:-1] - doc_starts[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": sequence_id,
        "offset": offset,
        "ids": slice_binaries(ids, bounds - start),
    }


def _split_into_pieces(
    schedule: Schedule, layout: QueueLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["ids"]), ENCODING_CHUNK_BYTES):
            docs = batch[rows]
            (queues, starts), tokens = (
                layout.locate(docs),
                docs["doc_tokens"].to_numpy(),
            )
            for segment in split_at_breaks(
                (queues[1:] != queues[:-1]) | (starts[1:] != (starts + tokens)[:-1])
            ):
                yield _split_queue_segment(
                    schedule,
                    int(queues[segment.start]),
                    int(starts[segment.start]),
                    docs[segment],
                )


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    targets: Mapping[str, float] | None = None,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Split all documents into pieces and assign each a ``sequence_id`` and an ``offset`` within that sequence.

    ``targets`` maps sources to their share of each window. Other sources split the remainder in
    proportion to their token counts, so by default each window matches the corpus mixture. Every token
    is packed exactly once: when a source is exhausted, its share is redistributed. Each source with a
    target or at least ``1 / window`` of all tokens gets a dedicated queue, and the null source is treated
    like any other. Smaller sources share one queue, so only their combined share is maintained. Every
    piece retains its original ``source``.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens from offset ``start``, stored in
    ``ids`` as little-endian uint32. A null or empty text encodes to just ``end_id``, rows with null or
    duplicate ids are packed normally, and empty input gives no pieces. Other columns are ignored.
    """
    targets = targets or {}
    if any(share < 0 for share in targets.values()):
        raise ValueError("a source's share cannot be negative")
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", "string(source) AS source"
    )
    encode = partial(_encode_partition, vocabulary, end_id)
    encoded_docs = materialize(
        map_batches(
            sort_documents(docs, "source", "doc_id"), encode, QUEUED_DOCS_SCHEMA
        )
    )
    layout = _plan_queue_layout(encoded_docs, targets, window)
    schedule = Schedule(
        layout.lengths,
        _compute_mixture_weights(layout.names, layout.lengths, targets),
        window,
    )
    return map_batches(
        encoded_docs, partial(_split_into_pieces, schedule, layout), PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``n_tokens``, ``offsets``, ``doc_ids`` and concatenated ``ids``.

    Short sequences are padded to ``window`` tokens unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, window * TOKEN_ID_BYTES, lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
