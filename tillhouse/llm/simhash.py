"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Texts that share most of their shingles have fingerprints with a small Hamming distance. Fingerprints
are deduplicated first, so exact copies add no matching cost. Nearby fingerprints are linked through
anchor points, and each connected component forms a group.
"""

from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import document_key, select_distinct_by_key
from tillhouse.llm.covering import find_spanning_edges
from tillhouse.llm.workers import Columns, with_text_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The largest batch that cannot overflow the uint16 bit counters.
SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority = np.packbits(2 * bit_counts > len(words) - width + 1, bitorder="little")
    return int.from_bytes(majority, "little", signed=True)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    return {
        "fingerprint": [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    }


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed = docs.select(document_key(), "text")
    fingerprint_batch = partial(_compute_fingerprints, shingle_words)
    return materialize(
        with_text_columns(keyed, "text", fingerprint_batch, "fingerprint bigint").drop(
            "text"
        )
    )


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of the document with the smallest id in its group."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    vertices = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(vertices, max_distance)
    ).withColumnRenamed("vertex", "fingerprint")
    min_keys = (
        vertices.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("first_linked"))
    )
    joined = vertices.join(
        skew_join(components, min_keys, "component"), "fingerprint", "left"
    )
    return joined.select(
        "fingerprint", coalesce("first_linked", "first")["key"].alias("leader")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    a group. Null and empty texts have fingerprint 0 and are grouped normally. Duplicate rows are
    preserved. Rows with a null id are grouped too; a group with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    joined = skew_join(
        fingerprinted,
        _find_group_representatives(fingerprinted, max_distance),
        "fingerprint",
    )
    return joined.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group, choosing the smallest id and breaking ties by text hash."""
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    return select_distinct_by_key(
        docs, representatives.select(col("leader").alias("key")).distinct()
    )
