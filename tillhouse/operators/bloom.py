"""Bloom filter operators for finding a batch's keys in a large history table without shuffling it.

When the keys are too large to broadcast, a plain semi-join shuffles the whole table to keep a small
fraction of it. These operators broadcast a fixed-capacity blocked Bloom filter instead, which drops most
rows during the scan. Each key hashes to three bits in one 64-bit word. The filter is selective up to about
50 million keys. Beyond that, the false positive rate rises, which costs time but never drops a matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, xxhash64

from tillhouse.session import get_broadcast_threshold, estimate_size_bytes
from tillhouse.storage.scratch import Stage

# Maximum number of rows in the broadcast filter, each holding two longs.
FILTER_WORDS = 2**22

# Spark's default broadcast join threshold. Key sets up to this size are broadcast directly.
BROADCAST_BYTES = 10 * 2**20


def possibly_among(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    words: int = FILTER_WORDS,
    inverse: bool = False,
    exempt: Column | None = None,
) -> DataFrame:
    """Return all rows whose key is in ``wanted`` or is a false positive; with ``inverse``, return the complement.

    Rows for which ``exempt`` is true count as matches regardless of their key.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom = wanted.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    join_condition = expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0")
    if exempt is None:
        return rows.join(
            broadcast(bloom), join_condition, "left_anti" if inverse else "left_semi"
        )
    is_match = col("_word").isNotNull() | exempt.eqNullSafe(True)
    return (
        rows.join(broadcast(bloom), join_condition, "left")
        .where(~is_match if inverse else is_match)
        .drop(*bloom.columns)
    )


def split_by_membership(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    exempt: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``wanted``, without shuffling either part."""
    candidates = possibly_among(rows, wanted, keys, exempt=exempt)
    return candidates, possibly_among(rows, wanted, keys, inverse=True, exempt=exempt)


def split_duplicate_candidates(
    rows: DataFrame,
    key: str,
    reference_df: DataFrame | None = None,
    exempt: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be duplicated and the rest, shuffling only key hashes.

    Keys are counted in ``reference_df``, which defaults to ``rows``. Rows matching ``exempt`` are always candidates.
    """
    key_hash = xxhash64(key).alias("_digest")
    duplicate_hashes = (
        (rows if reference_df is None else reference_df)
        .groupBy(key_hash)
        .count()
        .where("count > 1")
    )
    candidates, unique_rows = split_by_membership(
        rows.select("*", key_hash), duplicate_hashes, ["_digest"], exempt
    )
    return candidates.drop("_digest"), unique_rows.drop("_digest")


def except_all_by_hash(
    rows: DataFrame, other: DataFrame, stage: Stage = lambda df: df
) -> DataFrame:
    """Compute ``rows.exceptAll(other)`` for mostly identical tables, shuffling matching rows as 128-bit hashes.

    ``stage`` materializes the surplus hashes. Otherwise, Spark computes them once per side if either side is cached.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*rows.columns, *map(isnull, rows.columns)]
    hashes = {
        "_forward": xxhash64(*hash_inputs),
        "_backward": xxhash64(*reversed(hash_inputs)),
    }
    left, right = rows.withColumns(hashes), other.withColumns(hashes)
    signed_hashes = left.select(*hashes, lit(1).alias("sign")).union(
        right.select(*hashes, lit(-1))
    )
    surplus_hashes = stage(
        signed_hashes.groupBy(*hashes)
        .agg(F.sum("sign").alias("balance"))
        .where("balance > 0")
    )
    left, right = (
        possibly_among(side, surplus_hashes, list(hashes)).drop(*hashes)
        for side in (left, right)
    )
    return left.exceptAll(right)


def prefilter_for_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter before an exact join with ``wanted``, unless its keys are small enough to broadcast."""
    can_broadcast = estimate_size_bytes(wanted.select(*keys)) <= min(
        BROADCAST_BYTES, get_broadcast_threshold(rows.sparkSession)
    )
    return rows if can_broadcast else possibly_among(rows, wanted, keys)
