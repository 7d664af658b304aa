"""Link 64-bit fingerprints within a small Hamming distance using the anchor-points algorithm.

Based on Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman, "Anchor-points algorithms for
Hamming and edit distances using MapReduce" (ICDT 2014). The anchors are the codewords of a covering
code, so every point has a home anchor within the covering radius. Each point is replicated to all
anchors within that radius plus the threshold, which co-locates it with each neighbour at that
neighbour's home anchor.

Covering all 64 bits would require over 100,000 replicas per point. However, fingerprints within
distance 4 differ in at most 2 bits of their lower half or at most 1 bit of their upper half, so each
half is covered separately by the perfect Hamming(31, 26) code. This gives 172 replicas per point
over 2^27 anchors, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    desc,
    posexplode,
    shiftright,
    xxhash64,
)

from tillhouse.llm.workers import Columns, map_batches
from tillhouse.session import create_local_df

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
CODE_MASK = 2**CODE_BITS - 1
COVERING_RADIUS = 1
HALF_BITS = 32

# Anchors with more points than this are split into tiles to spread their comparisons across tasks.
POINTS_PER_TILE = 2048
SAMPLED_POINTS_PER_TILE = 16

# Only the 100,000 largest anchors are tiled; any other holds less than 1/100,000 of the replicas.
MAX_TILED_ANCHORS = 100_000

MAX_COMPARISONS_PER_BATCH = 2**20


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. It is 0 for codewords."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(CHECK_BITS)
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(parity_masks)
    )


def _generate_flip_masks(max_distance: int) -> Iterator[tuple[int, int, int]]:
    """Yield the (half, syndrome, XOR mask) tuples that map a word to each anchor in range."""
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        for weight in range(COVERING_RADIUS + threshold + 1):
            for bits in combinations(range(CODE_BITS), weight):
                yield half, reduce(xor, (bit + 1 for bit in bits), 0), sum(
                    1 << bit for bit in bits
                )


def _replicate_to_anchors(points: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range, flagging its home anchors with ``at_home``."""
    flips = create_local_df(
        points.sparkSession,
        _generate_flip_masks(max_distance),
        "half int, syndrome int, flip bigint",
    )
    words = array(
        *(
            shiftright("fingerprint", half * HALF_BITS).bitwiseAND(CODE_MASK)
            for half in (0, 1)
        )
    )
    halves = points.select("fingerprint", posexplode(words).alias("half", "word"))
    replicas = halves.withColumn("syndrome", _syndrome(col("word"))).join(
        broadcast(flips), ["half", "syndrome"]
    )
    return replicas.selectExpr(
        "fingerprint",
        f"shiftleft(bigint(half), {CODE_BITS}) | (word ^ flip) AS anchor",
        f"bit_count(flip) <= {COVERING_RADIUS} AS at_home",
    )


def _find_skewed_anchors(
    points: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Estimate tile grid dimensions for skewed anchors from a sample. Tiling does not affect correctness."""
    sample_modulus = max(1, tile_size // SAMPLED_POINTS_PER_TILE)
    sample = _replicate_to_anchors(
        points.where(xxhash64("fingerprint") % sample_modulus == 0), max_distance
    )
    grids = sample.groupBy("anchor").agg(
        (count_if("at_home") * sample_modulus / tile_size + 1)
        .cast("bigint")
        .alias("tile_rows"),
        (count("*") * sample_modulus / tile_size + 1)
        .cast("bigint")
        .alias("tile_columns"),
    )
    return (
        grids.where("tile_columns > 1")
        .orderBy(desc("tile_columns"), "anchor")
        .limit(MAX_TILED_ANCHORS)
    )


def _assign_cells(points: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Key the replicas by ``cell``: either a whole anchor or one tile of a skewed anchor.

    In a tile grid, each point is replicated along one column, and also along one row at its home anchor.
    """
    grids = broadcast(_find_skewed_anchors(points, max_distance, tile_size))
    column_tiles = "sequence(pmod(hash(fingerprint), tile_columns), tile_rows * tile_columns - 1, tile_columns)"
    row_start = "pmod(hash(fingerprint), tile_rows) * tile_columns"
    row_tiles = f"sequence({row_start}, {row_start} + tile_columns - 1)"
    tiles = f"explode_outer(if(at_home, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile"
    tiled = (
        _replicate_to_anchors(points, max_distance)
        .join(grids, "anchor", "left")
        .selectExpr("anchor", "fingerprint", tiles)
    )
    return tiled.selectExpr(
        f"shiftleft(zeroifnull(tile), {HALF_BITS}) | anchor AS cell", "fingerprint"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell into 2 x N arrays (cells, fingerprints) so that no cell spans two batches."""
    pending = []
    for batch in batches:
        rows = np.stack([batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()])
        if last_cell_start := int(np.searchsorted(rows[0], rows[0, -1])):
            yield np.hstack([*pending, rows[:, :last_cell_start]])
            pending = []
        pending.append(rows[:, last_cell_start:])
    if pending:
        yield np.hstack(pending)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find components of each ``a[i]`` and ``b[i]`` in place, with full path compression."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_component_roots(
    members: np.ndarray, home_indices: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each cell member's connected component, using only edges to home points."""
    roots = np.arange(len(members))
    batch_size = max(1, MAX_COMPARISONS_PER_BATCH // len(members))
    for start in range(0, len(home_indices), batch_size):
        batch = home_indices[start : start + batch_size]
        batch_rows, neighbours = np.nonzero(
            np.bitwise_count(members[batch, None] ^ members) <= max_distance
        )
        if len(neighbours) > len(batch):
            _union_components(roots, batch[batch_rows], neighbours)
    return roots


def _generate_cell_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for cells, points in _rebatch_by_cell(batches):
        words = points >> (cells >> CODE_BITS & 1) * HALF_BITS
        is_home = np.bitwise_count((words ^ cells) & CODE_MASK) <= COVERING_RADIUS
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        stops = np.append(starts[1:], len(cells))
        has_candidates = (stops - starts > 1) & np.logical_or.reduceat(is_home, starts)
        roots = np.arange(len(points))
        unsigned = points.view(np.uint64)
        for start, stop in zip(
            starts[has_candidates].tolist(), stops[has_candidates].tolist(), strict=True
        ):
            home_indices = np.flatnonzero(is_home[start:stop])
            roots[start:stop] = start + _find_component_roots(
                unsigned[start:stop], home_indices, max_distance
            )
        if (is_non_root := points != points[roots]).any():
            yield {"a": points[is_non_root], "b": points[roots[is_non_root]]}


def find_spanning_edges(
    points: DataFrame, max_distance: int, tile_size: int = POINTS_PER_TILE
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of the distinct ``fingerprint`` values.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``. Each cell emits
    a spanning forest, so a dense cluster's edge count is linear in its size rather than quadratic.
    """
    cells = _assign_cells(points.select("fingerprint"), max_distance, tile_size)
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return map_batches(
        sorted_cells, partial(_generate_cell_edges, max_distance), "a bigint, b bigint"
    )
