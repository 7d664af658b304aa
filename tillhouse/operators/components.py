"""Connected components by iterative randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every vertex into the neighbour with the smallest hash, counting the vertex itself.
On average this removes a constant fraction of the vertices regardless of topology, so the number of
iterations is logarithmic even for a long chain, and each iteration processes fewer edges than the last.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    neighbours = edges.select(
        endpoints.alias("ends"), explode(endpoints).alias("vertex")
    )
    neighbours = neighbours.select("vertex", explode("ends").alias("near"))
    return neighbours.groupBy("vertex").agg(
        min_by("near", xxhash64("near", lit(seed))).alias("component")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the vertex IDs in a column with their component IDs, leaving unmapped vertices unchanged."""
    lookup = mapping.select(
        col("vertex").alias(column), col("component").alias("_mapped")
    )
    relabelled = skew_join(df, lookup, column, "left")
    return relabelled.withColumn(column, coalesce("_mapped", column)).drop("_mapped")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return oriented.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``component`` for every vertex linked to another by the bigint edges ``a``-``b``.

    Each component is identified by one of its vertices, chosen deterministically. Every iteration is
    materialized to shared storage, so losing an executor recomputes at most that iteration.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for seed in count():
        mapping = materialize(_choose_representatives(edges, seed))
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        if edges.isEmpty():
            break
    # Compose the mappings in reverse order so that all joins except the last stay small.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components
