"""Key-based merges (upserts) for DataFrames and stored tables."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.operators.bloom import prefilter_for_join, split_by_membership
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import staged
from tillhouse.storage.table import Partition, StoredTable


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result depend on row order."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    duplicate_key = df.groupBy(*keys).count().where("count > 1").select(*keys).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(
            f"the merge source repeats the key {duplicate_key.asDict()}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
) -> DataFrame:
    """Return ``target`` with matching rows updated from ``source`` and new rows inserted.

    An update overwrites the ``update`` columns (all by default), even with null, and preserves the
    target's values in the other columns. Key matching is null-safe and no rows are deleted.
    """
    unchanged_df = null_safe_join(target, source.select(*keys), keys, "left_anti")
    if update is None:
        return unchanged_df.unionByName(source)
    preserved_columns = [
        name for name in target.columns if name not in {*keys, *update}
    ]
    existing_df = target.select(*keys, struct(*preserved_columns).alias("_stored"))
    is_insert = col("_stored").isNull()
    merged_df = null_safe_join(source, existing_df, keys, "left").withColumns(
        {
            name: when(is_insert, col(name)).otherwise(col("_stored")[name])
            for name in preserved_columns
        }
    )
    return unchanged_df.unionByName(merged_df.drop("_stored"))


def merge_into(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
    **state: Any,
) -> None:
    """Upsert into a stored table in one commit, rewriting only partitions that contain a matched key."""
    with staged(source) as changes:
        merge_staged(table, changes, keys, update, **state)


def merge_staged(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    update: Collection[str] | None = None,
    candidate_partitions: Collection[Partition] | None = None,
    **state: Any,
) -> None:
    """Like ``merge_into``, but for changes that are already materialized.

    If the partitions that may contain the keys are known, pass ``candidate_partitions`` to skip scanning the rest.
    """
    if not table.exists() or table.partition_by is None:
        require_unique(changes, keys)
        merged_df = (
            upsert(table.read(), changes, keys, update) if table.exists() else changes
        )
        table.overwrite(merged_df, **state)
        return

    # Equal keys only hash equally if their types match, so widen both sides to the types of their union.
    changes = table.read_partitions([]).unionByName(changes)

    def widen_schema(target: DataFrame) -> DataFrame:
        return target.unionByName(changes.limit(0), allowMissingColumns=True)

    def find_matching_rows(target: DataFrame) -> DataFrame:
        candidates_df = prefilter_for_join(widen_schema(target), changes, keys)
        return null_safe_join(candidates_df, changes.select(*keys), keys, "left_semi")

    affected_partitions, _ = run_concurrently(
        table.spark,
        lambda: table.partitions_with(find_matching_rows, candidate_partitions),
        lambda: require_unique(changes, keys),
    )
    table.compact()
    candidates_df, unchanged_df = split_by_membership(
        widen_schema(table.read_partitions(affected_partitions)), changes, keys
    )
    updates, inserts = split_by_membership(changes, candidates_df, keys)
    table.replace_partitions(
        upsert(candidates_df, updates, keys, update).unionByName(inserts),
        affected_partitions,
        unchanged_df,
        **state,
    )
