"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tillhouse.operators.bloom import prefilter_for_join


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left`` across tasks.

    Spark only splits a skewed join when both inputs come directly from the join's own shuffle and
    no downstream operator relies on its partitioning. Aggregating the lookup table by the join key,
    or grouping by that key after the join, silently disables the optimization. Adding the key's hash
    to the join condition gives the join a partitioning that no adjacent operator shares. Spark still
    broadcasts ``right`` when its measured size is small enough.

    The join keys must have the same types on both sides. ``where`` is an additional join condition.
    """
    keys = _normalize_join_keys(on)
    right_keys = {key: f"_right_{key}" for key in keys}
    same_hash = xxhash64(*keys) == xxhash64(*right_keys.values())
    conditions = [
        same_hash,
        *(col(key) == col(right_key) for key, right_key in right_keys.items()),
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the join key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def point_in_time_join(
    df: DataFrame, versions: DataFrame, on: str, at: str
) -> DataFrame:
    """Left-join each row to the version valid at its ``at`` timestamp; unmatched rows get nulls.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Null means unbounded.
    """
    event_time = col(at)
    start = col("valid_from")
    end = col("valid_to")
    in_range = (
        event_time.isNotNull()
        & (start.isNull() | (start <= event_time))
        & (end.isNull() | (event_time < end))
    )
    return skew_join(df, versions, on, "left", in_range).drop("valid_from", "valid_to")


def semi_join(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return rows matching the distinct keys in ``keys_df``, filtering out most others before the shuffle."""
    return skew_join(
        prefilter_for_join(df, keys_df, [key]), keys_df.select(key), key, "left_semi"
    )
