"""Surrogate keys and deterministic sampling, based on MD5 so other systems can reproduce them."""

from collections.abc import Mapping
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

# These must match the null placeholder and separator used in existing surrogate keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the columns. Nulls and empty strings produce different keys."""
    string_cols = [
        coalesce(as_column(col).cast("string"), lit(NULL_PLACEHOLDER)) for col in cols
    ]
    return md5(concat_ws(KEY_SEPARATOR, *string_cols))


def hash_to_uniform(salt: str, identifier: ColumnOrName) -> Column:
    """Hash a salted identifier to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic regardless of partitioning or task retries.
    """
    digest = md5(concat(lit(f"{salt}:"), as_column(identifier).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def weighted_choice(uniform_value: Column, weights: Mapping[str, float]) -> Column:
    """Return the first key whose cumulative weight is at least ``uniform_value``, or else the last key."""
    *leading_keys, last_key = weights
    upper_bounds = accumulate(Decimal(str(weights[key])) for key in leading_keys)
    choices = [
        when(uniform_value <= float(bound), key)
        for key, bound in zip(leading_keys, upper_bounds)
    ]
    return coalesce(*choices, lit(last_key))
