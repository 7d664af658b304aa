"""Unions of results from multiple tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str, allow_missing: bool = False
) -> DataFrame:
    """Union DataFrames by column name, adding each DataFrame's name as a leading ``label_column``.

    With ``allow_missing``, columns missing from a DataFrame are filled with nulls.
    """
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), labelled_dfs)
