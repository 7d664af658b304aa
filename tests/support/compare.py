"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import SCHEMAS

type Rows = DataFrame | Iterable[dict]


def as_dicts(rows: Rows) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def to_dict_by_key(rows: Rows, key: str, value: str) -> dict:
    """Map the `key` column to the `value` column, asserting that the keys are unique."""
    records = as_dicts(rows)
    values_by_key = {row[key]: row[value] for row in records}
    assert len(values_by_key) == len(records), f"{key} repeats"
    return values_by_key


def _normalise_value(value):
    """Convert a value to a canonical, hashable form for comparison.

    Floats keep 12 significant digits: enough to distinguish cents in amounts in the billions while
    tolerating floating-point error in unrounded ratios.
    """
    match value:
        case float():
            return float(f"{value:.12g}")
        case datetime():
            return value.astimezone(UTC)
        case list():
            return tuple(map(_normalise_value, value))
        case dict():
            return tuple(
                (name, _normalise_value(value[name])) for name in sorted(value)
            )
    return value


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalise_value, as_dicts(rows))) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(query: str, exports_dir: str) -> list[dict]:
    """Run a DuckDB query with the Parquet files in `exports_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{exports_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table().to_pylist()
