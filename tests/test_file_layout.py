"""Tests for physical file layout: compaction in bronze and sorted files in gold."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.compare import as_dicts, assert_same_rows, run_sql
from tests.support.rows import create_entity_df, line
from tillhouse.models.duckdb_sql import CATEGORY_SALES, DAILY_SALES, DATE_DIMENSION
from tillhouse.models.jobs import gold_ordered_publish
from tillhouse.sources.duckdb_sql import MONTHLY_LOADS
from tillhouse.sources.entities import ORDER_ITEMS
from tillhouse.sources.jobs import bronze_compaction
from tillhouse.storage import files
from tillhouse.storage.loads import LoadPartitionedTable

INGESTION_TIMES = [
    *(f"2025-08-{day:02} 02:00" for day in range(1, 10)),
    "2025-08-31 23:59:59",
    "2025-09-01",
]
LINES = [
    line(f"line-{i // 2}", None, ingested_at, None)
    for ingested_at in INGESTION_TIMES
    for i in range(10)
]


@pytest.fixture
def table(spark, tmp_path):
    bronze_table = LoadPartitionedTable(spark, str(tmp_path))
    bronze_table.append(create_entity_df(spark, ORDER_ITEMS, LINES))
    return bronze_table


def get_file_row_counts(table):
    return sorted(
        (row.year_month, row.row_count) for row in table.data_files().collect()
    )


def test_compaction_balances_files_within_each_month_and_is_idempotent(spark, table):
    assert len(get_file_row_counts(table)) == len(INGESTION_TIMES)
    table.merge_small_files(rows_per_file=50)
    assert get_file_row_counts(table) == [
        ("2025-08", 50),
        ("2025-08", 50),
        ("2025-09", 10),
    ]
    assert_same_rows(table.read(), create_entity_df(spark, ORDER_ITEMS, LINES))

    version = table.version
    table.merge_small_files(rows_per_file=50)
    assert table.version == version


def test_incremental_compaction_does_not_rewrite_large_files(spark, table):
    table.merge_small_files(rows_per_file=50)
    august_files = {path for path in table.read().inputFiles() if "=2025-08" in path}
    table.append(
        create_entity_df(
            spark,
            ORDER_ITEMS,
            [
                line("new", "a", ingested_at)
                for ingested_at in ("2025-08-20", "2025-09-02")
            ],
        )
    )
    table.merge_small_files(rows_per_file=50)
    assert get_file_row_counts(table) == [
        ("2025-08", 1),
        ("2025-08", 50),
        ("2025-08", 50),
        ("2025-09", 11),
    ]
    assert august_files < set(table.read().inputFiles())


def test_compaction_failure_before_commit_preserves_data(spark, table, monkeypatch):
    monkeypatch.setattr(files, "create_json", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.merge_small_files()
    assert len(get_file_row_counts(table)) == len(INGESTION_TIMES)
    assert_same_rows(table.read(), create_entity_df(spark, ORDER_ITEMS, LINES))


def test_compaction_preserves_rows_and_leaves_one_file_per_month_on_disk(
    spark, awkward_dir
):
    result = bronze_compaction(spark, awkward_dir)
    monthly_stats = as_dicts(result)
    assert_same_rows(
        result.drop("files_before", "files_after"), run_sql(MONTHLY_LOADS, awkward_dir)
    )
    assert all(
        month["files_before"] >= month["loads"] and month["files_after"] == 1
        for month in monthly_stats
    )
    data_file = next(
        Path(urlparse(path).path) for path in result.inputFiles() if "batch=" in path
    )
    assert len(list(data_file.parents[2].rglob("*.parquet"))) == len(monthly_stats)


def test_gold_files_are_sorted_and_match_reported_row_order(spark, awkward_dir):
    rows_by_file = defaultdict(list)
    for row in sorted(
        as_dicts(gold_ordered_publish(spark, awkward_dir)),
        key=lambda row: row["file_row"],
    ):
        rows_by_file[row["table_name"], row["file_name"]].append(row)

    rows_by_table = defaultdict(list)
    for (table_name, path), reported_rows in rows_by_file.items():
        file_rows = pq.ParquetFile(urlparse(path).path).read().to_pylist()
        sort_keys = [
            (row.get("sale_date", row.get("date_day")), row.get("category"))
            for row in file_rows
        ]
        assert sort_keys == sorted(
            sort_keys, key=lambda key: (str(key[0] or ""), key[1])
        )
        assert [
            (row["file_row"], (row["sale_date"], row["category"]))
            for row in reported_rows
        ] == list(enumerate(sort_keys, 1))
        rows_by_table[table_name] += file_rows

    reference_queries = {
        "dim_date": DATE_DIMENSION,
        "agg_daily_sales": DAILY_SALES,
        "agg_sales_by_category": CATEGORY_SALES,
    }
    for table_name, query in reference_queries.items():
        assert_same_rows(rows_by_table[table_name], run_sql(query, awkward_dir))
