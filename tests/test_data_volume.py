"""Tests for the shuffle and write volume of loads. All rows are synthetic."""

from datetime import date

import pytest

from tests.support.compare import assert_same_rows, to_dict_by_key
from tests.support.rows import write_exports
from tests.support.work import measured
from tillhouse.models.facts import (
    FactTable,
    SalesFact,
    classify_key_changes,
    restate_dimensions,
    rebuild_affected_orders,
)
from tillhouse.models.sales import Deliveries, sales_lines
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.merge import merge_into
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.rules import run_rules, unique
from tillhouse.session import default_settings
from tillhouse.sources.exports import Exports
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.table import StoredTable

LINE_COUNT = 3000

# These IDs dominate row size, so bytes / TOTAL_ID_BYTES estimates how many times the lines were shuffled or written.
LONG_ID_EXPR = " || ".join(f"sha2(string(id) || '{salt}', 512)" for salt in "abcd")
TOTAL_ID_BYTES = LINE_COUNT * 512


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def sales(spark, start_id, end_id, night):
    """Build a nightly batch of orders and lines for line numbers [start_id, end_id), all with the same order date."""
    ids_df = spark.range(start_id, end_id, numPartitions=1)
    ingestion_ts_expr = f"timestamp_seconds({night} * 86400) AS ingestion_ts"
    order_id_expr = "string(id DIV 3) AS order_id"
    header_exprs = (
        "1L AS user_id",
        "timestamp_seconds(0) AS order_date",
        "'completed' AS order_status",
        "'USD' AS currency",
    )
    price_exprs = (
        "1L AS quantity",
        "1D AS unit_price",
        "0L AS discount_pct",
        "1D AS final_price",
    )
    orders = ids_df.where("id % 3 = 0").selectExpr(
        order_id_expr, *header_exprs, f"{night}D AS total_amount_usd", ingestion_ts_expr
    )
    return orders, ids_df.selectExpr(
        f"{LONG_ID_EXPR} AS order_item_id",
        order_id_expr,
        "id % 50 AS product_id",
        *price_exprs,
        ingestion_ts_expr,
    )


def union_batches(first_batch, second_batch):
    return [
        first_df.union(second_df)
        for first_df, second_df in zip(first_batch, second_batch)
    ]


def test_prefiltered_dedup_returns_same_rows_and_shuffles_only_duplicate_keys(
    spark, tmp_path
):
    ids_df = spark.range(LINE_COUNT).selectExpr(
        f"nullif(id % {LINE_COUNT - 30}, 7) AS id", "id AS ingestion_ts"
    )
    df = ids_df.selectExpr(f"{LONG_ID_EXPR} AS key", "ingestion_ts")
    with measured(spark, tmp_path / "log") as metrics:
        latest_by_key = to_dict_by_key(
            get_latest_rows(df, "key", ["ingestion_ts"], sift=True),
            "key",
            "ingestion_ts",
        )
    assert latest_by_key == to_dict_by_key(
        get_latest_rows(df, "key", ["ingestion_ts"]), "key", "ingestion_ts"
    )
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4


def test_rebuilding_one_order_does_not_shuffle_other_lines_in_partition(
    spark, tmp_path
):
    fact = FactTable(spark, f"{tmp_path}/fact")
    first_batch = sales(spark, 0, LINE_COUNT, night=1)
    rebuild_affected_orders(fact, *first_batch, sales_lines)
    all_batches = union_batches(first_batch, sales(spark, 0, 3, night=2))
    with measured(spark, tmp_path / "log") as metrics:
        rebuild_affected_orders(fact, *all_batches, sales_lines)
    assert_same_rows(fact.read(), sales_lines(Deliveries.of(*all_batches)))
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4
    assert metrics.bytes_written < TOTAL_ID_BYTES * 0.75


def test_replacing_partitions_with_retained_rows_bounds_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.FILES_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path), "part")
    df = spark.range(6).selectExpr("id", "'a b:c' AS part")
    table.overwrite(df.where("id = 0"))
    for row_id in range(1, 6):
        table.replace_partitions(
            df.where(f"id = {row_id}"), table.partitions(), staying=table.read()
        )
        assert len(table.read().inputFiles()) <= 3
    assert_same_rows(table.read(), df)


def test_string_uniqueness_check_shuffles_only_duplicates(spark, tmp_path):
    ids_df = (
        spark.range(LINE_COUNT)
        .selectExpr(f"nullif(id % {LINE_COUNT - 30}, 7) AS id")
        .selectExpr(f"{LONG_ID_EXPR} AS key")
    )
    with measured(spark, tmp_path / "log") as metrics:
        report = run_rules({"ids": ids_df}, [unique("ids", "key")])
    assert report.outcomes[0].failures == 29
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4


def make_fact_rows(spark, key_expr="md5(string(id))"):
    """Build narrow fact rows, each with a distinct product ID."""
    id_exprs = (
        "string(id) AS order_item_id",
        "1L AS user_id",
        "1L AS customer_key",
        "id AS product_id",
    )
    return spark.range(LINE_COUNT, numPartitions=1).selectExpr(
        *id_exprs, f"{key_expr} AS product_key", "date(NULL) AS sale_date"
    )


def test_overwrite_preserves_product_keys_and_shuffles_only_non_default_keys(
    spark, tmp_path
):
    df = make_fact_rows(
        spark, "decode(id, 0, NULL, 1, '', 2, '=other', md5(string(id)))"
    )
    fact = FactTable(spark, f"{tmp_path}/fact")
    with measured(spark, tmp_path / "log") as metrics:
        fact.overwrite(df)
    assert_same_rows(fact.read(), df)
    assert metrics.bytes_shuffled < LINE_COUNT * 32


def test_drift_audit_does_not_shuffle_unique_line_ids(spark, tmp_path):
    orders, lines = (
        df.toArrow().to_pylist() for df in sales(spark, 0, LINE_COUNT, night=3)
    )
    exports_dir = write_exports(tmp_path, raw_orders=orders, raw_order_items=lines)
    warehouse = Warehouse(Exports(spark, exports_dir), f"{tmp_path}/warehouse")
    total_exprs = (
        f"{LINE_COUNT}L AS total_lines",
        "1L AS total_orders",
        f"{LINE_COUNT}L AS total_items",
        "1D AS total_amount_usd",
    )
    warehouse.tables["agg_daily_sales"].overwrite(
        spark.range(1).selectExpr("DATE '1970-01-01' AS sale_date", *total_exprs)
    )
    with measured(spark, tmp_path / "log") as metrics:
        assert [row.sale_date for row in warehouse.drift().collect()] == [
            date(1970, 1, 1)
        ]
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4


def make_fact_builder(spark, category_expr="'tools'"):
    customers = spark.range(1, 2).selectExpr(
        "id AS user_id", "id AS customer_key", "true AS is_current"
    )
    product_exprs = (
        "id AS product_id",
        "md5(string(id)) AS product_key",
        f"{category_expr} AS category",
    )
    return SalesFact(customers, spark.range(50).selectExpr(*product_exprs))


def test_category_change_shuffles_only_affected_product_lines(spark, tmp_path):
    fact = FactTable(spark, f"{tmp_path}/fact")
    deliveries = Deliveries.of(*sales(spark, 0, LINE_COUNT, night=1))
    fact.overwrite(make_fact_builder(spark)(deliveries))
    updated_builder = make_fact_builder(spark, "if(id = 7, 'toys', 'tools')")
    with measured(spark, tmp_path / "log") as metrics:
        restate_dimensions(fact, updated_builder, fact.partitions())
    assert_same_rows(fact.read(), updated_builder(deliveries))
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4


def test_compressed_landing_zone_round_trips_lines_across_multiple_files(
    spark, tmp_path
):
    line_exprs = (
        "DATE '2026-02-01' AS dt",
        "id AS line_id",
        "repeat(' ', 100) || id AS line",
    )
    lines = spark.range(30_000, numPartitions=1).selectExpr(*line_exprs)
    zone = LandingZone(spark, f"{tmp_path}/landing", numbered=True, compressed=True)
    with measured(spark, tmp_path / "log") as metrics:
        zone.write("notes", lines)
    assert_same_rows(zone.read("notes").select(lines.columns), lines)
    assert len(zone.read("notes").inputFiles()) == 2
    assert metrics.bytes_written < 30_000 * 25


def test_key_comparison_does_not_shuffle_default_product_keys(spark, tmp_path):
    previous_df = make_fact_rows(
        spark, "decode(id, 1, NULL, 2, '', md5(string(id)))"
    ).where("product_id > 0")
    with measured(spark, tmp_path / "log") as metrics:
        actions = to_dict_by_key(
            classify_key_changes(make_fact_rows(spark), previous_df),
            "product_id",
            "product_action",
        )
    assert actions == dict.fromkeys(range(LINE_COUNT), "kept") | {
        0: "new",
        1: "filled",
        2: "repointed",
    }
    assert metrics.bytes_shuffled < 2 * LINE_COUNT * 32


def test_merge_shuffles_only_matched_target_rows(spark, tmp_path):
    target_df = spark.range(LINE_COUNT).selectExpr(
        "nullif(id, 1) AS id", f"{LONG_ID_EXPR} AS text", "if(id = 1, 'a', 'b') AS part"
    )
    table = StoredTable(spark, f"{tmp_path}/table", "part")
    table.overwrite(target_df)
    source_df = spark.range(-1, 3).selectExpr(
        "int(nullif(id, 1)) AS id", "'new' AS text", "'a' AS part"
    )
    with measured(spark, tmp_path / "log") as metrics:
        merge_into(table, source_df, ["id"])
    assert_same_rows(table.read(), target_df.where("id > 2").union(source_df))
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES / 4


def test_new_lines_are_shuffled_only_by_product_order_and_day(spark, tmp_path):
    fact = FactTable(spark, f"{tmp_path}/fact")
    builder = make_fact_builder(spark)
    first_batch = sales(spark, 0, 3, night=1)
    rebuild_affected_orders(fact, *first_batch, builder)
    all_batches = union_batches(first_batch, sales(spark, 0, LINE_COUNT, night=2))
    with measured(spark, tmp_path / "log") as metrics:
        rebuild_affected_orders(fact, *all_batches, builder)
    assert_same_rows(fact.read(), builder(Deliveries.of(*all_batches)))
    assert metrics.bytes_shuffled < TOTAL_ID_BYTES * 3.9
