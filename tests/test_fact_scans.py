"""Tests for scan volume and edge-case handling in fact table loads. All rows are synthetic."""

from pyspark.sql.functions import expr

from tests.support.compare import assert_same_rows, to_dict_by_key
from tests.support.rows import at, create_entity_df, line, order
from tests.support.work import measured
from tests.test_data_volume import LINE_COUNT, make_fact_builder, sales, union_batches
from tillhouse.functions.dates import to_micros
from tillhouse.models.delivery_index import DeliveryIndex, filter_by_orders
from tillhouse.models.facts import (
    FactTable,
    merge_above_high_water_mark,
    initialize_fact,
)
from tillhouse.models.sales import Deliveries
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS
from tillhouse.storage.scratch import materialize


def test_initial_load_computes_duplicate_lines_and_latest_ingestion_times_once(
    spark, tmp_path
):
    orders, lines = map(
        materialize,
        union_batches(
            sales(spark, 0, LINE_COUNT, night=1), sales(spark, 0, 30, night=2)
        ),
    )
    fact = FactTable(spark, f"{tmp_path}/fact")
    builder = make_fact_builder(spark)
    with measured(spark, tmp_path / "log") as metrics:
        initialize_fact(fact, orders, lines, builder)
    assert_same_rows(fact.read(), builder(Deliveries.of(orders, lines)))
    assert metrics.rows_read < 8.25 * lines.count() + 5 * orders.count()


def test_initial_load_indexes_duplicate_reassigned_and_null_id_lines(spark, tmp_path):
    orders = create_entity_df(
        spark,
        ORDERS,
        [
            order(order_id, "2025-08-02", "2025-08-01")
            for order_id in ("a", "a", "b", "c", "d", None)
        ],
    )
    line_rows = [
        *[line("copied", "d", "2025-08-02")] * 2,
        line("moved", "a", "2025-08-02"),
        line("moved", "b", "2025-08-04"),
        line("orphaned", "c", "2025-08-02"),
        line("orphaned", None, "2025-08-04"),
        line(None, "d", "2025-08-02"),
        line(None, "a", "2025-08-03"),
    ]
    lines = create_entity_df(spark, ORDER_ITEMS, line_rows)
    fact = FactTable(spark, f"{tmp_path}/fact")
    initialize_fact(fact, orders, lines, make_fact_builder(spark))
    assert to_dict_by_key(fact.read(), "order_item_id", "order_id") == {
        "copied": "d",
        "moved": "b",
        None: "a",
    }

    standalone_index = DeliveryIndex(spark, f"{tmp_path}/index")
    high_water_marks = standalone_index.catch_up(orders, lines)
    assert high_water_marks.items() <= fact.state.items()
    assert_same_rows(fact.index.orders.read(), standalone_index.orders.read())
    affected_orders = fact.index.affected_since(
        dict.fromkeys(high_water_marks, to_micros(at("2025-08-03")))
    )
    assert {
        row.order_id for row in filter_by_orders(orders, affected_orders).collect()
    } == {"a", "b", "c"}


def test_merge_detects_changes_without_rescanning_index_or_fact(spark, tmp_path):
    early_orders = sales(spark, 0, LINE_COUNT, night=1)[0]
    late_lines = sales(spark, 0, LINE_COUNT, night=3)[1]
    first_batch = [
        materialize(df)
        for df in union_batches(
            (early_orders, late_lines),
            sales(spark, LINE_COUNT, LINE_COUNT + 3, night=2),
        )
    ]
    all_batches = union_batches(
        first_batch, sales(spark, LINE_COUNT + 3, LINE_COUNT + 6, night=4)
    )
    order_date_expr = (
        "if(ingestion_ts > timestamp_seconds(86400), ingestion_ts, order_date)"
    )
    first_batch[0], all_batches[0] = (
        orders.withColumn("order_date", expr(order_date_expr))
        for orders in (first_batch[0], all_batches[0])
    )
    fact = FactTable(spark, f"{tmp_path}/fact")
    builder = make_fact_builder(spark)
    merge_above_high_water_mark(fact, *first_batch, builder)
    with measured(spark, tmp_path / "log") as metrics:
        merge_above_high_water_mark(fact, *all_batches, builder)
    assert_same_rows(fact.read(), builder(Deliveries.of(*all_batches)))
    assert metrics.rows_read < 1.5 * LINE_COUNT


def test_high_water_mark_ignores_orders_without_lines(spark, tmp_path):
    order_rows = [
        order("a", "2025-08-02", None),
        order("b", "2025-08-03", None),
        order(None, "2025-08-03", None),
    ]
    first_batch = [line("a1", "a", "2025-08-02")]
    second_batch = [
        line("a2", "a", "2025-08-04"),
        *[line("b1", "b", "2025-08-04")] * 2,
        line("stray", None, "2025-08-04"),
    ]
    orders = create_entity_df(spark, ORDERS, order_rows)
    fact = FactTable(spark, f"{tmp_path}/fact")
    for line_rows in (
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
    ):
        merge_above_high_water_mark(
            fact,
            orders,
            create_entity_df(spark, ORDER_ITEMS, line_rows),
            make_fact_builder(spark),
        )
    assert sorted(row.order_item_id for row in fact.read().collect()) == ["a1", "b1"]
    assert fact.state["merged"]["mark"] == to_micros(at("2025-08-03"))


def test_merge_indexes_file_of_old_and_new_lines_in_one_scan(spark, tmp_path):
    first_batch = sales(spark, 0, LINE_COUNT, night=1)
    all_batches = [
        materialize(df.coalesce(1))
        for df in union_batches(
            first_batch, sales(spark, LINE_COUNT, LINE_COUNT + 90, night=2)
        )
    ]
    fact = FactTable(spark, f"{tmp_path}/fact")
    builder = make_fact_builder(spark)
    merge_above_high_water_mark(fact, *first_batch, builder)
    with measured(spark, tmp_path / "log") as metrics:
        merge_above_high_water_mark(fact, *all_batches, builder)
    assert_same_rows(fact.read(), builder(Deliveries.of(*all_batches)))
    assert metrics.rows_read < 10 * LINE_COUNT


def test_staging_new_lines_produces_identical_index(spark, tmp_path):
    orders = create_entity_df(
        spark,
        ORDERS,
        [order(order_id, "2025-08-02", None) for order_id in ("a", "b", None)],
    )
    first_batch = [line("moved", "a", "2025-08-02"), line(None, "a", "2025-08-02")]
    second_batch = [
        *[line("moved", "b", "2025-08-04")] * 2,
        line("stray", None, "2025-08-05"),
        line(None, "b", "2025-08-04"),
    ]
    direct_index, staged_index = (
        DeliveryIndex(spark, f"{tmp_path}/{name}") for name in ("direct", "staged")
    )
    for line_rows in (
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
    ):
        lines = create_entity_df(spark, ORDER_ITEMS, line_rows)
        assert staged_index.catch_up(
            orders, lines, stage=materialize
        ) == direct_index.catch_up(orders, lines)
    assert staged_index.orders.state["lines_through"] == to_micros(at("2025-08-05"))
    assert_same_rows(staged_index.lines.read(), direct_index.lines.read())
    assert_same_rows(staged_index.orders.read(), direct_index.orders.read())
