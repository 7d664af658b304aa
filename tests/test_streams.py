"""Streaming tests covering duplicates across batches, out-of-order rows, and batch retries."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import as_dicts, to_dict_by_key
from tests.support.rows import (
    at,
    day,
    create_entity_df,
    line,
    order,
    write_landing_file,
)
from tillhouse.models.sales import sales_lines
from tillhouse.models.staging import STG_ORDERS
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS
from tillhouse.sources.landing import LandingZone
from tillhouse.storage.catalog import Catalog
from tillhouse.streaming.lines import DistinctLineDeliveries, LineQualityLog
from tillhouse.streaming.orders import (
    DailyCurrencySales,
    HourlyOrders,
    OrderStatusChanges,
)
from tillhouse.streaming.pairs import OrderLinePairs, WatermarkedOrderLinePairs
from tillhouse.streaming.tables import BronzeIngest, FactUpsert


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that feeds a stream one batch per input, restarting it from its checkpoint on each call."""

    def run_batch(stream, **batch):
        input_dfs = []
        for name, rows in batch.items():
            entity = {"orders": ORDERS, "lines": ORDER_ITEMS}[name]
            input_dir = str(tmp_path / "inbox" / name)
            create_entity_df(spark, entity, rows).write.mode("append").parquet(
                input_dir
            )
            input_dfs.append(spark.readStream.schema(entity.schema).parquet(input_dir))
        query = stream.start(*input_dfs)
        query.awaitTermination()
        return query

    return run_batch


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but the stream fails after writing the batch and before checkpointing it."""

    def run_failing_batch(stream, **batch):
        original_write_batch = stream.write_batch

        def write_then_fail(batch_df, batch_id):
            original_write_batch(batch_df, batch_id)
            raise ConnectionError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the cluster"
        ):
            patch.setattr(stream, "write_batch", write_then_fail)
            deliver(stream, **batch)

    return run_failing_batch


def count_evicted_rows(query):
    return sum(
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    )


def test_daily_totals_use_latest_record_regardless_of_arrival_order(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = DailyCurrencySales(spark, str(tmp_path))
    latest_order = order(
        "a", "2025-08-09", "2025-08-03", 4.0, currency=None, order_status="returned"
    )
    deliver(
        stream,
        orders=[
            order("a", "2025-08-02", "2025-08-01"),
            order("b", "2025-08-02", "2025-08-01"),
        ],
    )
    deliver_and_crash(stream, orders=[latest_order, order("b", "2025-08-09", None)])
    deliver(stream, orders=[order("a", "2025-08-05", "2025-08-02"), latest_order])
    expected_totals = {"total_orders": 1, "returned_orders": 1, "total_amount_usd": 4.0}
    assert as_dicts(stream.read()) == [
        {"sale_date": day("2025-08-03"), "currency": "Unknown"} | expected_totals
    ]


def test_hourly_counts_use_first_record_and_store_late_orders_separately(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = HourlyOrders(spark, str(tmp_path))
    on_time_order = order("a", "2025-08-04 10:30", "2025-08-01 10:30")
    late_order = order("b", "2025-08-04 10:30", "2025-08-01 10:29")
    deliver_and_crash(
        stream, orders=[on_time_order, late_order, order("undated", "2025-08-04", None)]
    )
    deliver(
        stream,
        orders=[
            on_time_order,
            late_order,
            order("undated", "2025-08-05", "2025-08-04"),
        ],
    )
    expected_totals = {"on_time_orders": 1, "late_orders": 1, "on_time_usd": 10.0}
    assert as_dicts(stream.read()) == [
        {"window_start": at("2025-08-01 10:00")} | expected_totals
    ]
    assert [row.order_id for row in stream.late_orders.read().collect()] == ["b"]


def test_status_change_is_emitted_once_despite_duplicates(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = OrderStatusChanges(spark, str(tmp_path))
    returned_order = order("a", "2025-08-05", None, order_status="returned")
    deliver_and_crash(
        stream, orders=[order("a", "2025-08-02", None), returned_order, returned_order]
    )
    deliver(
        stream,
        orders=[returned_order, order("a", "2026-08-02", None, order_status=None)],
    )
    assert to_dict_by_key(stream.read(), "days_since_first", "from_status") == {
        3: "completed",
        365: "returned",
    }


def test_deduplicates_across_batches_and_prunes_old_state(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = DistinctLineDeliveries(spark, str(tmp_path))
    original_line = line("a", None, "2025-08-02")
    resent_line = line("a", None, "2025-08-03")
    deliver_and_crash(stream, lines=[original_line, original_line])
    deliver(stream, lines=[original_line, resent_line])
    deliver(stream, lines=[resent_line])
    assert to_dict_by_key(stream.read(), "ingestion_ts", "order_item_id") == {
        at("2025-08-02"): "a",
        at("2025-08-03"): "a",
    }
    state_df = stream.remembered_for(
        create_entity_df(spark, ORDER_ITEMS, [resent_line])
    )
    assert to_dict_by_key(state_df, "ingestion_ts", "order_item_id") == {
        at("2025-08-03"): "a"
    }


def test_late_arriving_line_is_emitted_once(spark, tmp_path, deliver):
    stream = DistinctLineDeliveries(spark, str(tmp_path))
    late_line = line("late", None, "2025-08-02")
    for batch in ([line("prompt", None, "2025-08-09")], [late_line], [late_line]):
        deliver(stream, lines=batch)
    assert set(to_dict_by_key(stream.read(), "order_item_id", "ingestion_ts")) == {
        "prompt",
        "late",
    }


def test_folder_count_commit_size_and_status_log_stay_bounded_over_many_batches(
    spark, tmp_path
):
    stream = OrderStatusChanges(spark, str(tmp_path))
    original = order("a", "2025-08-02", None)
    for batch_id in range(50):
        row = original | {
            "ingestion_ts": original["ingestion_ts"] + timedelta(batch_id),
            "order_status": str(batch_id),
        }
        batch_df = create_entity_df(spark, ORDERS, [row]).select(
            "order_id", "ingestion_ts", "order_status", "total_amount_usd"
        )
        stream.write_batch(batch_df, batch_id)
    assert to_dict_by_key(stream.read(), "days_since_first", "to_status") == {
        days: str(days) for days in range(1, 50)
    }
    assert stream.statuses.read().count() <= 8
    assert len({Path(file).parent for file in stream.read().inputFiles()}) <= 8
    assert (
        max(commit.stat().st_size for commit in tmp_path.glob("*/commits/*.json"))
        < 2000
    )


def test_view_includes_rows_streamed_into_bronze_table(spark, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/landing")
    catalog = Catalog(spark, str(tmp_path), prefix="streamed_")
    stream = BronzeIngest(zone, str(tmp_path), ORDERS, catalog)
    view_name = STG_ORDERS.publish(stream.store, catalog)
    write_landing_file(
        tmp_path / "landing",
        ORDERS,
        "2026-02-01",
        '{"order_id": "a", "ingestion_ts": "2026-02-02T02:00:00"}',
    )
    stream.start().awaitTermination()
    assert spark.table(view_name).count() == 1


EARLY_LINE = line("early", "a", "2025-08-01")
STREAM_JOIN_BATCHES = [
    {"orders": [order("other", "2025-08-01", None)], "lines": [EARLY_LINE]},
    {
        "orders": [order("a", "2025-08-03", None), order("b", "2025-08-05", None)],
        "lines": [EARLY_LINE, line("last", "a", "2025-08-05")],
    },
    {
        "orders": [],
        "lines": [
            line("last", "a", "2025-08-05"),
            line("too-late", "a", "2025-08-05 00:00:01"),
        ],
    },
]


def test_stream_join_matches_across_batches_until_window_expires(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = OrderLinePairs(spark, str(tmp_path))
    for run_batch, batch in zip(
        (deliver, deliver_and_crash, deliver), STREAM_JOIN_BATCHES
    ):
        run_batch(stream, **batch)
    assert to_dict_by_key(stream.read(), "order_item_id", "order_id") == {
        "early": "a",
        "last": "a",
    }
    assert (
        stream.recent.read()
        .where("order_item_id = 'early' OR order_id = 'other'")
        .isEmpty()
    )


def test_watermarked_join_produces_same_pairs_and_evicts_state(
    spark, tmp_path, deliver
):
    stream = WatermarkedOrderLinePairs(spark, str(tmp_path))
    *_, last_query = (deliver(stream, **batch) for batch in STREAM_JOIN_BATCHES)
    assert to_dict_by_key(stream.read(), "order_item_id", "order_id") == {
        "early": "a",
        "last": "a",
    }
    assert count_evicted_rows(last_query) > 0


def test_quality_log_counts_each_row_once_when_load_spans_batches(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = LineQualityLog(
        spark, str(tmp_path), spark.sql("SELECT explode(array(1L, 1L)) AS product_id")
    )
    deliver_and_crash(
        stream,
        lines=[
            line("fine", "a", "2025-08-02"),
            line("twice-bad", None, "2025-08-02", 0.0),
        ],
    )
    deliver(stream, lines=[line("unknown", "a", "2025-08-02", None, product_id=9)])
    [entry] = as_dicts(stream.read())
    assert (
        entry["total_rows"],
        entry["failing_rows"],
        entry["bad_amounts"],
        entry["unknown_products"],
    ) == (3, 2, 1, 1)


def test_fact_upsert_buffers_line_until_order_arrives_and_ignores_stale_rows(
    spark, tmp_path, deliver, deliver_and_crash
):
    stream = FactUpsert(spark, str(tmp_path), sales_lines)
    deliver(stream, orders=[], lines=[line("waits", "a", "2025-08-09", 30.0)])
    deliver_and_crash(
        stream, orders=[order("a", "2025-08-09", "2025-08-01", 100.0)], lines=[]
    )
    older_lines = [
        line("waits", "a", "2025-08-02", 1.0),
        line("sibling", "a", "2025-08-02", 10.0),
    ]
    deliver(
        stream, orders=[order("a", "2025-08-02", "2025-08-01", 1.0)], lines=older_lines
    )
    assert to_dict_by_key(stream.read(), "order_item_id", "final_price_usd") == {
        "waits": 75.0,
        "sibling": 25.0,
    }
