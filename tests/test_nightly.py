"""Test nightly runs with late-arriving files, corrections and very small batches. All records are synthetic."""

import json

import pytest

from tests.support.compare import to_dict_by_key
from tests.support.rows import day, write_landing_file
from tests.support.work import measured
from tillhouse.plans.warehouse import RefreshStrategy, Warehouse
from tillhouse.quality.rules import run_rules
from tillhouse.sources.bronze import BronzeStore
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS, USERS
from tillhouse.sources.landing import LandingZone


@pytest.fixture
def land(tmp_path):
    def write_records(entity, dt, *records, name="part.json", hour=2):
        json_lines = (
            json.dumps(record | {"ingestion_ts": f"{dt}T{hour:02}:00:00"})
            for record in records
        )
        write_landing_file(tmp_path / "landing", entity, dt, *json_lines, name=name)

    return write_records


@pytest.fixture
def night(spark, tmp_path):
    def run_pipeline(*select):
        bronze = BronzeStore(spark, f"{tmp_path}/warehouse").load_all(
            LandingZone(spark, f"{tmp_path}/landing")
        )
        warehouse = Warehouse(bronze, f"{tmp_path}/warehouse")
        warehouse.run(bronze.revision, select=select or None, test=False)
        return warehouse

    return run_pipeline


@pytest.mark.parametrize("late_hour", [2, 5])
def test_late_extract_file_reopens_scd_rows_with_original_surrogate_keys(
    land, night, late_hour
):
    def refresh_and_get_emails():
        customers_df = night("scd_customers", "dim_customers").read("dim_customers")
        return to_dict_by_key(customers_df.where("is_current"), "customer_key", "email")

    land(USERS, "2026-02-01", {"id": 1, "email": "one"}, {"id": 2, "email": "two"})
    assert refresh_and_get_emails() == {1_000_001: "one", 1_000_002: "two"}
    land(USERS, "2026-02-02", {"id": 1, "email": "moved"})
    assert refresh_and_get_emails() == {1_000_003: "moved"}
    land(
        USERS,
        "2026-02-02",
        {"id": 2, "email": "two"},
        {"id": 3, "email": "new"},
        name="late.json",
        hour=late_hour,
    )
    assert refresh_and_get_emails() == {
        1_000_002: "two",
        1_000_003: "moved",
        1_000_004: "new",
    }
    land(USERS, "2026-02-02", {"id": 1, "email": "one"})
    assert refresh_and_get_emails() == {
        1_000_001: "one",
        1_000_002: "two",
        1_000_004: "new",
    }


def test_orders_and_lines_removed_by_a_correction_are_deleted_from_gold(land, night):
    def make_order(order_id, order_date):
        return {
            "order_id": order_id,
            "order_date": f"{order_date}T10:00:00",
            "total_amount_usd": 10,
        }

    def make_item(item_id):
        return {"order_item_id": item_id, "order_id": item_id[0], "final_price": 1}

    land(
        ORDERS,
        "2026-02-02",
        make_order("a", "2026-02-01"),
        make_order("b", "2026-01-31"),
    )
    land(ORDER_ITEMS, "2026-02-02", make_item("a1"), make_item("a2"), make_item("b1"))
    night()
    land(ORDERS, "2026-02-02", make_order("a", "2026-02-01"))
    land(ORDER_ITEMS, "2026-02-02", make_item("a1"), make_item("b1"))
    warehouse = night()
    assert to_dict_by_key(
        warehouse.read("fct_sales"), "order_item_id", "final_price_usd"
    ) == {"a1": 10.0}
    assert to_dict_by_key(
        warehouse.read("agg_daily_sales"), "sale_date", "total_lines"
    ) == {day("2026-02-01"): 1}
    assert [row.date_day for row in warehouse.read("dim_date").collect()] == [
        day("2026-02-01")
    ]


def test_single_order_incremental_run_reads_a_fraction_of_full_refresh(
    spark, tmp_path, data_root, land, night
):
    root = f"{tmp_path}/warehouse"
    bronze = BronzeStore(spark, root).adopt(str(data_root / "sf0.1"))
    with measured(spark, tmp_path / "full") as full_metrics:
        Warehouse(bronze, root).run("setup", RefreshStrategy.FULL, test=False)
    land(
        ORDERS,
        "2026-02-02",
        {"order_id": "a", "order_date": "2026-01-31T10:00:00", "total_amount_usd": 5},
    )
    land(
        ORDER_ITEMS,
        "2026-02-02",
        {"order_item_id": "a1", "order_id": "a", "final_price": 1},
    )
    with measured(spark, tmp_path / "night") as incremental_metrics:
        warehouse = night()
    assert (
        warehouse.read("fct_sales").where("order_id = 'a'").first().final_price_usd == 5
    )
    assert incremental_metrics.rows_read < full_metrics.rows_read / 8
    assert incremental_metrics.rows_shuffled < full_metrics.rows_shuffled / 20


def test_quality_rules_rerun_only_for_changed_tables(land, night, monkeypatch):
    def run_rules_spy(tables, rules):
        tested_tables.update(rule.table for rule in rules)
        return run_rules(tables, rules)

    land(USERS, "2026-02-01", {"id": 1}, {"id": 1})
    land(ORDERS, "2026-02-01", {"order_id": "a"})
    initial_results = night("bronze").run("first", select=["bronze"]).tests
    tested_tables = set()
    monkeypatch.setattr("tillhouse.plans.warehouse.run_rules", run_rules_spy)
    assert night("bronze").run("again", select=["bronze"]).tests == initial_results
    assert not tested_tables

    land(ORDERS, "2026-02-02", {"order_id": "a"})
    assert night("bronze").run("second", select=["bronze"]).tests.failed_tables == {
        "users",
        "orders",
    }
    assert tested_tables == {"orders"}
