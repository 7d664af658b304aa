"""End-to-end warehouse tests over two nightly loads of handcrafted data."""

import shutil

import pytest

from tests.support.compare import assert_same_rows, to_dict_by_key
from tests.support.rows import at, day, make_extract_row, line, order, write_exports
from tillhouse.plans.jobs import medallion_build
from tillhouse.plans.lineage import select_models
from tillhouse.plans.warehouse import RefreshStrategy, Warehouse
from tillhouse.sources.exports import Exports
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity

FIRST, SECOND = "2025-09-02", "2025-10-02"

ORDERS = [
    order("old", FIRST, "2025-07-01", 30.0),
    order("untouched", FIRST, "2025-06-01"),
    order("redated", FIRST, "2025-08-01"),
    order("redated", SECOND, "2025-10-01", order_status="returned"),
    order("recent", FIRST, "2025-09-01"),
    order("new", SECOND, "2025-10-01", user_id=2),
]
LINES = [
    line("old-1", "old", FIRST),
    line("old-2", "old", SECOND, 20.0),
    line("untouched", "untouched", FIRST),
    line("redated", "redated", FIRST),
    line("redated", "redated", SECOND, product_id=2),
    line("recent", "recent", FIRST, product_id=2),
    line("new", "new", SECOND),
]
USERS = [
    make_extract_row(1, FIRST, email="one@example.test"),
    make_extract_row(1, SECOND, email="moved@example.test"),
    make_extract_row(2, SECOND, email="two@example.test"),
]
PRODUCTS = [
    *(
        make_extract_row(1, load_date, category="tools")
        for load_date in (FIRST, SECOND)
    ),
    make_extract_row(2, FIRST, category="toys"),
    make_extract_row(2, SECOND, category="games"),
]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    tables = {
        "raw_orders": ORDERS,
        "raw_order_items": LINES,
        "user_extracts": USERS,
        "product_extracts": PRODUCTS,
    }
    return Exports(spark, write_exports(tmp_path_factory.mktemp("history"), **tables))


@pytest.fixture(scope="module")
def first_night(exports, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("first_night")
    assert (
        Warehouse(exports.before(at(SECOND)), str(warehouse_dir))
        .run("first")
        .tests.passed
    )
    return warehouse_dir


@pytest.fixture
def root(first_night, tmp_path):
    """Return the path to a copy of the warehouse after the first nightly load."""
    return str(shutil.copytree(first_night, tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def rebuilt(exports, tmp_path_factory):
    warehouse = Warehouse(exports, str(tmp_path_factory.mktemp("rebuilt")))
    warehouse.run("rebuild", RefreshStrategy.FULL, test=False)
    return warehouse


def assert_same_totals(actual, expected):
    """Assert that the sales tables match a full refresh, except that lines keep their original customer key."""
    initial_keys = dict.fromkeys(["old-1", "untouched", "redated", "recent"], 1_000_001)
    customer_keys = to_dict_by_key(
        actual.read("fct_sales"), "order_item_id", "customer_key"
    )
    assert customer_keys == initial_keys | {"old-2": 1_000_002, "new": 1_000_003}
    for model in ("fct_sales", "agg_daily_sales", "agg_sales_by_category"):
        assert_same_rows(
            actual.read(model).drop("customer_key"),
            expected.read(model).drop("customer_key"),
        )


def test_lossless_run_matches_full_refresh_and_skips_unaffected_partitions(
    exports, root, rebuilt
):
    warehouse = Warehouse(exports, root)
    warehouse.run("second", test=False)
    assert_same_totals(warehouse, rebuilt)
    assert warehouse.tables["fct_sales"].partitions() - warehouse.tables[
        "fct_sales"
    ].partitions_changed_since(1) == {"2025-06-01"}

    warehouse.run("third", test=False)
    assert (
        warehouse.tables["fct_sales"].version
        == warehouse.tables["agg_daily_sales"].version
        == 2
    )
    assert warehouse.read("dim_customers").count() == 3


def test_lossless_run_backfills_late_lines_missed_by_high_water_mark_run(
    exports, root, rebuilt
):
    warehouse = Warehouse(exports, root)
    initial_keys = to_dict_by_key(
        warehouse.read("fct_sales"), "order_item_id", "product_key"
    )
    warehouse.run("second", RefreshStrategy.HIGH_WATER_MARK, test=False)

    sales_df = warehouse.read("fct_sales")
    redated_row = sales_df.where("order_item_id = 'redated'").first()
    assert (redated_row.product_id, redated_row.order_status) == (2, "returned")
    assert (redated_row.product_key, redated_row.customer_key) == (
        initial_keys["redated"],
        1_000_001,
    )
    assert sales_df.where("order_item_id = 'old-2'").isEmpty()
    assert to_dict_by_key(warehouse.drift(), "sale_date", "kind") == {
        day("2025-07-01"): "stale",
        day("2025-08-01"): "obsolete",
    }

    warehouse.run("repair", test=False)
    assert_same_totals(warehouse, rebuilt)


def test_failed_run_resumes_from_persisted_state(exports, root, rebuilt, monkeypatch):
    failing_warehouse = Warehouse(exports, root)
    monkeypatch.setattr(
        failing_warehouse.tables["agg_daily_sales"],
        "overwrite",
        lambda *args, **kwargs: 1 / 0,
    )
    with pytest.raises(ZeroDivisionError):
        failing_warehouse.run("second")

    resumed_warehouse = Warehouse(exports, root)
    assert resumed_warehouse.read("agg_daily_sales").count() == 4
    statuses = resumed_warehouse.run("second", test=False).statuses
    assert [model for model, status in statuses.items() if status == "built"] == [
        "agg_daily_sales"
    ]
    assert_same_totals(resumed_warehouse, rebuilt)
    is_current_by_key = to_dict_by_key(
        resumed_warehouse.read("dim_customers"), "customer_key", "is_current"
    )
    assert is_current_by_key == {1_000_001: False, 1_000_002: True, 1_000_003: True}


def test_downstream_models_can_be_skipped_after_failed_tests(exports, tmp_path):
    warehouse = Warehouse(exports, str(tmp_path))
    result = warehouse.run("strict", skip_after_failed_tests=True)
    built_models = {
        model for model, status in result.statuses.items() if status == "built"
    }
    assert result.tests.failed_tables == {"orders", "order_items"}
    assert built_models == {
        "stg_users",
        "stg_products",
        "scd_customers",
        "dim_customers",
        "dim_products",
    }
    assert not warehouse.tables["fct_sales"].exists()
    assert (
        warehouse.test_results.read().where("run_id = 'strict' AND NOT passed").count()
        == 2
    )


def test_single_layer_is_built_into_its_own_namespace(spark, exports, tmp_path):
    catalog = Catalog(spark, str(tmp_path), prefix="single_layer_")
    warehouse = Warehouse(exports, str(tmp_path), catalog)
    warehouse.run("silver", select=["silver"], test=False)
    assert spark.table("single_layer_silver.stg_users").count() == 2
    assert not any(table.exists() for table in warehouse.tables.values())


@pytest.mark.parametrize(
    ("layer", "parents"),
    [("silver", set()), ("snapshots", set()), ("gold", {"scd_customers"})],
)
def test_each_layer_can_be_built_individually_from_scratch(
    spark, exports, layer, parents
):
    row_counts = to_dict_by_key(
        medallion_build(spark, exports.folder, select=[layer]), "model", "row_count"
    )
    assert row_counts.keys() == select_models([layer]) | parents
    assert all(row_counts.values())


def test_pass_fail_status_is_stored_per_layer(exports, tmp_path):
    warehouse = Warehouse(exports, str(tmp_path))
    warehouse.run("verdicts", select=["silver", "dim_date"])
    layer_results_df = (
        warehouse.test_results.read().select("layer", "layer_passed").distinct()
    )
    assert to_dict_by_key(layer_results_df, "layer", "layer_passed") == {
        "silver": False,
        "gold": True,
    }


def test_resent_order_keeps_customer_key_unless_reassigned(spark, tmp_path):
    user_ids_by_order = {
        "changed": (1, 1),
        "deleted": (3, 3),
        "reassigned": (1, 2),
        "known-late": (2, None),
    }
    orders = [
        order(order_id, load_date, "2025-09-01", user_id=user_id)
        for order_id, user_ids in user_ids_by_order.items()
        for load_date, user_id in zip((FIRST, SECOND), user_ids)
        if user_id
    ]
    lines = [line(order_id, order_id, FIRST) for order_id in user_ids_by_order]
    users = [*USERS, make_extract_row(3, FIRST)]
    exports = Exports(
        spark,
        write_exports(
            tmp_path, raw_orders=orders, raw_order_items=lines, user_extracts=users
        ),
    )
    for run_index, cutoff in enumerate([at(SECOND), None]):
        warehouse = Warehouse(
            exports.before(cutoff),
            f"{tmp_path}/warehouse",
            period=PartitionGranularity.MONTH,
        )
        warehouse.run(
            f"night-{run_index}",
            select=["scd_customers", "dim_customers", "fct_sales"],
            test=False,
        )
    customer_keys = to_dict_by_key(
        warehouse.read("fct_sales"), "order_id", "customer_key"
    )
    assert customer_keys == {
        "changed": 1_000_001,
        "deleted": 1_000_002,
        "reassigned": 1_000_004,
        "known-late": 1_000_004,
    }
    assert warehouse.tables["fct_sales"].partitions() == {"2025-09"}


def test_selectors_resolve_layers_models_and_descendants():
    assert select_models(["fct_sales+"]) == {
        "fct_sales",
        "agg_daily_sales",
        "agg_sales_by_category",
    }
    assert select_models(["snapshots", "dim_date"]) == {"scd_customers", "dim_date"}
    with pytest.raises(ValueError, match="platinum"):
        select_models(["platinum"])


def test_run_id_with_path_traversal_is_rejected(exports, tmp_path):
    with pytest.raises(ValueError, match="cannot name a run"):
        Warehouse(exports, str(tmp_path)).run("../elsewhere")
