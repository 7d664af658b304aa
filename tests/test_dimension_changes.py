"""Test that dimension changes propagate to stored facts, whether or not the same batch contains sales."""

import pytest

from tests.support.compare import to_dict_by_key
from tests.support.rows import at, make_extract_row, line, order, write_exports
from tillhouse.models.facts import classify_key_changes
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.exports import Exports

FIRST, SECOND = "2025-09-02", "2025-10-02"

# Each order has one line, and its product ID doubles as the day of August on which the order was placed.
PRODUCT_IDS = {"steady": 1, "moved": 2, "delisted": 3, "listed-late": 4}
CATALOGS = {
    FIRST: {1: "tools", 2: "toys", 3: "books"},
    SECOND: {1: "tools", 2: "games", 4: "garden"},
}


@pytest.mark.parametrize(
    "resent", [[], ["delisted"]], ids=["no sale", "an order sent again"]
)
def test_catalog_changes_update_categories_and_preserve_product_keys(
    spark, tmp_path, resent
):
    order_loads = [(name, FIRST) for name in PRODUCT_IDS] + [
        (name, SECOND) for name in resent
    ]
    exports_dir = write_exports(
        tmp_path,
        raw_orders=[
            order(name, ingested_at, f"2025-08-0{PRODUCT_IDS[name]}")
            for name, ingested_at in order_loads
        ],
        raw_order_items=[
            line(name, name, FIRST, product_id=product_id)
            for name, product_id in PRODUCT_IDS.items()
        ],
        user_extracts=[make_extract_row(1, FIRST)],
        product_extracts=[
            make_extract_row(product_id, ingested_at, category=category)
            for ingested_at, catalog in CATALOGS.items()
            for product_id, category in catalog.items()
        ],
    )
    exports = Exports(spark, exports_dir)
    warehouse_dir = f"{tmp_path}/warehouse"
    Warehouse(exports.before(at(SECOND)), warehouse_dir).run("first", test=False)
    warehouse = Warehouse(exports, warehouse_dir)
    warehouse.run("second", test=False)

    fact = warehouse.tables["fct_sales"]
    categories = to_dict_by_key(fact.read(), "order_item_id", "category")
    assert categories == {
        "steady": "tools",
        "moved": "games",
        "delisted": None,
        "listed-late": "garden",
    }
    actions = to_dict_by_key(
        classify_key_changes(fact.read(), fact.read(1)),
        "order_item_id",
        "product_action",
    )
    assert actions == dict.fromkeys(PRODUCT_IDS, "kept") | {"listed-late": "filled"}
    assert fact.partitions() - fact.partitions_changed_since(1) == {"2025-08-01"}
    totals = to_dict_by_key(
        warehouse.read("agg_sales_by_category"), "category", "total_amount_usd"
    )
    assert totals == dict.fromkeys(["tools", "games", "Unknown", "garden"], 10.0)

    warehouse.run("third", select=["dim_products", "fct_sales"], test=False)
    assert fact.version == 2
