"""Silver staging views that select and rename bronze columns without filtering or cleaning rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.latest import lineage_columns
from tillhouse.sources.entities import ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Entity
from tillhouse.sources.exports import BronzeTables, Exports
from tillhouse.storage.catalog import Catalog


@dataclass(frozen=True)
class StagingView:
    """A silver view. ``columns`` lists its output names; ``renamed`` maps them to bronze names where they differ."""

    name: str
    entity: Entity
    columns: list[str]
    renamed: Mapping[str, str]

    def select(self, bronze_df: DataFrame) -> DataFrame:
        """Select the view's columns plus any lineage columns, which gold needs to break ties between records."""
        return bronze_df.selectExpr(*self._projection(), *lineage_columns(bronze_df))

    def of(self, bronze: BronzeTables) -> DataFrame:
        """Return the view's current rows."""
        return self.select(bronze.table(self.entity))

    def history(self, exports: Exports) -> DataFrame:
        """Return the view's columns for all extracts, not just the latest."""
        return self.select(exports.history(self.entity))

    def publish(self, bronze: BronzeTables, catalog: Catalog) -> str:
        """Publish the bronze table and this view over it, and return the view's name."""
        query = f"SELECT {', '.join(self._projection())} FROM {bronze.publish(self.entity, catalog)}"
        return catalog.publish("silver", self.name, query)

    def _projection(self) -> list[str]:
        return [f"{self.renamed.get(name, name)} AS {name}" for name in self.columns]


STG_ORDERS = StagingView("stg_orders", ORDERS, ORDERS.columns, {})

STG_ORDER_ITEMS = StagingView("stg_order_items", ORDER_ITEMS, ORDER_ITEMS.columns, {})

# Contact details only: credentials, bank data and addresses never leave bronze.
STG_USERS = StagingView(
    "stg_users",
    USERS,
    "user_id first_name last_name email phone gender age birth_date role source ingestion_ts".split(),
    {
        "user_id": "id",
        "first_name": "firstname",
        "last_name": "lastname",
        "birth_date": "birthdate",
    },
)

STG_PRODUCTS = StagingView(
    "stg_products",
    PRODUCTS,
    "product_id title category brand price discount_percentage rating stock source ingestion_ts".split(),
    {"product_id": "id", "discount_percentage": "discountpercentage"},
)

STAGING_VIEWS = (STG_ORDERS, STG_ORDER_ITEMS, STG_USERS, STG_PRODUCTS)
