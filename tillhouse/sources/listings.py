"""Flat listings that combine records from multiple entities."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.stacking import union_with_label
from tillhouse.sources.entities import (
    CATALOG_ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    USERS,
    Entity,
)

type RowsOf = Callable[[Entity], DataFrame]

PAGE_SIZE = 100

_SALES_COLUMNS = {
    ORDERS: (
        "order_id",
        "CAST(NULL AS string) AS order_item_id",
        "order_date",
        "total_amount_local AS amount",
    ),
    ORDER_ITEMS: ("order_id", "order_item_id", "order_date", "final_price AS amount"),
}
_NAME_COLUMNS = {USERS: "username", PRODUCTS: "title"}


def union_entities(entities: Iterable[Entity], read_entity: RowsOf) -> DataFrame:
    """Union one DataFrame per entity, labelled by a leading ``entity`` column."""
    return union_with_label(
        {entity.name: read_entity(entity) for entity in entities}, "entity"
    )


def list_sales_records(read_entity: RowsOf, *audit_columns: str) -> DataFrame:
    """Return landed orders and order items with their ``dt``, ids, order date and local ``amount``."""
    return union_entities(
        SALES_ENTITIES,
        lambda e: read_entity(e).selectExpr("dt", *_SALES_COLUMNS[e], *audit_columns),
    )


def list_catalog_records(read_entity: RowsOf, *audit_columns: str) -> DataFrame:
    """Return landed users and products with their ``dt``, ``id`` and ``name``."""
    return union_entities(
        CATALOG_ENTITIES,
        lambda e: read_entity(e).selectExpr(
            "dt", "id", f"{_NAME_COLUMNS[e]} AS name", *audit_columns
        ),
    )


def get_first_pages(read_entity: RowsOf, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the users and the products with the lowest ids, with their ``position`` and ``name``."""

    def get_latest_names(entity: Entity) -> DataFrame:
        name_column = _NAME_COLUMNS[entity]
        return get_latest_rows(
            read_entity(entity), "id", [name_column]
        ).withColumnRenamed(name_column, "name")

    # Spark applies the rank limit in each partition first, so only the top rows of each are shuffled.
    position = row_number().over(Window.partitionBy("entity").orderBy("id"))
    ranked_df = union_entities(CATALOG_ENTITIES, get_latest_names).withColumn(
        "position", position
    )
    return ranked_df.where(col("position") <= page_size).select(
        "entity", "id", "position", "name"
    )
