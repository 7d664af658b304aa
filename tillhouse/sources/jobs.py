"""Landing and bronze jobs. Each job reads a folder of exports and runs in a new run folder."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import from_cents, sum_or_zero, to_cents
from tillhouse.operators.skew import repartition_for_parallelism
from tillhouse.operators.stacking import union_with_label
from tillhouse.session import map_concurrently
from tillhouse.sources.autodetect import load_autodetected, profile_columns
from tillhouse.sources.bronze import BronzeStore, deduplicate_days
from tillhouse.sources.documents import land_documents
from tillhouse.sources.entities import (
    CATALOG_ENTITIES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SALES_ENTITIES,
    USERS,
    Entity,
)
from tillhouse.sources.exports import Exports
from tillhouse.sources.inference import detect_schema_drift
from tillhouse.sources.json_forms import bad_lines, parse_lines, with_declared_fields
from tillhouse.sources.landing import Feed, LandingZone
from tillhouse.sources.listings import (
    PAGE_SIZE,
    RowsOf,
    list_catalog_records,
    get_first_pages,
    union_entities,
    list_sales_records,
)
from tillhouse.sources.retention import apply_retention
from tillhouse.storage.files import OwnedFolder
from tillhouse.storage.loads import ROWS_PER_FILE, LoadPartitionedTable
from tillhouse.storage.scratch import create_run_folder, save
from tillhouse.storage.table import StoredTable, collect_partition_values, in_partitions

LANDING_TIME = datetime(2026, 2, 11, 2, tzinfo=UTC)
RETENTION_DAY = date(2026, 3, 6)
REPAIR_FROM = date(2025, 11, 1)
REPAIR_THROUGH = date(2025, 11, 30)


def _get_entity_rows(entity: Entity, archive_df: DataFrame) -> DataFrame:
    """Filter an archive to one entity and repartition it for parallel parsing."""
    return repartition_for_parallelism(archive_df.where(col("entity") == entity.name))


def _restore_landing(
    run_folder: OwnedFolder, data_dir: str, feeds: Iterable[Feed]
) -> LandingZone:
    return LandingZone(run_folder.spark, run_folder / "landing").restore(
        Exports(run_folder.spark, data_dir).landing_lines, feeds
    )


# Landing


def _land_fetched_documents(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity], run_time: datetime
) -> RowsOf:
    """Write fetched documents to the landing zone and return a function that reads an entity back."""
    run_folder = create_run_folder(spark, "landing")
    zone = LandingZone(spark, run_folder / "landing")
    documents_df = Exports(spark, data_dir).source_documents

    def land_entity(entity: Entity) -> None:
        land_documents(
            _get_entity_rows(entity, documents_df),
            entity,
            zone,
            run_folder.path,
            run_time,
        )

    map_concurrently(spark, land_entity, entities)
    return lambda entity: with_declared_fields(
        zone.read(entity).where("line <> ''"), entity
    )


def land_catalog_pages(
    spark: SparkSession, data_dir: str, run_time: datetime = LANDING_TIME
) -> DataFrame:
    """Land fetched user and product pages as JSON lines with audit fields, and read the records back.

    A page that is truncated or has no record array is quarantined in full. Duplicates are preserved.
    """
    return list_catalog_records(
        _land_fetched_documents(spark, data_dir, CATALOG_ENTITIES, run_time),
        "source",
        "ingestion_ts",
    )


def land_sales_exports(
    spark: SparkSession, data_dir: str, run_time: datetime = LANDING_TIME
) -> DataFrame:
    """Land order and order item exports as JSON lines with audit fields, and read the records back.

    An export that is not a single complete JSON array is quarantined in full, so no order is partially landed.
    """
    return list_sales_records(
        _land_fetched_documents(spark, data_dir, SALES_ENTITIES, run_time),
        "source",
        "ingestion_ts",
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed lines by entity and day, with a rejection reason for each.

    The raw text is preserved so that the feed owner can inspect and resend it.
    """
    lines_df = Exports(spark, data_dir).landing_lines
    quarantine_tables = BronzeStore(
        spark, create_run_folder(spark, "quarantine").path
    ).quarantine

    def quarantine_invalid_lines(entity: Entity) -> None:
        quarantine_tables[entity].overwrite(
            bad_lines(parse_lines(_get_entity_rows(entity, lines_df), entity))
        )

    map_concurrently(spark, quarantine_invalid_lines, ENTITIES)
    rejected_df = union_entities(
        ENTITIES, lambda entity: quarantine_tables[entity].read()
    )
    return rejected_df.select("line_id", "entity", "dt", "reason", "line")


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the top-level fields of each landed day and flag those missing from the declared schema.

    Returns one row per entity, day and field, as an early warning of schema drift (new fields or changed types).
    """
    return detect_schema_drift(
        repartition_for_parallelism(Exports(spark, data_dir).landing_lines), ENTITIES
    )


def landing_retention(
    spark: SparkSession, data_dir: str, as_of: date = RETENTION_DAY
) -> DataFrame:
    """Restore the landing zone, delete expired day partitions, and report which were deleted or kept.

    Returns one row per entity and day. Age is relative to ``as_of``, never the system clock.
    """
    run_folder = create_run_folder(spark, "retention")
    feeds = (
        collect_partition_values(Exports(spark, data_dir).landing_lines, "entity")
        or ENTITIES
    )
    return apply_retention(
        _restore_landing(run_folder, data_dir, feeds), feeds, as_of, run_folder.remove
    )


# Bronze


def _oldest_day(zone: LandingZone) -> date | None:
    return min(
        (day for entity in ENTITIES for day in zone.day_folders(entity)), default=None
    )


def bronze_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed days into empty bronze tables and report line counts per day.

    The load stops after the oldest day, and a second loader resumes from the persisted state. Each line
    is counted as blank, good or bad; ``rows_in_table`` is the table's row count just after that day.
    """
    run_folder = create_run_folder(spark, "ingest")
    zone = _restore_landing(run_folder, data_dir, ENTITIES)
    BronzeStore(spark, run_folder.path).load_all(zone, through=_oldest_day(zone))
    return BronzeStore(spark, run_folder.path).load_all(zone).load_log()


def _load_onto_history(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    run_folder = create_run_folder(spark, "ingest")
    store = BronzeStore(spark, run_folder.path).adopt(data_dir, [entity])
    store.load(_restore_landing(run_folder, data_dir, [entity]), entity)
    return store.table(entity).select(entity.columns)


def bronze_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed order files to the existing orders and return the full table.

    Rows are never deduplicated or updated, so bronze preserves the data as delivered.
    """
    return _load_onto_history(spark, data_dir, ORDERS)


def bronze_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed order item files to the existing order items and return the full table.

    Rows are never deduplicated or updated, so bronze preserves the data as delivered.
    """
    return _load_onto_history(spark, data_dir, ORDER_ITEMS)


def bronze_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the users table with the latest landed extract and return selected top-level and nested fields.

    All columns are stored. A day with no valid lines leaves the table unchanged.
    """
    return _load_onto_history(spark, data_dir, USERS).selectExpr(
        "id",
        "firstname AS first_name",
        "email",
        "age",
        "birthdate AS birth_date",
        "address.city AS city",
        "address.postalcode AS postal_code",
        "company.address.coordinates.lat AS company_lat",
        "hair.color AS hair_color",
        "ingestion_ts",
    )


def bronze_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the products table with the latest landed extract and summarize its array and struct fields.

    All columns are stored. A day with no valid lines leaves the table unchanged.
    """
    return _load_onto_history(spark, data_dir, PRODUCTS).selectExpr(
        "id",
        "title",
        "category",
        "price",
        "tags",
        "array_size(reviews) AS review_count",
        "array_max(reviews.date) AS last_review_at",
        "dimensions.width AS width",
        "meta.barcode AS barcode",
        "ingestion_ts",
    )


def bronze_load_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files with inferred schemas and return one profile row per entity and stored column.

    The oldest day is loaded first, and later days extend its schema. Unlike loading with a declared
    schema, this preserves undeclared fields. Lines with a type mismatch are quarantined.
    """
    run_folder = create_run_folder(spark, "autodetect")
    zone = _restore_landing(run_folder, data_dir, ENTITIES)
    oldest_day = _oldest_day(zone)
    tables = {
        entity: StoredTable(spark, run_folder / f"bronze/{entity.name}", "dt")
        for entity in ENTITIES
    }

    def load_entity(entity: Entity) -> None:
        quarantine_table = StoredTable(
            spark, run_folder / f"quarantine/{entity.name}", partition_by="dt"
        )
        load_autodetected(
            zone, entity, tables[entity], quarantine_table, through=oldest_day
        )
        load_autodetected(zone, entity, tables[entity], quarantine_table)

    map_concurrently(spark, load_entity, ENTITIES)
    return union_entities(ENTITIES, lambda entity: profile_columns(tables[entity]))


def bronze_day_rewrite(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPAIR_FROM,
    last_day: date = REPAIR_THROUGH,
) -> DataFrame:
    """Partition order items by load day, deduplicate a date range, and report daily row counts before and after.

    Only exact duplicates are removed. Files outside the date range are not touched.
    """
    table = StoredTable(
        spark, create_run_folder(spark, "repair") / "order_items", partition_by="dt"
    )
    table.overwrite(
        Exports(spark, data_dir).order_items.withColumn("dt", utc_date("ingestion_ts"))
    )
    before_df = table.read()
    days = [
        (first_day + timedelta(offset)).isoformat()
        for offset in range((last_day - first_day).days + 1)
    ]
    deduplicate_days(table, days)

    snapshots_df = union_with_label(
        {"before": before_df.select("dt"), "after": table.read().select("dt")}, "moment"
    )
    count_cols = (
        count_if(col("moment") == label).alias(f"rows_{label}")
        for label in ("before", "after")
    )
    return (
        snapshots_df.groupBy("dt")
        .agg(*count_cols)
        .withColumn("rewritten", in_partitions("dt", days))
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Partition order items by load, compact each month's small files, and delete the replaced files.

    All rows are preserved, including duplicates. Returns one summary row per month of the compacted table,
    with file counts before and after.
    """
    run_folder = create_run_folder(spark, "compaction")
    table = LoadPartitionedTable(spark, run_folder / "bronze/order_items")
    table.append(Exports(spark, data_dir).order_items)
    files_before_df = save(
        table.data_files().groupBy("year_month").agg(count("*").alias("files_before")),
        run_folder / "files",
    )
    table.merge_small_files(rows_per_file)
    map_concurrently(spark, run_folder.remove, table.unreferenced_folders())

    files_after_df = (
        table.data_files().groupBy("year_month").agg(count("*").alias("files_after"))
    )
    by_month = table.read().groupBy(table.month)
    # Aggregate separately: two distinct counts in one aggregation would shuffle every row several times.
    item_counts_df = by_month.agg(
        count_distinct("order_item_id").alias("distinct_lines")
    )
    totals_df = by_month.agg(
        count_distinct("ingestion_ts").alias("loads"),
        count("*").alias("row_count"),
        from_cents(sum_or_zero(to_cents("final_price"))).alias("total_amount"),
    )
    summary_df = (
        totals_df.join(item_counts_df, "year_month")
        .join(files_before_df, "year_month")
        .join(files_after_df, "year_month")
    )
    return summary_df.select(
        "year_month",
        "loads",
        "row_count",
        "distinct_lines",
        "total_amount",
        "files_before",
        "files_after",
    )


def source_first_page(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of users and of products: the lowest ids from the latest extracts.

    Provides a small, deterministic sample for testing a feed.
    """
    return get_first_pages(Exports(spark, data_dir).table, size)
