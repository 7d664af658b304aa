"""Jobs that each build one model from a folder of exports, writing to a new run folder.

Incremental jobs replay history by running once per entry in ``cutoffs``. Each run reads only the
rows ingested before its cutoff; the final cutoff, None, includes all rows.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, row_number

from tillhouse.functions.dates import timestamp_literal
from tillhouse.models.aggregates import (
    AGGREGATES,
    CATEGORY_SALES,
    DAILY_SALES,
    MEASURES,
    Aggregate,
    count_category_changes,
    category_sales_with_lines,
    changed_lines,
)
from tillhouse.models.customers import (
    CUSTOMER_HISTORY,
    TRACKED_COLUMNS,
    customer_dimension_table,
    merge_customer_dimension,
    rebuild_customer_dimension,
    with_merge_action,
)
from tillhouse.models.dimensions import (
    PRODUCT_HISTORY,
    current_categories,
    build_date_dimension,
    order_product_keys,
    build_product_dimension,
)
from tillhouse.models.facts import (
    FACT_COLUMNS,
    FactBuilder,
    FactTable,
    SalesFact,
    merge_above_high_water_mark,
    find_stale_partitions,
    rebuild_fact,
    restate_dimensions,
    rebuild_affected_orders,
    initialize_fact,
)
from tillhouse.models.orders import current_orders_table, merge_orders
from tillhouse.models.point_in_time import point_in_time_sales
from tillhouse.models.sales import (
    Deliveries,
    allocate_usd,
    categorised_sales,
    get_latest_lines,
    get_latest_orders,
    sales_lines,
    sales_since,
)
from tillhouse.models.staging import (
    STG_ORDER_ITEMS,
    STG_ORDERS,
    STG_PRODUCTS,
    STG_USERS,
    StagingView,
)
from tillhouse.operators.history import snapshot_table
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.stacking import union_with_label
from tillhouse.session import map_concurrently, create_local_df
from tillhouse.sources.exports import (
    JANUARY,
    THREE_RUN_CUTOFFS,
    TWO_RUN_CUTOFFS,
    Cutoff,
    Exports,
)
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.dated import PartitionGranularity
from tillhouse.storage.files import OwnedFolder
from tillhouse.storage.scratch import create_run_folder, staged, staging_area
from tillhouse.storage.table import StoredTable

# Silver views


def _publish(spark: SparkSession, data_dir: str, view: StagingView) -> DataFrame:
    catalog = Catalog.private_to(create_run_folder(spark, "staging"))
    return spark.table(view.publish(Exports(spark, data_dir), catalog))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver view of order headers.

    All records pass through unchanged, so the silver tests run against the data as ingested.
    """
    return _publish(spark, data_dir, STG_ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver view of order lines.

    All records pass through unchanged, so the silver tests run against the data as ingested.
    """
    return _publish(spark, data_dir, STG_ORDER_ITEMS)


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver view of users, excluding sensitive fields.

    The view exposes the latest extract. Credentials, bank data and addresses stay in bronze.
    """
    return _publish(spark, data_dir, STG_USERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver view of products.

    The view exposes the non-nested columns of the latest extract.
    """
    return _publish(spark, data_dir, STG_PRODUCTS)


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = THREE_RUN_CUTOFFS,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Maintain one current row per order by upserting each run's new records.

    Each row holds the order's latest values, its first status and the number of versions received.
    """
    exports = Exports(spark, data_dir)
    table = current_orders_table(
        spark, create_run_folder(spark, "orders") / "silver/orders_current", period
    )
    for start, end in zip((None, *cutoffs), cutoffs):
        batch = exports.before(end).orders
        merge_orders(
            table,
            (
                batch.where(col("ingestion_ts") >= timestamp_literal(start))
                if start
                else batch
            ),
        )
    return table.read().drop("first_seen_on")


# Snapshots and dimensions


def _snapshot_customers(run_folder: OwnedFolder, exports: Exports) -> DataFrame:
    snapshot = snapshot_table(run_folder.spark, run_folder / "snapshots/scd_customers")
    CUSTOMER_HISTORY.apply(snapshot, STG_USERS.history(exports))
    return snapshot.read()


def _merge_customers(run_folder: OwnedFolder, exports: Exports) -> DataFrame:
    dimension = customer_dimension_table(
        run_folder.spark, run_folder / "gold/dim_customers"
    )
    merge_customer_dimension(dimension, _snapshot_customers(run_folder, exports))
    return dimension.read()


def _write_dimension(name: str, df: DataFrame, *sort_by: str) -> DataFrame:
    spark = df.sparkSession
    table = StoredTable(
        spark, create_run_folder(spark, "dimension") / f"gold/{name}", sort_by=sort_by
    )
    table.overwrite(df)
    return table.read()


def scd_customers_snapshot(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Maintain the SCD Type 2 customer snapshot by applying each run's new extracts.

    Each extract overwrites the previous one in bronze, so the snapshot is the only record of earlier values.
    Returns one row per customer version.
    """
    run_folder = create_run_folder(spark, "snapshot")
    exports = Exports(spark, data_dir)
    snapshots = [
        _snapshot_customers(run_folder, exports.before(cutoff)) for cutoff in cutoffs
    ]
    return snapshots[-1].select(
        "user_id", "valid_from", "valid_to", "scd_id", *TRACKED_COLUMNS
    )


def scd_products_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 snapshot of product prices and categories, and number each product's versions.

    A product removed from the catalog keeps its open version, since historical sales still reference it.
    """
    snapshot = snapshot_table(
        spark, create_run_folder(spark, "snapshot") / "snapshots/scd_products"
    )
    PRODUCT_HISTORY.apply(snapshot, STG_PRODUCTS.history(Exports(spark, data_dir)))
    version = row_number().over(Window.partitionBy("product_id").orderBy("valid_from"))
    return snapshot.read().select(
        "product_id",
        "valid_from",
        "valid_to",
        version.alias("version_num"),
        *PRODUCT_HISTORY.tracked,
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between successive user extracts.

    Intended for consumers that need a CDC feed rather than full extracts. Each update lists its changed columns.
    """
    versions = CUSTOMER_HISTORY.versions(STG_USERS.history(Exports(spark, data_dir)))
    return CUSTOMER_HISTORY.changes(versions)


def dim_customers_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all user extracts and rebuild the customer dimension from the snapshot.

    Returns one row per version, with consecutive integer surrogate keys assigned in chronological order.
    """
    run_folder = create_run_folder(spark, "customers")
    dimension = customer_dimension_table(spark, run_folder / "gold/dim_customers")
    rebuild_customer_dimension(
        dimension, _snapshot_customers(run_folder, Exports(spark, data_dir))
    )
    return dimension.read()


def dim_customers_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Merge the customer dimension incrementally; ``action`` is each row's merge action in the last run.

    Facts reference ``customer_key``, so existing keys never change. Requires at least two runs.
    """
    run_folder = create_run_folder(spark, "customers")
    exports = Exports(spark, data_dir)
    *_, before, after = (
        _merge_customers(run_folder, exports.before(cutoff)) for cutoff in cutoffs
    )
    return with_merge_action(after, before)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from the latest extract.

    The surrogate key is a hash of the product ID, so it is stable across rebuilds.
    """
    return _write_dimension(
        "dim_products",
        build_product_dimension(STG_PRODUCTS.of(Exports(spark, data_dir))),
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension from the distinct order dates.

    Days without orders have no row. Weekday numbers start at 1 for Sunday.
    """
    return _write_dimension(
        "dim_date", build_date_dimension(Exports(spark, data_dir).orders), "date_day"
    )


def surrogate_keys_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a hashed surrogate key for each combination of order and product.

    A null key component is treated as a distinct value, so incomplete lines also get a key.
    """
    return order_product_keys(Exports(spark, data_dir).order_items)


# Sales fact table


def _fact_builder(run_folder: OwnedFolder, exports: Exports) -> SalesFact:
    return SalesFact(
        _merge_customers(run_folder, exports),
        build_product_dimension(STG_PRODUCTS.of(exports)),
    )


def fct_sales_full_refresh(
    spark: SparkSession,
    data_dir: str,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Rebuild the order-line fact table with its dimension keys and allocated USD amounts.

    Returns one row per line with a matching order, built from the line's latest record.
    """
    run_folder = create_run_folder(spark, "fact")
    exports = Exports(spark, data_dir)
    fact = FactTable(spark, run_folder / "gold/fct_sales", period)
    rebuild_fact(
        fact, exports.orders, exports.order_items, _fact_builder(run_folder, exports)
    )
    return fact.read().select(*FACT_COLUMNS)


def fct_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Load the fact table incrementally by upserting rows above the high-water mark.

    A line is merged only if both it and its order are new, so this misses rows that arrive in separate runs.
    """
    run_folder = create_run_folder(spark, "fact")
    exports = Exports(spark, data_dir)
    fact = FactTable(spark, run_folder / "gold/fct_sales", period)
    for run_exports in map(exports.before, cutoffs):
        merge_above_high_water_mark(
            fact,
            run_exports.orders,
            run_exports.order_items,
            _fact_builder(run_folder, run_exports),
        )
    excluded_columns = (
        "customer_key",
        "currency",
        "unit_price",
        "discount_pct",
        "final_price_local",
        "sale_date",
    )
    return fact.read().drop(*excluded_columns)


def _sales_with_last_run(
    cutoffs: Sequence[Cutoff], deliveries: Deliveries
) -> DataFrame:
    """Return sales lines with the number of the run that ingested their order's latest header or line record."""
    orders = deliveries.orders
    lines = deliveries.lines
    line_timestamps = lines.groupBy("order_id").agg(
        F.max("ingestion_ts").alias("line_ts")
    )
    headers = get_latest_orders(
        orders,
        "user_id",
        "order_date",
        "order_status",
        "total_amount_usd",
        "ingestion_ts",
    )
    latest_ts = greatest("ingestion_ts", "line_ts")
    last_run = sum(
        (
            (latest_ts >= timestamp_literal(cutoff)).cast("int")
            for cutoff in cutoffs
            if cutoff
        ),
        lit(1),
    )
    headers = headers.join(line_timestamps, "order_id").withColumn("last_run", last_run)
    latest_lines = get_latest_lines(lines, "product_id", "quantity", "final_price")
    return allocate_usd(headers, latest_lines, deliveries.huge_orders).selectExpr(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "order_date",
        "order_status",
        "quantity",
        "final_price AS final_price_local",
        "final_price_usd",
        "last_run",
        "sale_date",
    )


def fct_sales_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = THREE_RUN_CUTOFFS,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Load the fact table incrementally, handling late-arriving data by reprocessing only the affected orders.

    The result matches a full refresh. ``last_run`` is the run that ingested the order's latest record.
    """
    exports = Exports(spark, data_dir)
    fact = FactTable(spark, create_run_folder(spark, "fact") / "gold/fct_sales", period)
    for run_exports in map(exports.before, cutoffs):
        rebuild_affected_orders(
            fact,
            run_exports.orders,
            run_exports.order_items,
            partial(_sales_with_last_run, cutoffs),
        )
    return fact.read().drop("sale_date")


def fct_sales_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales line to the customer and product versions valid at order time.

    Intended for historical analysis, where the current role, category or price would be misleading.
    """
    exports = Exports(spark, data_dir)
    return point_in_time_sales(
        exports.orders,
        exports.order_items,
        STG_USERS.history(exports),
        STG_PRODUCTS.history(exports),
    )


# Aggregates


def _publish_aggregate(
    spark: SparkSession, aggregate: Aggregate, facts: DataFrame
) -> DataFrame:
    run_folder = create_run_folder(spark, "aggregate")
    table = StoredTable(
        spark, run_folder / f"gold/{aggregate.name}", sort_by=aggregate.keys
    )
    table.overwrite(aggregate.summarise(facts))
    return spark.table(aggregate.publish(table, Catalog.private_to(run_folder)))


def agg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily order, item and revenue totals, and publish them as the daily KPI view.

    All order statuses are included, and orders with a null date are grouped into a separate row.
    """
    return _publish_aggregate(
        spark, DAILY_SALES, sales_lines(Deliveries.in_bronze(Exports(spark, data_dir)))
    )


def agg_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales totals by day and category, and publish them as the category performance view.

    Lines without a known category are grouped under 'Unknown', so category totals add up to daily revenue.
    """
    exports = Exports(spark, data_dir)
    return _publish_aggregate(
        spark,
        CATEGORY_SALES,
        categorised_sales(Deliveries.in_bronze(exports), current_categories(exports)),
    )


def _refresh_trailing(
    spark: SparkSession,
    aggregate: Aggregate,
    runs: Sequence[tuple[Exports, FactBuilder]],
) -> DataFrame:
    """Merge a trailing window into the aggregate once per run, using facts built from that run's exports."""
    table = StoredTable(
        spark,
        create_run_folder(spark, "aggregate") / f"gold/{aggregate.name}",
        sort_by=aggregate.keys,
    )
    for run_number, (run_exports, build_facts) in enumerate(runs, start=1):
        flagged_aggregate = aggregate.stamped(refreshed=run_number == len(runs))
        with staging_area(spark) as stage:
            flagged_aggregate.merge_trailing_days(
                table, partial(sales_since, build_facts, run_exports, stage)
            )
    return table.read().select(*aggregate.keys, *MEASURES, "refreshed")


def agg_daily_sales_trailing(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Refresh the daily aggregate over a trailing window; ``refreshed`` flags rows written by the last run.

    The window starts one day before the latest stored date. Older rows are left unchanged, even if stale.
    """
    exports = Exports(spark, data_dir)
    return _refresh_trailing(
        spark,
        DAILY_SALES,
        [(exports.before(cutoff), sales_lines) for cutoff in cutoffs],
    )


def agg_sales_by_category_trailing(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS
) -> DataFrame:
    """Refresh the category aggregate over a trailing window, merging on day and category.

    The merge never deletes rows, so a group that no longer has any lines keeps its previous values.
    """
    exports_per_run = map(Exports(spark, data_dir).before, cutoffs)
    runs = [
        (exports, partial(categorised_sales, categories=current_categories(exports)))
        for exports in exports_per_run
    ]
    return _refresh_trailing(spark, CATEGORY_SALES, runs)


def _dated_sales(deliveries: Deliveries) -> DataFrame:
    dated_lines = sales_lines(deliveries).where("sale_date IS NOT NULL")
    return dated_lines.select(
        "order_item_id", "order_id", "quantity", "final_price_usd", "sale_date"
    )


def agg_affected_days_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = TWO_RUN_CUTOFFS,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Write the daily aggregate partitioned by date, then overwrite only the partitions whose lines changed.

    Unlike a trailing window, this handles arbitrarily late corrections. ``changed_lines`` is the number of lines
    changed by the last run for each day.
    """
    run_folder = create_run_folder(spark, "aggregate")
    initial_exports, *later_exports = map(Exports(spark, data_dir).before, cutoffs)
    fact = FactTable(spark, run_folder / "gold/fct_sales", period)
    table = StoredTable(
        spark, run_folder / "gold/agg_daily_sales", partition_by="sale_date"
    )

    initialize_fact(
        fact, initial_exports.orders, initial_exports.order_items, _dated_sales
    )
    DAILY_SALES.rebuild(table, fact)
    change_counts = {}
    for run_exports in later_exports:
        rebuild_affected_orders(
            fact, run_exports.orders, run_exports.order_items, _dated_sales
        )
        change_counts = changed_lines(fact, since=table.state["fact_version"])
        DAILY_SALES.replace_changed_days(table, fact, change_counts)

    count_rows = (
        (date.fromisoformat(day), count) for day, count in change_counts.items()
    )
    counts_df = create_local_df(spark, count_rows, "sale_date date, changed_lines long")
    daily_sales = table.read().select("sale_date", *MEASURES)
    return daily_sales.join(counts_df, "sale_date", "left").fillna({"changed_lines": 0})


def fct_sales_recategorised(
    spark: SparkSession,
    data_dir: str,
    catalog_before: Cutoff = JANUARY,
    period: PartitionGranularity = PartitionGranularity.DAY,
) -> DataFrame:
    """Build the fact table with an earlier product catalog, then restate it with the latest categories.

    Source sales are not re-read, and only days with a changed product are rewritten and re-aggregated. Returns the
    category aggregate, which matches a full refresh, with counts of the lines moved into and out of each group.
    """
    run_folder = create_run_folder(spark, "recategorised")
    exports = Exports(spark, data_dir)
    previous_builder, latest_builder = (
        SalesFact.without_customers(
            build_product_dimension(STG_PRODUCTS.of(catalog_exports))
        )
        for catalog_exports in (exports.before(catalog_before), exports)
    )
    aggregate = replace(CATEGORY_SALES, summarise=category_sales_with_lines)
    fact = FactTable(spark, run_folder / "gold/fct_sales", period)
    table = StoredTable(
        spark, run_folder / f"gold/{aggregate.name}", sort_by=aggregate.keys
    )

    rebuild_fact(fact, exports.orders, exports.order_items, previous_builder)
    aggregate.rebuild(table, fact)
    initial_version = fact.version
    restate_dimensions(
        fact,
        latest_builder,
        find_stale_partitions(fact, latest_builder, previous_builder),
    )
    aggregate.replace_changed_days(table, fact)

    category_changes = count_category_changes(fact, since=initial_version)
    return null_safe_join(
        table.read(), category_changes, aggregate.keys, "left"
    ).fillna({"lines_in": 0, "lines_out": 0})


def gold_ordered_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and both aggregates as sorted files, and return each row with its file position.

    Rows are sorted by ascending date (nulls first), then category, so a dashboard's date filter skips most of a file.
    Each task sorts its own file; there is no global sort.
    """
    run_folder = create_run_folder(spark, "gold")
    exports = Exports(spark, data_dir)

    def write_sorted(name: str, df: DataFrame, sort_by: Sequence[str]) -> DataFrame:
        table = StoredTable(spark, run_folder / f"gold/{name}", sort_by=sort_by)
        table.overwrite(df)
        return table.read_with_places()

    sales = categorised_sales(
        Deliveries.in_bronze(exports), current_categories(exports)
    )
    with staged(
        sales.select("sale_date", "category", "order_id", "quantity", "final_price_usd")
    ) as facts:
        models = [("dim_date", build_date_dimension(exports.orders), ["date_day"])]
        models += [
            (agg.name, agg.summarise(facts).select(*agg.keys, *MEASURES), agg.keys)
            for agg in AGGREGATES
        ]
        tables = dict(
            map_concurrently(
                spark, lambda model: (model[0], write_sorted(*model)), models
            )
        )
    tables["dim_date"] = tables["dim_date"].withColumnRenamed("date_day", "sale_date")
    combined = union_with_label(tables, "table_name", allow_missing=True)
    return combined.select(
        "table_name", "sale_date", "category", *MEASURES, "file_name", "file_row"
    )
