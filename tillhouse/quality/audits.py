"""Audits that identify the keys, rows and dates behind test failures and reconciliation differences."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    max_by,
    timestamp_micros,
    when,
)

from tillhouse.functions.dates import to_micros, micros_between, utc_date
from tillhouse.functions.money import from_cents, sum_or_zero, to_cents
from tillhouse.models.aggregates import TRAILING_DAYS
from tillhouse.models.sales import (
    Deliveries,
    get_latest_lines,
    get_latest_orders,
    sales_lines,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.stacking import union_with_label
from tillhouse.quality.suites import INVALID_QUANTITY_CONDITION, ORDER_STATUSES

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)

# Sales are loaded the following night, then reprocessed while they remain in the lookback window.
COVERED_LAG_DAYS = 1 + TRAILING_DAYS


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, classified as 'repeated' within one load, 'resent' across loads, or 'both'."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("row_count"),
        count_distinct("ingestion_ts").alias("deliveries"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )
    return key_stats.where("row_count > 1").selectExpr(
        f"CAST({key} AS string) AS key_value",
        *key_stats.columns[1:],
        "CASE deliveries WHEN 1 THEN 'repeated' WHEN row_count THEN 'resent' ELSE 'both' END AS kind",
    )


def find_orphan_values(
    child: DataFrame,
    parent: DataFrame,
    column: str,
    parent_history: DataFrame | None = None,
) -> DataFrame:
    """Return non-null foreign keys with no parent row, flagging those found in ``parent_history``.

    All inputs are counted in one aggregation, so skewed keys and duplicate parent rows need no special handling.
    """
    dfs_by_role = {"child": child, "parent": parent, "earlier": parent_history}
    values = union_with_label(
        {role: df.select(column) for role, df in dfs_by_role.items() if df is not None},
        "role",
    )
    role = col("role")
    value_stats = (
        values.dropna()
        .groupBy(column)
        .agg(
            count_if(role == "child").alias("row_count"),
            bool_or(role == "parent").alias("resolves"),
            bool_or(role == "earlier").alias("known_earlier"),
        )
    )
    return value_stats.where("row_count > 0 AND NOT resolves").selectExpr(
        f"'{column}' AS column_name",
        f"CAST({column} AS string) AS missing_value",
        "row_count",
        "known_earlier",
    )


def find_non_positive_amounts(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    return df.where(col(amount_col) <= 0).selectExpr(
        f"{key} AS key", f"{amount_col} AS amount"
    )


def fact_violations(
    orders: DataFrame, lines: DataFrame, user_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Return the sales lines that fail a row-level gold test, each with all the rules it violates."""

    def flag_matches(df: DataFrame, lookup_df: DataFrame, flag_col: str) -> DataFrame:
        return skew_join(
            df,
            lookup_df.distinct().withColumn(flag_col, lit(True)),
            lookup_df.columns,
            "left",
        )

    headers = flag_matches(
        get_latest_orders(orders, "user_id", "order_status"), user_ids, "user_known"
    )
    facts = skew_join(
        get_latest_lines(lines, "product_id", "quantity"), headers, "order_id"
    )
    facts = flag_matches(facts, product_ids, "product_known")
    conditions = {
        "bad_quantity": expr(INVALID_QUANTITY_CONDITION),
        "bad_status": ~col("order_status").isin(*ORDER_STATUSES),
        "null_product": expr("product_id IS NULL"),
        "null_user": expr("user_id IS NULL"),
        "unknown_product": expr("product_id IS NOT NULL AND product_known IS NULL"),
        "unknown_user": expr("user_id IS NOT NULL AND user_known IS NULL"),
    }
    violations = array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )
    return facts.where(reduce(or_, conditions.values())).select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "quantity",
        "order_status",
        violations.alias("violations"),
    )


def freshness(
    sources: dict[str, DataFrame],
    first_check: datetime,
    checks: int = 1,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return each source's freshness status at each scheduled check: 'pass', 'warn' or 'error'.

    Each load is assigned to the first check at or after its ingestion time, so the sources are scanned
    once regardless of the number of checks, and the window runs over one row per check.
    """
    spark = next(iter(sources.values())).sparkSession
    start_us = to_micros(first_check)
    interval_us = to_micros(interval)
    check_index_sql = f"greatest((unix_micros(ingestion_ts) - {start_us}L + {interval_us - 1}L) div {interval_us}L, 0L)"
    schedule = spark.range(checks).selectExpr(
        "id AS check", "CAST(NULL AS timestamp) AS ingestion_ts"
    )
    loads = {
        name: df.selectExpr(f"{check_index_sql} AS check", "ingestion_ts").union(
            schedule
        )
        for name, df in sources.items()
    }
    loads_by_check = (
        union_with_label(loads, "table_name")
        .where(col("check") < checks)
        .groupBy("table_name", "check")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("check")
    latest_loads = loads_by_check.agg(F.max("ingestion_ts").alias("newest")).select(
        "table_name",
        timestamp_micros(col("check") * interval_us + start_us).alias("checked_at"),
        F.max("newest").over(cumulative_window).alias("max_loaded_at"),
    )
    age_us = micros_between("max_loaded_at", "checked_at")
    status = when(age_us <= to_micros(WARN_AFTER), "pass").when(
        age_us <= to_micros(ERROR_AFTER), "warn"
    )
    return latest_loads.withColumns(
        {
            "age_hours": age_us / to_micros(timedelta(hours=1)),
            "status": status.otherwise("error"),
        }
    )


def _latest_with_first_arrival(
    df: DataFrame, key: str, column: str, arrival_col: str
) -> DataFrame:
    """Return the latest value of ``column`` and the first ingestion date for each key."""
    return df.groupBy(key).agg(
        max_by(column, "ingestion_ts").alias(column),
        utc_date(F.min("ingestion_ts")).alias(arrival_col),
    )


def count_late_arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines per sale date that a high-water-mark load or a lookback refresh would miss."""
    headers = _latest_with_first_arrival(
        orders, "order_id", "order_date", "order_arrival"
    ).dropna()
    facts = skew_join(
        _latest_with_first_arrival(lines, "order_item_id", "order_id", "line_arrival"),
        headers,
        "order_id",
    )
    facts = facts.withColumn("sale_date", utc_date("order_date"))
    line_arrival = col("line_arrival")
    order_arrival = col("order_arrival")
    lag_days = datediff(greatest(line_arrival, order_arrival), "sale_date")
    return facts.groupBy("sale_date").agg(
        count("*").alias("total_lines"),
        count_if(line_arrival > order_arrival).alias("line_late"),
        count_if(line_arrival < order_arrival).alias("order_late"),
        count_if(lag_days > COVERED_LAG_DAYS).alias("beyond_window"),
        F.max(lag_days).alias("max_lag_days"),
    )


def find_allocation_residuals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose allocations do not sum to the booked USD total, with cause 'rounding' or 'no_basis'."""
    facts = sales_lines(Deliveries.of(orders, lines), (), ()).where(
        "total_amount_usd IS NOT NULL"
    )
    totals = facts.groupBy("order_id", "total_amount_usd", "line_total_cents").agg(
        count("*").alias("line_count"),
        sum_or_zero(to_cents("final_price_usd")).alias("allocated"),
    )
    residual = to_cents("total_amount_usd") - col("allocated")
    return totals.where(residual != 0).select(
        "order_id",
        "line_count",
        "total_amount_usd",
        from_cents("allocated").alias("allocated_usd"),
        from_cents(residual).alias("residual_usd"),
        when(col("line_total_cents") != 0, "rounding")
        .otherwise("no_basis")
        .alias("cause"),
    )


def find_aggregate_drift(
    stored_df: DataFrame, rebuilt_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare a stored sales aggregate with a rebuilt one and return the differences by group.

    ``kind`` is 'missing' for a group found only in the rebuild, 'obsolete' for one found only in the
    stored table, and 'stale' otherwise. A negative amount means that the stored value is overstated.
    """
    is_rebuilt = col("side") == "rebuilt"
    sign = when(is_rebuilt, 1).otherwise(-1)
    diff_df = (
        union_with_label({"stored": stored_df, "rebuilt": rebuilt_df}, "side")
        .groupBy(*keys)
        .agg(
            when(bool_and(is_rebuilt), "missing")
            .when(count("*") == 1, "obsolete")
            .otherwise("stale")
            .alias("kind"),
            F.sum(sign * col("total_orders")).alias("missing_orders"),
            sum_or_zero(sign * col("total_items")).alias("missing_items"),
            from_cents(sum_or_zero(sign * to_cents("total_amount_usd"))).alias(
                "missing_usd"
            ),
        )
    )
    return diff_df.where(
        "missing_orders <> 0 OR missing_items <> 0 OR missing_usd <> 0"
    )
