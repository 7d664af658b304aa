"""The customer snapshot and the SCD Type 2 customer dimension built from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.dates import utc_date
from tillhouse.operators.history import HistoryRule
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.numbering import number_rows
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import Stage, materialize, staging_area
from tillhouse.storage.table import StoredTable

TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "gender",
    "age",
    "birth_date",
    "role",
)
CUSTOMER_HISTORY = HistoryRule("user_id", TRACKED_COLUMNS, close_missing=True)

FIRST_CUSTOMER_KEY = 1_000_001
END_OF_TIME = date(9999, 12, 31)

# The partition of the dimension that holds the current versions.
CURRENT_PARTITION = ("true",)


def snapshot_current_users(
    table: StoredTable, users: DataFrame, landing_date: str | None
) -> None:
    """Apply the users table to the snapshot. A late-arriving part completes the extract for ``landing_date``."""
    CUSTOMER_HISTORY.apply_current(
        table,
        get_latest_rows(users, "user_id", [*TRACKED_COLUMNS, "ingestion_ts"]),
        landing_date,
    )


def with_customer_keys(
    versions: DataFrame, start: int = FIRST_CUSTOMER_KEY, store: Stage = materialize
) -> DataFrame:
    """Assign consecutive surrogate keys, oldest version first, so that later versions never change earlier keys.

    Key assignment copies the rows through ``store``, so pass a staging area if they contain contact details (PII).
    """
    keyed_df = number_rows(
        versions, ["valid_from", "user_id"], "customer_key", start, store
    ).rows
    return keyed_df.select("customer_key", *versions.columns)


def _build_dimension_rows(history_df: DataFrame) -> DataFrame:
    return history_df.select(
        "user_id",
        "scd_id",
        "valid_from",
        coalesce(utc_date("valid_to"), lit(END_OF_TIME)).alias("valid_to"),
        col("valid_to").isNull().alias("is_current"),
        *TRACKED_COLUMNS,
    )


def customer_dimension_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the dimension table, partitioned so that lookups and merges touch only the current versions."""
    return StoredTable(spark, path, partition_by="is_current")


def rebuild_customer_dimension(table: StoredTable, history_df: DataFrame) -> None:
    with staging_area(table.spark) as stage:
        table.overwrite(
            with_customer_keys(_build_dimension_rows(history_df), store=stage)
        )


def merge_customer_dimension(table: StoredTable, history_df: DataFrame) -> None:
    """Insert new versions with new surrogate keys and close superseded ones. Existing keys are always preserved.

    After an extract is reprocessed, a version that was closed in error is reopened with its original key.
    A version created in error is closed on its start date rather than deleted, since facts may reference it.
    """
    if not table.exists():
        rebuild_customer_dimension(table, history_df)
        return
    table.compact()
    target_df = table.read()
    source_df = _build_dimension_rows(history_df)
    reopened_df = target_df.where("NOT is_current").join(
        source_df.where("is_current"), "scd_id", "left_semi"
    )
    max_key, partitions = run_concurrently(
        table.spark,
        lambda: target_df.agg(F.max("customer_key")).first()[0]
        or FIRST_CUSTOMER_KEY - 1,
        lambda: CURRENT_PARTITION if reopened_df.isEmpty() else table.partitions(),
    )
    affected_df = table.read_partitions(partitions)
    updated_df = affected_df.select("customer_key", "scd_id").join(source_df, "scd_id")
    expiry_columns = {"valid_to": utc_date("valid_from"), "is_current": lit(False)}
    retracted_df = affected_df.join(source_df, "scd_id", "left_anti").withColumns(
        expiry_columns
    )
    with staging_area(table.spark) as stage:
        inserted_df = with_customer_keys(
            source_df.join(target_df, "scd_id", "left_anti"), max_key + 1, stage
        )
        table.replace_partitions(
            updated_df.select(target_df.columns)
            .unionByName(retracted_df)
            .unionByName(inserted_df),
            partitions,
        )


def with_merge_action(dimension_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add ``action``: whether each row was 'inserted', 'closed', 'reopened' or 'kept' relative to ``previous_df``."""
    previous_flags = previous_df.selectExpr("customer_key", "is_current AS was_current")
    action = """CASE WHEN was_current IS NULL THEN 'inserted'
                     WHEN was_current AND NOT is_current THEN 'closed'
                     WHEN is_current AND NOT was_current THEN 'reopened'
                     ELSE 'kept' END AS action"""
    return dimension_df.join(previous_flags, "customer_key", "left").selectExpr(
        *dimension_df.columns, action
    )
