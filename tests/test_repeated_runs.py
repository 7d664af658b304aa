"""Tests that incremental loads are idempotent when rerun on already processed rows."""

from functools import partial

import pytest

from tests.support.churn import generate_change_history
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import create_entity_df, order, write_exports
from tests.support.statements import REFERENCE_SQL_BY_JOB
from tillhouse.models import jobs as models
from tillhouse.models.duckdb_sql import CURRENT_ORDERS
from tillhouse.models.orders import current_orders_table, merge_orders
from tillhouse.models.staging import STG_ORDERS
from tillhouse.sources.entities import ORDERS
from tillhouse.sources.exports import (
    JANUARY,
    THREE_RUN_CUTOFFS,
    TWO_RUN_CUTOFFS,
    Exports,
)
from tillhouse.storage.catalog import Catalog

# These columns describe the most recent run, so they differ when that run is a no-op.
RUN_METADATA_COLUMNS = {"action", "refreshed", "changed_lines"}

RUNS = {
    models.fct_sales_incremental: TWO_RUN_CUTOFFS,
    models.fct_sales_late_arrivals: THREE_RUN_CUTOFFS,
    models.agg_affected_days_refresh: TWO_RUN_CUTOFFS,
    models.agg_daily_sales_trailing: TWO_RUN_CUTOFFS,
    models.agg_sales_by_category_trailing: TWO_RUN_CUTOFFS,
    models.dim_customers_incremental: TWO_RUN_CUTOFFS,
}


@pytest.fixture(scope="module")
def exports_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("churn"), **generate_change_history(seed=2)
    )


def drop_run_metadata(rows):
    return [
        {
            column: value
            for column, value in row.items()
            if column not in RUN_METADATA_COLUMNS
        }
        for row in rows
    ]


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(partial(job, cutoffs=(*cutoffs, None)), id=job.__name__)
        for job, cutoffs in RUNS.items()
    ],
)
def test_incremental_job_is_idempotent(job, job_rows, exports_dir):
    assert_same_rows(
        drop_run_metadata(job_rows(job)),
        drop_run_metadata(run_sql(REFERENCE_SQL_BY_JOB[job.func], exports_dir)),
    )


def test_merge_orders_handles_repeated_and_overlapping_batches(
    spark, exports_dir, tmp_path
):
    exports = Exports(spark, exports_dir)
    table = current_orders_table(spark, str(tmp_path))
    for cutoff in (JANUARY, JANUARY, None):
        merge_orders(table, exports.before(cutoff).orders)
    assert_same_rows(
        table.read().drop("first_seen_on"), run_sql(CURRENT_ORDERS, exports_dir)
    )


def test_silver_view_includes_rows_appended_after_publish(spark, tmp_path):
    def append_order(order_id):
        df = create_entity_df(
            spark, ORDERS, [order(order_id, "2025-08-02", "2025-08-01")]
        )
        df.write.mode("append").parquet(f"{tmp_path}/raw_orders.parquet")

    append_order("first")
    view_name = STG_ORDERS.publish(
        Exports(spark, str(tmp_path)), Catalog(spark, str(tmp_path), prefix="appended_")
    )
    append_order("second")
    assert spark.table(view_name).count() == 2
