"""Test that the code paths for very large tables match the reference SQL.

Size thresholds are lowered so that a few hundred rows trigger compaction, saturated Bloom filters,
shuffle joins and hot-key handling for very large orders.
"""

from functools import partial

import pytest

from tests.support.churn import INGESTION_TIMES, generate_change_history
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import at, write_exports
from tests.support.statements import REFERENCE_SQL_BY_JOB
from tillhouse.models import jobs as models
from tillhouse.models.duckdb_sql import CATEGORY_SALES
from tillhouse.operators.bloom import possibly_among
from tillhouse.operators.skew import hot_keys
from tillhouse.plans import jobs as plans
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import default_settings
from tillhouse.sources.exports import Exports
from tillhouse.streaming import jobs as streaming

JOBS = [
    plans.medallion_incremental_run,
    streaming.stream_fct_sales_upsert,
    streaming.stream_daily_sales,
    streaming.stream_order_status_changes,
    streaming.stream_order_line_join,
    models.fct_sales_incremental,
    models.fct_sales_late_arrivals,
    models.agg_affected_days_refresh,
    models.agg_sales_by_category_trailing,
    models.orders_upsert,
]


@pytest.fixture(scope="module")
def exports_dir(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch, default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr("tillhouse.operators.bloom.BROADCAST_BYTES", 0)
        patch.setattr("tillhouse.operators.skew.BYTES_PER_SCAN_TASK", 0)
        patch.setattr("tillhouse.models.sales.hot_keys", partial(hot_keys, min_rows=8))
        patch.setattr("tillhouse.storage.table.FOLDERS_PER_MERGE", 2)
        patch.setattr("tillhouse.operators.latest.MAX_SPANS", 2)
        patch.setattr(
            "tillhouse.operators.bloom.possibly_among", partial(possibly_among, words=4)
        )
        yield write_exports(
            tmp_path_factory.mktemp("churn"), **generate_change_history(seed=1)
        )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(job, job_rows, exports_dir):
    assert_same_rows(job_rows(job), run_sql(REFERENCE_SQL_BY_JOB[job], exports_dir))


def test_lossless_runs_handle_moved_lines_and_category_changes(
    spark, exports_dir, tmp_path
):
    for run_index, cutoff in enumerate(
        [at(INGESTION_TIMES[2]), at(INGESTION_TIMES[-1]), None]
    ):
        warehouse = Warehouse(Exports(spark, exports_dir, cutoff), str(tmp_path))
        warehouse.run(f"night-{run_index}", test=False)
    assert "2025-11-25" in warehouse.tables["fct_sales"].partitions()
    assert_same_rows(
        warehouse.read("agg_sales_by_category"), run_sql(CATEGORY_SALES, exports_dir)
    )
