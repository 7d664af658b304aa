"""Test correctness and partition balance under data skew, with a third of the rows on one key."""

from functools import partial

import pytest

from tests.support.compare import assert_same_rows, to_dict_by_key
from tillhouse.learning.recommendations import recommend
from tillhouse.models.aggregates import daily_sales
from tillhouse.models.sales import (
    Deliveries,
    allocate_usd,
    get_lines_for_orders,
    sales_lines,
)
from tillhouse.operators.bloom import possibly_among
from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.skew import hot_keys, repartition_for_parallelism
from tillhouse.session import default_settings
from tillhouse.sources.exports import JANUARY, Exports

ROW_COUNT = 120_000

# Force shuffle joins and trigger AQE skew handling on just a few megabytes of data.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with default_settings(spark, SKEW_JOIN_CONF):
        yield


@pytest.fixture
def lines(spark):
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "md5(CAST(id AS string)) AS order_item_id",
        "CAST(if(id % 3 = 0, 0, id div 5) AS string) AS order_id",
        "id % 977 / 100 AS final_price",
    )


@pytest.fixture
def headers(spark):
    return spark.range(ROW_COUNT // 5).selectExpr(
        "CAST(id AS string) AS order_id", "98765.43D - id AS total_amount_usd"
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_returns_only_skewed_non_null_keys(lines):
    assert hot_keys(lines, "order_id") == ["0"]
    assert (
        hot_keys(lines.selectExpr("nullif(order_id, '0') AS order_id"), "order_id")
        == []
    )


def test_allocate_usd_matches_with_and_without_hot_key_handling(headers, lines):
    assert_same_rows(
        allocate_usd(headers, lines, ["0", "7", "unknown"]),
        allocate_usd(headers, lines, []),
    )


def test_allocate_usd_distributes_hot_key_across_partitions(headers, lines):
    allocated_df = allocate_usd(headers, lines, hot_keys(lines, "order_id"))
    assert get_max_partition_fraction(allocated_df.where("final_price_usd >= 0")) < 0.2


def test_skew_join_splits_hot_key_when_joining_an_aggregate(lines, capsys):
    joined_df = skew_join(lines, lines.groupBy("order_id").count(), "order_id")
    assert len(joined_df.collect()) == ROW_COUNT
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_daily_sales_shuffles_lines_twice_with_pushdown_and_column_pruning(
    spark, awkward_dir, capsys
):
    exports = Exports(spark, awkward_dir).before(JANUARY)
    plan = get_query_plan(
        daily_sales(sales_lines(Deliveries.in_bronze(exports))), capsys
    )
    shuffle_keys = [
        part.partition("#")[0]
        for part in plan.split("Arguments: hashpartitioning(")[1:]
    ]
    assert sorted(shuffle_keys) == [
        "order_id",
        "order_id",
        "order_item_id",
        "sale_date",
    ]
    assert "LessThan(ingestion_ts" in plan
    assert "unit_price" not in plan


@pytest.mark.parametrize("size", [10, 10**12])
def test_get_latest_rows_deduplicates_before_shuffle_at_any_size(spark, capsys, size):
    df = spark.range(size).selectExpr(
        "id % 3 AS key", "timestamp_micros(id) AS ingestion_ts"
    )
    plan = get_query_plan(get_latest_rows(df, "key", ["ingestion_ts"]), capsys)
    assert plan.index("row_number(), 1, Partial") < plan.index(
        "Arguments: hashpartitioning(key"
    )


def test_semi_join_applies_bloom_filter_before_shuffle_for_large_key_sets(
    spark, capsys
):
    plan = get_query_plan(
        semi_join(spark.range(10**12), "id", spark.range(10**7)), capsys
    )
    assert plan.index("_bits") < plan.index("Arguments: hashpartitioning(xxhash64(id")


def test_get_lines_for_orders_drops_false_positives_from_saturated_bloom_filter(
    lines, headers, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.bloom.BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        "tillhouse.operators.bloom.possibly_among", partial(possibly_among, words=1)
    )
    predicate = "CAST(order_id AS int) BETWEEN 1 AND 500"
    assert (
        get_lines_for_orders(lines, headers.where(predicate)).count()
        == lines.where(predicate).count()
    )


def test_recommends_remaining_products_when_user_bought_most_of_catalog(spark):
    purchases = spark.range(2000).selectExpr(
        "id DIV 1000 AS user_id", "id % 1000 AS product_id", "'tools' AS category"
    )
    recommendations = recommend(purchases.where("user_id = 1 OR product_id < 997"))
    assert to_dict_by_key(recommendations, "position", "product_id") == {
        1: 997,
        2: 998,
        3: 999,
    }


def test_repartition_for_parallelism_skips_tiny_and_large_inputs(spark):
    tiny = spark.range(10)
    small = spark.range(10**4, numPartitions=1)
    large = spark.range(10**12)
    assert (
        repartition_for_parallelism(tiny) is tiny
        and repartition_for_parallelism(large) is large
    )
    assert (
        repartition_for_parallelism(small, bytes_per_task=8).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
