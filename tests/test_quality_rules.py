"""Tests for the failure counts reported by each type of data quality rule."""

from tests.support.work import measured
from tillhouse.quality.rules import (
    accepted_values,
    not_null,
    relationships,
    condition_rule,
    run_rules,
    unique,
)
from tillhouse.session import create_local_df


def test_all_rules_are_evaluated_when_some_fail(spark):
    child_rows = [
        (1, "ok"),
        (1, "it's"),
        (1, "OK"),
        (2, "OK"),
        (2, ""),
        (3, None),
        (None, "ok"),
        (None, "ok"),
    ]
    tables = {
        "child": create_local_df(spark, child_rows, "id long, status string"),
        "parent": create_local_df(spark, [(1,), (1,), (None,)], "id long"),
    }
    expected = {
        not_null("child", "id"): 2,
        not_null("child", "status"): 1,
        unique("child", "id"): 2,
        accepted_values("child", "status", ["ok", "it's"]): 2,
        relationships("child", "id", "parent", "id"): 3,
        relationships("child", "id", "parent", "id + 1", value="id * 2"): 3,
        condition_rule("child", "id", "small", "id > 9"): 0,
    }
    report = run_rules(tables, list(expected))
    assert [outcome.failures for outcome in report.outcomes] == list(expected.values())
    assert (report.failed_tables, str(report)) == (
        {"child"},
        "FAIL: 6 of 7 rules failed",
    )


def test_aliased_table_is_reported_under_both_names(spark):
    df = spark.range(5).selectExpr("id % 3 AS id")
    rules = [
        unique("raw", "id"),
        unique("view", "id"),
        relationships("view", "id", "view", "id + 1"),
    ]
    outcomes = run_rules({"raw": df, "view": df}, rules).outcomes
    assert [(outcome.table_name, outcome.failures) for outcome in outcomes] == [
        ("raw", 2),
        ("view", 2),
        ("view", 2),
    ]


def test_rules_on_same_key_share_one_aggregation(spark, tmp_path):
    tables = {"parent": spark.range(1000), "child": spark.range(1000)}
    rules = [
        unique("parent", "id"),
        unique("child", "id"),
        relationships("child", "id", "parent", "id"),
    ]
    with measured(spark, tmp_path / "log") as metrics:
        assert run_rules(tables, rules).passed
    assert metrics.rows_shuffled < 2100


def test_string_uniqueness_check_shares_scan_with_other_rules(spark, tmp_path):
    spark.range(1000).selectExpr("string(id % 990) AS id").write.parquet(
        f"{tmp_path}/ids"
    )
    tables = {"ids": spark.read.parquet(f"{tmp_path}/ids")}
    with measured(spark, tmp_path / "log") as metrics:
        report = run_rules(tables, [unique("ids", "id"), not_null("ids", "id")])
    assert [outcome.failures for outcome in report.outcomes] == [10, 0]
    assert metrics.rows_read <= 2000


def test_prefiltering_one_column_does_not_drop_rows_for_other_rules(spark):
    df = spark.sql(
        """SELECT * FROM VALUES ('a', 'x', 'a'), ('a', 'y', 'p'), ('', NULL, 'q'), ('', 'z', NULL),
                                (NULL, 'z', 'q'), (NULL, NULL, NULL), ('b', 'a', 'r') AS t(id, code, status)"""
    )
    rules = [
        unique("t", "id"),
        unique("t", "code"),
        not_null("t", "id"),
        accepted_values("t", "status", ["a"]),
    ]
    assert [outcome.failures for outcome in run_rules({"t": df}, rules).outcomes] == [
        2,
        1,
        2,
        3,
    ]
    assert run_rules({"t": df.limit(0)}, rules).passed


def test_valid_table_passes(spark):
    assert run_rules(
        {"numbers": spark.range(5)},
        [unique("numbers", "id"), not_null("numbers", "id")],
    ).passed
