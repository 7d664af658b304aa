"""Tests for the generic operators, using handcrafted rows and brute-force reference results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc

from tests.support.compare import assert_same_rows, to_dict_by_key
from tests.support.rows import at
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.bloom import possibly_among
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import HistoryRule, snapshot_table
from tillhouse.operators.joins import point_in_time_join, skew_join
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.merge import DuplicateKeyError, merge_into, upsert
from tillhouse.operators.numbering import number_rows
from tillhouse.session import default_settings, create_local_df
from tillhouse.storage.table import StoredTable

T1, T2, T3, T4 = (at(f"2025-08-0{day}") for day in (1, 2, 3, 4))


def count_row_tuples(df, *columns):
    return Counter(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


class TestMerge:
    SCHEMA = "id long, part string, first string"

    def test_upsert_overwrites_with_null_and_preserves_unlisted_columns(self, spark):
        target_rows = [
            (1, "a", "old"),
            (2, "a", None),
            (None, "a", "old"),
            (3, "a", "old"),
        ]
        source_rows = [
            (1, None, "new"),
            (2, "b", "new"),
            (None, "b", "new"),
            (4, "b", "new"),
        ]
        target_df, source_df = (
            create_local_df(spark, rows, self.SCHEMA)
            for rows in (target_rows, source_rows)
        )
        assert count_row_tuples(
            upsert(target_df, source_df, ["id"], update=["part"])
        ) == Counter(
            [
                (1, None, "old"),
                (2, "b", None),
                (None, "b", "old"),
                (3, "a", "old"),
                (4, "b", "new"),
            ]
        )

    def test_merge_moves_rows_and_rewrites_only_affected_partitions(
        self, spark, tmp_path
    ):
        table = StoredTable(spark, str(tmp_path), partition_by="part")
        merge_into(
            table,
            create_local_df(spark, [(1, "a", "x"), (2, "b", "x")], self.SCHEMA),
            ["id"],
        )
        merge_into(table, create_local_df(spark, [(1, "c", "y")], self.SCHEMA), ["id"])
        assert count_row_tuples(table.read()) == Counter([(1, "c", "y"), (2, "b", "x")])
        assert table.partitions_changed_since(1) == {"a", "c"}

    @pytest.mark.parametrize("partition_by", [None, "part"])
    def test_merge_rejects_duplicate_source_keys(self, spark, tmp_path, partition_by):
        table = StoredTable(spark, str(tmp_path), partition_by)
        table.overwrite(create_local_df(spark, [(1, "a", "x")], self.SCHEMA))
        with pytest.raises(DuplicateKeyError, match="'id': 2"):
            merge_into(
                table,
                create_local_df(spark, [(2, "a", "x"), (2, "b", "y")], self.SCHEMA),
                ["id"],
            )
        assert table.version == 1


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_skew_join_matches_regular_join(self, spark, how):
        left_df = create_local_df(
            spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, name string"
        )
        right_df = create_local_df(
            spark, [(1, 10), (1, 11), (3, 30), (None, 0)], "id long, size long"
        )
        assert_same_rows(
            skew_join(left_df, right_df, "id", how), left_df.join(right_df, "id", how)
        )

    @pytest.mark.parametrize(
        ("words", "most_kept"), [(1, 50_000), (256, 2_000), (2**22, 1_010)]
    )
    def test_bloom_filter_has_no_false_negatives_at_any_saturation(
        self, spark, words, most_kept
    ):
        df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
        candidates = count_row_tuples(
            possibly_among(df, df.where("id IS NULL OR id < 1000"), ["id"], words)
        )
        assert Counter([(None,), *((n,) for n in range(1, 1000))]) <= candidates
        assert candidates.total() <= most_kept

    def test_point_in_time_join_includes_valid_from_and_excludes_valid_to(self, spark):
        versions_df = create_local_df(
            spark,
            [(1, None, T2, "first"), (1, T2, T3, "second"), (1, T4, None, "third")],
            "id long, valid_from timestamp, valid_to timestamp, name string",
        )
        events_df = create_local_df(
            spark, [(1, ts) for ts in (T1, T2, T3, T4, None)], "id long, time timestamp"
        )
        name_by_time = to_dict_by_key(
            point_in_time_join(events_df, versions_df, "id", at="time"), "time", "name"
        )
        assert name_by_time == {
            T1: "first",
            T2: "second",
            T3: None,
            T4: "third",
            None: None,
        }


def test_get_latest_rows_breaks_ties_by_loaded_at_then_line_id(spark):
    df = create_local_df(
        spark,
        [
            (1, T1, T4, 9, "older"),
            (1, T2, T2, 8, "earlier load"),
            (1, T2, T3, 1, "earlier line"),
            (1, T2, T3, 2, None),
        ],
        "id long, ingestion_ts timestamp, loaded_at timestamp, line_id long, status string",
    )
    assert to_dict_by_key(get_latest_rows(df, "id", ["status"]), "id", "status") == {
        1: None
    }


class TestHistory:
    PERIODS = ("id", "name", "valid_from", "valid_to", "close_reason")

    @pytest.fixture
    def extracts(self, spark):
        reappearing = [(1, "a", T1), (1, "a", T1), (1, "a", T3), (1, "a", T4)]
        updated_then_deleted = [(2, None, T1), (2, None, T2), (2, "", T3)]
        return create_local_df(
            spark,
            reappearing + updated_then_deleted,
            "id long, name string, ingestion_ts timestamp",
        )

    def test_missing_key_closes_version_and_reappearing_key_opens_new_one(
        self, extracts
    ):
        versions_df = HistoryRule("id", ["name"], close_missing=True).versions(extracts)
        assert count_row_tuples(versions_df, *self.PERIODS) == Counter(
            [
                (1, "a", T1, T2, "deleted"),
                (1, "a", T3, None, None),
                (2, None, T1, T3, "changed"),
                (2, "", T3, T4, "deleted"),
            ]
        )

    def test_missing_key_stays_open_when_close_missing_is_false(self, extracts):
        versions_df = HistoryRule("id", ["name"], close_missing=False).versions(
            extracts
        )
        assert count_row_tuples(versions_df, *self.PERIODS) == Counter(
            [
                (1, "a", T1, None, None),
                (2, None, T1, T3, "changed"),
                (2, "", T3, None, None),
            ]
        )

    @pytest.mark.parametrize("close_missing", [True, False])
    def test_incremental_apply_is_idempotent_and_matches_full_history(
        self, spark, tmp_path, extracts, close_missing
    ):
        rule = HistoryRule("id", ["name"], close_missing)
        table = snapshot_table(spark, str(tmp_path))
        for ts in (T1, T2, T2, T3, T4, T1):
            rule.apply(table, extracts.where(col("ingestion_ts") == ts))
        assert table.version == 4
        assert_same_rows(table.read().drop("is_open"), rule.versions(extracts))

    @pytest.mark.parametrize("per_pass", [1, 3])
    def test_multi_pass_history_matches_single_pass(
        self, extracts, per_pass, monkeypatch
    ):
        rule = HistoryRule("id", ["name"], close_missing=True)
        single_pass_df = rule.versions(extracts)
        monkeypatch.setattr("tillhouse.operators.history.EXTRACTS_PER_PASS", per_pass)
        assert_same_rows(rule.versions(extracts), single_pass_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, count = number_rows(
            spark.range(5000).repartition(7), [desc("id")], "number", start=100
        )
    assert len(numbered_df.inputFiles()) > 1
    assert count == 5000
    assert to_dict_by_key(numbered_df, "id", "number") == {
        n: 5099 - n for n in range(5000)
    }


def test_connected_components_finds_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    star = [(0, leaf) for leaf in range(1, 300)]
    edges = [
        *pairwise(chain),
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (9999, 9999),
    ]
    labels = to_dict_by_key(
        connected_components(create_local_df(spark, edges, "a long, b long")),
        "vertex",
        "component",
    )
    components = {
        frozenset(vertex for vertex in labels if labels[vertex] == label)
        for label in set(labels.values())
    }
    assert components == {
        frozenset(chain),
        frozenset(range(300)),
        frozenset({-1, -2, -3}),
    }


class TestBaskets:
    MIN_COUNT = 3

    @pytest.fixture(scope="class")
    @classmethod
    def contents(cls):
        rng = random.Random(3)
        return [
            sorted(rng.sample(range(25), size))
            for size in [1, 2, 3, 4] * 15 + [9, 11, 12, 13]
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def frequent(cls, spark, contents):
        """Find frequent items, using a block size of 3 so larger baskets cover every wholesale-order code path."""
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(contents)
            for item in items + items[:1] + [None]
        ]
        basket_items_df = create_local_df(
            spark, rows + [(None, 1), (None, 2)], "basket long, item long"
        )
        return Baskets.of(basket_items_df, "basket", "item", block_size=3).frequent(
            cls.MIN_COUNT
        )

    def brute_force(self, baskets, sizes):
        counts = Counter(
            itemset
            for basket in baskets
            for size in sizes
            for itemset in combinations(basket, size)
        )
        return {
            itemset: count
            for itemset, count in counts.items()
            if count >= self.MIN_COUNT
        }

    def test_frequent_pairs_match_brute_force(self, frequent, contents):
        assert frequent.baskets.count == len(contents)
        expected = Counter(
            (*pair, count) for pair, count in self.brute_force(contents, [2]).items()
        )
        assert count_row_tuples(frequent.pairs(), "a", "b", "count") == expected

    def test_frequent_itemsets_of_all_sizes_match_brute_force(self, frequent, contents):
        expected = self.brute_force(contents, range(1, 14))
        assert max(map(len, expected)) > 3
        actual = [
            (tuple(row["items"]), row["count"]) for row in frequent.sets().collect()
        ]
        assert sorted(actual) == sorted(expected.items())
