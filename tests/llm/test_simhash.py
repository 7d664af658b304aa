"""Test SimHash against a reference implementation, and anchor-point edges against an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tillhouse.llm.covering import find_spanning_edges
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tillhouse.session import default_settings, create_local_df

UINT64_MASK = 2**64 - 1


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(points, edges):
    components = {point: frozenset([point]) for point in points}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(points, max_distance):
    return [
        (a, b)
        for a, b in combinations(points, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def flip_random_bits(rng, point, n_bits):
    unsigned = (
        point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    ) & UINT64_MASK
    return unsigned - (unsigned >> 63 << 64)


def collect_spanning_edges(spark, points, *args):
    fingerprints_df = create_local_df(spark, zip(points), "fingerprint bigint")
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        return [
            (row["a"], row["b"])
            for row in as_dicts(find_spanning_edges(fingerprints_df, *args))
        ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(" \t\n\x0b\x0c\r\x1c aAbZÉé😀"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & UINT64_MASK == compute_reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_anchor_components_match_all_pairs_components(spark, distance):
    rng = Random(distance)
    centres = [0, -1, *(flip_random_bits(rng, 0, 32) for _ in range(250))]
    points = {
        *centres,
        *(
            flip_random_bits(rng, centre, n_bits)
            for centre in centres
            for n_bits in (distance, distance + 1)
        ),
    }
    assert find_connected_components(
        points, collect_spanning_edges(spark, points, distance)
    ) == find_connected_components(points, find_near_duplicate_pairs(points, distance))


@pytest.mark.parametrize("tile_points", [48, 2048])
def test_dense_cluster_components_are_exact_for_any_tile_size(spark, tile_points):
    rng = Random(0)
    points = {flip_random_bits(rng, 12345, rng.randint(0, 6)) for _ in range(500)}
    assert find_connected_components(
        points, collect_spanning_edges(spark, points, 4, tile_points)
    ) == find_connected_components(points, find_near_duplicate_pairs(points, 4))


def test_clique_produces_far_fewer_edges_than_pairs(spark):
    points = [(1 << a) + (1 << b) for a, b in combinations(range(60), 2)]
    assert len(collect_spanning_edges(spark, points, 4)) < len(points) ** 2 / 2 / 10


def test_groups_near_duplicates_and_keeps_one_per_group(spark):
    rng = Random(0)
    original = prose(rng, 3000)
    docs = documents(
        spark,
        [
            (9, original),
            (4, original.upper()),
            (7, f"{original} more"),
            (1, prose(rng, 3000)),
        ],
    )
    assert to_dict_by_key(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == {9: 4, 4: 4, 7: 4, 1: 1}
    assert set(to_dict_by_key(drop_near_duplicates(docs), "doc_id", "text")) == {1, 4}


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = [
        row | {"fingerprint": row["fingerprint"] & UINT64_MASK}
        for row in as_dicts(find_near_duplicate_groups(docs))
    ]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": compute_reference_simhash(text),
            "component_id": doc_id if (text or "").strip() else 1,
        }
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)
    rows = as_dicts(docs)
    assert_same_rows(drop_near_duplicates(docs), [rows[0], rows[3], *rows[5:]])


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
