"""Test spaced-seed matching against a brute-force comparison of every document, item and alignment."""

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    TYPICAL_TEXT,
    VERY_LONG_TEXT,
    documents,
    make_edge_case_documents,
    has_python_udf,
)
from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tillhouse.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tillhouse.session import default_settings, create_local_df

BENCHMARK_WORDS = [f"word{number}" for number in range(20)]


def benchmark(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id bigint, text string")


def find_overlap_offsets(words, item):
    for offset in range(-len(item), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 7 and any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            yield offset


@pytest.mark.parametrize("broadcast_bytes, segment_words", [("-1", 5), ("10m", 256)])
def test_overlaps_match_brute_force_search(
    spark, monkeypatch, broadcast_bytes, segment_words
):
    monkeypatch.setattr("tillhouse.llm.decontamination.SEGMENT_WORDS", segment_words)
    rng = Random(0)
    items = [rng.choices("abcdef", k=rng.randint(5, 30)) for _ in range(12)]
    texts = []
    for _ in range(120):
        noisy_item = [
            word if rng.random() < 0.8 else "x"
            for word in rng.choice(items)[rng.randint(0, 2) :]
        ]
        texts.append(
            rng.choices("abcdef", k=rng.choice([0, 20]))
            + noisy_item
            + ["z"] * rng.choice([0, 9])
        )
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        docs = documents(spark, enumerate(map(" ".join, texts)))
        overlaps = as_dicts(find_overlaps(docs, benchmark(spark, map(" ".join, items))))
    expected = [
        (doc_id, item_id, offset)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for offset in find_overlap_offsets(words, item)
    ]
    assert 30 < len(expected) < 100
    assert (
        sorted(
            (row["doc_id"], row["item_id"], row["doc_word"] - row["item_word"])
            for row in overlaps
        )
        == expected
    )


def test_detects_passage_despite_substitutions_case_and_punctuation(spark):
    def replace_every_nth_word(n):
        return " ".join(
            "other" if i % n == n - 1 else word
            for i, word in enumerate(BENCHMARK_WORDS)
        )

    texts = [
        f"Before it: {', '.join(BENCHMARK_WORDS).upper()}!",
        replace_every_nth_word(5),
        replace_every_nth_word(3),
        " ".join(BENCHMARK_WORDS[:10]),
    ]
    flags_df = flag_contamination(
        documents(spark, enumerate(texts)),
        benchmark(spark, [" ".join(BENCHMARK_WORDS)]),
    )
    assert to_dict_by_key(flags_df, "doc_id", "item_ids") == {
        0: [0],
        1: [0],
        2: [],
        3: [],
    }
    assert to_dict_by_key(flags_df, "doc_id", "longest_overlap")[0] == len(
        BENCHMARK_WORDS
    )
    assert not has_python_udf(flags_df)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("######",))


def test_edge_case_rows_are_flagged_by_text_only(spark):
    contaminated_texts = [TYPICAL_TEXT, EDGE_CASE_ROWS[7][1], VERY_LONG_TEXT]
    benchmark_df = benchmark(
        spark,
        [
            None,
            "",
            "too short",
            *(text[-150:] for text in contaminated_texts),
            TYPICAL_TEXT[-150:],
        ],
    )
    docs = make_edge_case_documents(spark)
    flags = as_dicts(
        flag_contamination(docs, benchmark_df).select("doc_id", "contaminated")
    )
    assert_same_rows(
        flags,
        [
            {"doc_id": doc_id, "contaminated": text in contaminated_texts}
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        [row for row in as_dicts(docs) if row["text"] not in contaminated_texts],
    )


def test_empty_inputs_have_no_overlaps(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [TYPICAL_TEXT])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, TYPICAL_TEXT)]), benchmark(spark, [])
        ).count()
        == 1
    )
