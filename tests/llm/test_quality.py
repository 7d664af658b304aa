"""Test quality metrics against a pure-Python reference, and the classifier on held-out synthetic text."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tillhouse.llm.quality import fit_quality_model, score_quality, filter_by_quality

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_word_count,
        "base_failed": len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    }


def make_low_quality_text(rng):
    words = prose(rng, rng.randint(20, 200)).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), "$$$ ".join(words)]
    )


def make_labelled_examples(seed, count):
    rng = Random(seed)
    quality_labels = [rng.random() < 0.8 for _ in range(count)]
    return [
        prose(rng, rng.randint(20, 200)) if is_good else make_low_quality_text(rng)
        for is_good in quality_labels
    ], quality_labels


@pytest.fixture(scope="module")
def model(spark):
    texts, quality_labels = make_labelled_examples(0, 400)
    return fit_quality_model(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(map(int, quality_labels))),
    )


def test_counts_match_reference_implementation(spark, model):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é😀 ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "\x1c",
        "<#>",
        " \n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [text for _, text, *_ in EDGE_CASE_ROWS] + [
        "a b c d e",
        "a b c d e",
        "a a a a a a",
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)), model).select(
        "doc_id", *compute_expected_counts("")
    )
    assert_same_rows(
        scored_df,
        [
            {"doc_id": doc_id} | compute_expected_counts(text)
            for doc_id, text in enumerate(texts)
        ],
    )


def test_classifies_held_out_texts_correctly(spark, model):
    texts, quality_labels = make_labelled_examples(1, 300)
    scored_rows = as_dicts(score_quality(documents(spark, enumerate(texts)), model))
    assert not any(row["base_failed"] for row in scored_rows)
    assert to_dict_by_key(scored_rows, "doc_id", "kept") == dict(
        enumerate(quality_labels)
    )
    assert all((row["tier"] == "low") != row["kept"] for row in scored_rows)


def test_scores_are_calibrated_on_noisy_labels(spark):
    (train_texts, train_labels), rng = make_labelled_examples(2, 1500), Random(0)
    docs = documents(spark, enumerate(train_texts))
    noisy_labels_df = labels(
        spark,
        enumerate(
            int(rng.random() < (0.8 if is_good else 0.1)) for is_good in train_labels
        ),
    )
    test_texts, test_labels = make_labelled_examples(3, 300)
    scored_df = score_quality(
        documents(spark, enumerate(test_texts)),
        fit_quality_model(docs, noisy_labels_df),
    )
    scores = to_dict_by_key(scored_df, "doc_id", "score")
    for target_label, expected_rate in ((True, 0.8), (False, 0.1)):
        class_scores = [
            scores[doc_id]
            for doc_id, is_good in enumerate(test_labels)
            if is_good == target_label
        ]
        assert sum(class_scores) / len(class_scores) == pytest.approx(
            expected_rate, abs=0.1
        )


def test_edge_case_rows_are_kept_unchanged_or_dropped(spark, model):
    edge_case_df = make_edge_case_documents(spark).where("NOT lang <=> 'zu'")
    assert_same_rows(
        filter_by_quality(edge_case_df, model),
        [
            row
            for row in as_dicts(edge_case_df)
            if not compute_expected_counts(row["text"])["base_failed"]
        ],
    )


@pytest.mark.parametrize("given", [[], [(5, None)], [(5, 1), (5, 1), (99, 0)]])
def test_only_base_rules_apply_without_negative_examples(spark, given):
    edge_case_df = make_edge_case_documents(spark)
    model = fit_quality_model(edge_case_df, labels(spark, given))
    assert all(
        row["kept"] != row["base_failed"]
        for row in as_dicts(score_quality(edge_case_df, model))
    )
    assert filter_by_quality(edge_case_df.limit(0), model).isEmpty()
