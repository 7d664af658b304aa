"""Test toxic spans and scores on held-out documents. The insults are nonsense words made up for the tests."""

from random import Random

import pytest

from tests.llm.support import (
    VERY_LONG_TEXT,
    documents,
    labels,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import as_dicts
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.session import create_local_df

INSULTS = ["blorg", "snivvet", "grumbuck", "grumbast", "grumbix"]


def make_labelled_examples(seed, count):
    rng, texts, toxicity_labels = Random(seed), [], []
    for _ in range(count):
        words = prose(rng, rng.randint(10, 300)).split(" ")
        toxicity_labels.append(int(rng.random() < 0.15))
        for _ in range(toxicity_labels[-1] * rng.randint(2, 5)):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    return texts, toxicity_labels


@pytest.fixture(scope="module")
def model(spark):
    texts, toxicity_labels = make_labelled_examples(0, 500)
    # Add near-duplicates of one toxic text. The model must not learn their benign words as toxic.
    texts += [
        f"{texts[toxicity_labels.index(1)]} harmless bystander {i}" for i in range(30)
    ]
    return fit_toxicity_model(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(toxicity_labels + [1] * 30)),
    )


def score_texts(spark, model, texts):
    return as_dicts(score_toxicity(documents(spark, enumerate(texts)), model))


def get_span_texts(row):
    return [row["text"][span["start"] : span["stop"]] for span in row["spans"]]


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    texts, toxicity_labels = make_labelled_examples(1, 300)
    rows = score_texts(spark, model, texts)
    assert [row["predicted"] for row in rows] == toxicity_labels
    for row in rows:
        assert " ".join(get_span_texts(row)).split() == [
            word for word in row["text"].split() if word in INSULTS
        ]


def test_spans_use_code_point_offsets_and_merge_adjacent_insults(spark, model):
    first, second = score_texts(
        spark, model, ["😀 İ kati “BLORG, snivvet!” moru nesa blorg", "blorg kati"]
    )
    assert (get_span_texts(first), get_span_texts(second)) == (
        ["BLORG, snivvet", "blorg"],
        ["blorg"],
    )


def test_flags_end_of_long_text_but_not_benign_words_from_near_duplicates(spark, model):
    clean, toxic, benign_word = score_texts(
        spark,
        model,
        [VERY_LONG_TEXT, f"{VERY_LONG_TEXT} blorg ka snivvet ti blorg", "harmless"],
    )
    assert (clean["predicted"], toxic["predicted"], benign_word["predicted"]) == (
        0,
        1,
        0,
    )


def test_edge_case_rows_are_non_toxic_and_texts_without_words_score_zero(spark, model):
    rows = as_dicts(score_toxicity(make_edge_case_documents(spark), model))
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert all(row["predicted"] == 0 and row["spans"] == [] for row in rows)
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "given", [[], [(5, None)], [(5, 0), (4, 0)], [(3, 1)], [(5, 1), (5, 0), (None, 1)]]
)
def test_insufficient_labels_produce_scores_but_no_spans(spark, given):
    edge_case_docs = make_edge_case_documents(spark).where("NOT doc_id <=> pow(2, 62)")
    rows = as_dicts(
        score_toxicity(
            edge_case_docs, fit_toxicity_model(edge_case_docs, labels(spark, given))
        )
    )
    assert all(0 <= row["score"] <= 1 and row["spans"] == [] for row in rows)


def test_learns_toxic_phrase_of_benign_words_from_span_annotations(spark):
    rng = Random(2)
    texts = []
    annotations = [(None, 0, 3), (1, None, 4), (1, 2, 2), (1, 10**6, 10**7), (0, 0, 5)]
    for doc_id in range(200):
        prefix, middle, suffix = (prose(rng, 30) for _ in range(3))
        if doc_id % 2:
            texts.append(f"é {prefix} wet blorg {suffix}")
            annotations += [
                (doc_id, len(prefix) + 3, len(prefix) + stop) for stop in (12, 12, 5)
            ]
        else:
            texts.append(f"{prefix} wet {middle} blorg {suffix}")
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))
    spans_df = create_local_df(
        spark, annotations, "doc_id bigint, start bigint, stop bigint"
    )
    held_out_texts = [
        f"{prose(rng, 30)} wet{separator}blorg {prose(rng, 30)}"
        for separator in (" ", " kati moru ")
    ]
    adjacent, separated = score_texts(
        spark, fit_toxicity_model(docs, labels_df, spans=spans_df), held_out_texts
    )
    assert (get_span_texts(adjacent), adjacent["predicted"]) == (["wet blorg"], 1)
    assert (get_span_texts(separated), separated["predicted"]) == ([], 0)


def test_edge_case_texts_with_empty_annotations_produce_no_spans(spark):
    edge_case_docs = make_edge_case_documents(spark).where("NOT doc_id <=> pow(2, 62)")
    empty_spans_df = create_local_df(
        spark, [], "doc_id bigint, start bigint, stop bigint"
    )
    model = fit_toxicity_model(
        edge_case_docs,
        edge_case_docs.selectExpr("doc_id", "1 AS label"),
        spans=empty_spans_df,
    )
    assert all(
        row["spans"] == [] for row in as_dicts(score_toxicity(edge_case_docs, model))
    )
