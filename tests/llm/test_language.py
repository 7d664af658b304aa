"""Test language identification by measuring held-out accuracy on synthetic languages."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import SYLLABLES, documents, make_edge_case_documents, prose
from tests.support.compare import as_dicts, assert_same_rows, to_dict_by_key
from tillhouse.llm.corpus import held_out, select_training_labels
from tillhouse.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    languages = rng.choices(list(SYLLABLES), [20, 5, 2], k=400)
    return documents(
        spark,
        [
            (doc_id, prose(rng, rng.randint(4, 80), lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, select_training_labels(docs, "lang"))


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17])
def test_codewords_differ_in_most_bits_and_every_bit_splits_the_classes(count):
    codewords = build_codewords(count)
    assert all(
        2 * (a != b).sum() > codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (codewords.any(axis=0) & ~codewords.all(axis=0)).all()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    margins = np.where(codewords, 3.0, -3.0)
    margins[:, 0] *= -1
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, (), np.full(codewords.shape, 1 / 7)
    )
    assert uniform_model.decode(margins).argmax(axis=1).tolist() == [0, 1, 2, 3]

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    tied_margins = np.where(codewords[:1], 3.0, -3.0)
    tied_margins[0, differing_bits[:2]] *= -1
    assert uniform_model.decode(tied_margins)[0, 0] == pytest.approx(
        uniform_model.decode(tied_margins)[0, 1]
    )
    uniform_model.reliability[0, differing_bits[:2]] /= 2
    assert uniform_model.decode(tied_margins).argmax() == 0


def test_identifies_language_of_held_out_documents(docs, model):
    rows = as_dicts(identify_languages(docs.where(held_out()), model))
    assert len(rows) > 80
    assert all(
        row["lang_pred"] == row["lang"] and row["kept"] and 0.5 < row["score"] <= 1
        for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(docs, model):
    relabelled_df = docs.where(~held_out()).union(
        docs.where(held_out()).replace(list(SYLLABLES), "xx", "lang")
    )
    retrained_model = fit_language_model(
        relabelled_df, select_training_labels(relabelled_df, "lang")
    )
    assert retrained_model.languages == model.languages
    assert all(
        (a.weights == b.weights).all()
        for a, b in zip(retrained_model.classifiers, model.classifiers)
    )


def test_uses_full_text_and_flags_balanced_mixtures_as_ambiguous(spark, model):
    rng = Random(1)
    mixtures = [
        (zu_count, f"{prose(rng, 1000 - zu_count)} {prose(rng, zu_count, 'zu')}")
        for zu_count in range(0, 1001, 25)
    ]
    predictions_df = identify_languages(documents(spark, mixtures), model)
    predicted = to_dict_by_key(predictions_df, "doc_id", "lang_pred")
    ambiguous = to_dict_by_key(predictions_df, "doc_id", "ambiguous")
    assert (predicted[100], predicted[900]) == ("ka", "zu")
    assert {
        zu_count for zu_count, is_ambiguous in ambiguous.items() if is_ambiguous
    } <= set(range(300, 701))
    assert any(ambiguous.values())


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    rows = as_dicts(identify_languages(edge_case_df, model))
    assert [(row["lang_pred"], row["score"], row["kept"]) for row in rows[:4]] == [
        ("und", 0, False)
    ] * 4
    assert all(row["lang_pred"] in SYLLABLES for row in rows[4:])
    expected = [row for row in as_dicts(edge_case_df)[4:] if row["lang"] == "ka"]
    assert_same_rows(
        filter_by_language(edge_case_df.where("NOT doc_id <=> -7"), model, ["ka"]),
        expected,
    )


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, True)), ("ka", ("ka", 1.0, True))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, [(doc_id, f"kati {doc_id}", lang) for doc_id in range(4)])
    model = fit_language_model(docs, select_training_labels(docs, "lang"))
    assert set(
        identify_languages(docs, model).select("lang_pred", "score", "kept").collect()
    ) == {expected}
    assert identify_languages(docs.limit(0), model).isEmpty()
