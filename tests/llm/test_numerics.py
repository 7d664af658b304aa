"""Test the numerical models against brute-force enumeration and finite differences."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.llm.numerics.crf import SequenceBatch, Crf, fit_crf
from tillhouse.llm.numerics.linear import SparseRows, fit_calibration, sigmoid
from tillhouse.llm.numerics.lstm import BiLstm, LstmWeights, fit_bilstm
from tillhouse.llm.numerics.ngrams import (
    CodePointBatch,
    is_visible,
    compute_sqrt_frequencies,
)


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    is_positive = rng.random(len(scores)) < sigmoid(2 * scores - 1)
    calibration = fit_calibration(
        SparseRows.dense(scores), is_positive, np.ones(len(scores))
    )
    assert (calibration.weights[0], calibration.bias) == pytest.approx((2, -1), abs=0.1)


def test_text_features_are_independent_of_batch():
    def extract_features(texts, row_index):
        batch = CodePointBatch(pa.array(texts), lower_case=True)
        starts, stops, rows = batch.words(is_visible)
        ngrams = [(batch.rows, hashes) for hashes in batch.ngrams(4)]
        features = compute_sqrt_frequencies(
            len(texts), 16, *ngrams, (rows, batch.span_hashes(starts, stops))
        )
        features = features.where(np.arange(len(texts)) == row_index)
        return dict(zip(features.columns.tolist(), features.values.tolist()))

    assert extract_features(["ab é😀 ab"], 0) == extract_features(
        ["xyz", "", "AB É😀 ab", "q"], 2
    )
    assert sum(
        value**2 for value in extract_features(["", "x"], 0).values()
    ) == pytest.approx(1)


def enumerate_tag_sequences(crf, features):
    """Return all tag sequences for one input, the previous tag at each position, and each sequence's probability."""
    tag_sequences = np.array(list(product([0, 1], repeat=features.shape[1])))
    previous_tags = np.pad(tag_sequences[:, :-1], [(0, 0), (1, 0)])
    weights = np.exp(
        tag_sequences @ crf.weights[features].sum(axis=0)
        + crf.transitions[previous_tags, tag_sequences].sum(axis=1)
    )
    return tag_sequences, previous_tags, weights / weights.sum()


@pytest.mark.parametrize("lengths", [[1], [2, 1, 5], [7, 4]])
def test_crf_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(len(lengths))
    crf = Crf(rng.normal(size=9), rng.normal(size=(2, 2)))
    features = rng.integers(9, size=(2, sum(lengths)))
    expected = []
    for sequence in np.split(features, np.cumsum(lengths)[:-1], axis=1):
        tag_sequences, _, probabilities = enumerate_tag_sequences(crf, sequence)
        expected += list(probabilities @ tag_sequences)
    is_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert crf.marginals(SequenceBatch(features, is_start)) == pytest.approx(expected)


def test_fitted_crf_expected_transition_counts_match_observed():
    rng = np.random.default_rng(0)
    words = rng.integers(3, size=(200, 3))
    tags = (rng.random(words.shape) < 0.2 + 0.3 * words).astype(int)
    crf = fit_crf(
        SequenceBatch(words.reshape(1, -1), np.arange(words.size) % 3 == 0),
        tags.ravel(),
        3,
        penalty=0,
    )
    expected = np.zeros(4)
    for sequence in words:
        tag_sequences, previous_tags, probabilities = enumerate_tag_sequences(
            crf, sequence[None]
        )
        np.add.at(expected, 2 * previous_tags + tag_sequences, probabilities[:, None])
    observed = np.bincount((2 * np.pad(tags[:, :-1], [(0, 0), (1, 0)]) + tags).ravel())
    assert expected == pytest.approx(observed, rel=0.02)


def test_crf_learns_to_propagate_label_from_one_informative_word():
    rng = np.random.default_rng(0)
    sequence_labels = rng.integers(2, size=300)
    words = np.full((300, 6), 2)
    words[np.arange(300), rng.integers(1, 6, size=300)] = sequence_labels
    batch = SequenceBatch(words.reshape(1, -1), np.arange(words.size) % 6 == 0)
    tags = np.repeat(sequence_labels, 6)
    assert (
        (fit_crf(batch, tags, 3, penalty=0.01).marginals(batch) > 0.5) == tags
    ).all()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(
            LstmWeights(*(5 * a.astype(float) for a in weights))
            for weights in BiLstm.untrained(3, 2, rng)
        )
    )
    lengths = np.array([2, 4, 1])
    inputs = rng.normal(size=(7, 3))
    labels = rng.random(7) < 0.5

    def compute_loss():
        margins = model.margins(inputs, lengths)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for params, gradient in zip(
        model.arrays, model.gradient(inputs, lengths, labels).arrays
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_bilstm_uses_context_from_both_directions():
    rng = np.random.default_rng(0)
    sequences = [
        (rng.random((rng.integers(2, 8), 1)) < 0.15).astype(np.float32)
        for _ in range(600)
    ]
    labels = [np.full(len(sequence), sequence.any()) for sequence in sequences]
    model = fit_bilstm(sequences[:500], labels[:500], size=4, epochs=15)
    margins = model.margins(
        np.vstack(sequences[500:]), np.array([len(targets) for targets in labels[500:]])
    )
    assert ((margins > 0) == np.concatenate(labels[500:])).all()
