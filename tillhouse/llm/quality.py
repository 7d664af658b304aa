"""Document quality scoring using base rules on exact counts and a calibrated classifier.

The classifier is a logistic regression on hashed words, word bigrams and character trigrams. Its
out-of-fold margins are calibrated into probabilities, so fixed thresholds have the same meaning
across corpora.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillhouse.llm.numerics.linear import (
    LinearModel,
    SparseRows,
    fit_calibration,
    fit_logistic,
    sigmoid,
)
from tillhouse.llm.numerics.ngrams import (
    CodePointBatch,
    combine_hashes,
    is_visible,
    compute_sqrt_frequencies,
)
from tillhouse.llm.sampling import MIB, SampleLimits, sample_labelled_texts
from tillhouse.llm.workers import Columns, byte_lengths, text_chunks, with_text_columns

TRAINING_SAMPLE = SampleLimits(rows=2400, text_bytes=8 * MIB)
FEATURE_BITS = 18
L2_PENALTY = 0.05
CALIBRATION_FOLDS = 3

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityThresholds:
    """Limits for the base rules, and the minimum quality scores for the middle and high tiers."""

    min_words: int = 10
    max_repeat_percent: int = 20
    keep: float = 0.5
    high: float = 0.9


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map each distinct value to an integer ID below 2^31, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _flatten_non_blank(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-blank strings with their parent list indices."""
    strings = lists.flatten()
    is_non_blank = byte_lengths(pc.ascii_ltrim_whitespace(strings)) > 0
    return (
        strings.filter(pa.array(is_non_blank)),
        pc.list_parent_indices(lists).to_numpy()[is_non_blank],
    )


def _flag_repeated_ngrams(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any ``REPEAT_WINDOW``-word n-gram that repeats within the same text."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(rows[:-last_offset] == rows[last_offset:])
    ngram_ids = rows[starts]
    # An n-gram can only repeat if its prefix does, so most candidates are pruned in the first iterations.
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _dictionary_encode(ngram_ids << 32 | words[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    word_mask = np.zeros(len(words), bool)
    word_mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return word_mask


def _compute_counts(texts: pa.Array) -> Columns:
    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    words, word_rows = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    lines, line_rows = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    return {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(word_rows, pc.utf8_length(words).to_numpy()),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(np.unique(line_rows << 32 | _dictionary_encode(lines)) >> 32),
        "n_repeat_words": count_per_text(
            word_rows[_flag_repeated_ngrams(_dictionary_encode(words), word_rows)]
        ),
    }


def _extract_features(texts: pa.Array) -> SparseRows:
    code_points = CodePointBatch(texts)
    starts, stops, rows = code_points.words(is_visible)
    words = code_points.span_hashes(starts, stops)
    # All bigrams of two identical words share one hash, so the model generalises repetition to any word.
    bigrams = np.where(
        words[:-1] == words[1:], 0, combine_hashes(words[:-1], words[1:])
    )
    is_same_text = rows[:-1] == rows[1:]
    return compute_sqrt_frequencies(
        code_points.count,
        FEATURE_BITS,
        (code_points.rows, code_points.ngrams(3)[-1]),
        (rows, words),
        (rows[1:][is_same_text], bigrams[is_same_text]),
    )


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> LinearModel:
    """Fit the log odds of good quality to ``labels_df`` (``doc_id``, ``label``: 1 is good, 0 bad, null unknown).

    The training sample is class-balanced within ``limits``; calibration restores the true class priors.
    If either class has too few examples, the model predicts the smoothed fraction of good labels for
    every text, or 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(docs_df, labels_df, limits)
    is_good = sample.labels == 1
    if min(is_good.sum(), (~is_good).sum()) < CALIBRATION_FOLDS:
        prior_odds = (sample.weights[is_good].sum() + 1) / (
            sample.weights[~is_good].sum() + 1
        )
        return LinearModel(
            np.zeros(2**FEATURE_BITS, np.float32), float(np.log(prior_odds))
        )

    features = SparseRows.stacked(map(_extract_features, text_chunks(sample.texts)))
    folds = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % CALIBRATION_FOLDS
    )
    models = []
    out_of_fold_margins = np.empty(len(is_good))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = folds == fold
        models.append(
            fit_logistic(
                features.where(~is_held_out), is_good[~is_held_out], L2_PENALTY
            )
        )
        out_of_fold_margins[is_held_out] = models[-1].margins(
            features.where(is_held_out)
        )
    (slope,), intercept = fit_calibration(
        SparseRows.dense(out_of_fold_margins), is_good, sample.weights
    )
    weights, bias = (
        np.mean(fold_params, axis=0) for fold_params in zip(*models, strict=True)
    )
    return LinearModel(slope * weights, float(slope * bias + intercept))


def _score_batch(model: LinearModel, texts: pa.Array) -> Columns:
    return {
        **_compute_counts(texts),
        "score": sigmoid(model.margins(_extract_features(texts))),
    }


def score_quality(
    docs_df: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and flags computed from the full ``text``, overwriting columns with the same names.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in any repeated 5-gram). ``base_failed`` flags texts that are too short
    or too repetitive. ``score`` is the probability of good quality and ``tier`` is low, middle or
    high. ``kept`` is true if the document passes the base rules and is not in the low tier.

    Null texts are treated as empty and so fail the base rules. Rows are scored independently.
    """
    scored_df = with_text_columns(
        docs_df, "text", partial(_score_batch, model), f"{COUNTS_SCHEMA}, score double"
    )
    num_words = col("n_words")
    score = col("score")
    base_failed = (num_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * num_words
    )
    tier = (
        when(score < thresholds.keep, "low")
        .when(score < thresholds.high, "middle")
        .otherwise("high")
    )
    return scored_df.withColumns(
        {
            "base_failed": base_failed,
            "tier": tier,
            "kept": ~base_failed & (score >= thresholds.keep),
        }
    )


def filter_by_quality(
    docs_df: DataFrame,
    model: LinearModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows, unchanged, that ``score_quality`` marks as ``kept``."""
    scored_df = score_quality(
        docs_df.select("text", struct("*").alias("document")), model, thresholds
    )
    return scored_df.where("kept").select("document.*")
