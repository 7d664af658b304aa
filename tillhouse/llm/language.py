"""Language identification using error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and one binary classifier on character n-grams predicts each bit. The
large Hamming distance between codewords tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2008): the distance from a text to a codeword is the sum of the per-bit
log losses, each weighted by that classifier's accuracy on that language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.llm.numerics.linear import LinearModel, SparseRows, fit_logistic
from tillhouse.llm.numerics.ngrams import CodePointBatch, compute_sqrt_frequencies
from tillhouse.llm.sampling import MIB, SampleLimits, sample_labelled_texts
from tillhouse.llm.workers import Columns, text_chunks, with_text_columns

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleLimits(rows=1600, text_bytes=6 * MIB)

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
L2_PENALTY = 0.02
MAX_EXHAUSTIVE_CODE_CLASSES = 5

# Augment each training text with an excerpt of up to this many characters to improve accuracy on short texts.
MAX_EXCERPT_LENGTH = 120

# A prediction is ambiguous unless the top language is at least this many times as likely as the runner-up.
MIN_UNAMBIGUOUS_ODDS = 2.0


def build_codewords(num_classes: int) -> np.ndarray:
    """Build a code matrix with one row per class. Any two rows differ in more than half their bits.

    Uses an exhaustive code (one bit per binary split) for a few classes and a Hadamard code otherwise.
    """
    class_ids = np.arange(num_classes)[:, None]
    if num_classes <= MAX_EXHAUSTIVE_CODE_CLASSES:
        return (np.arange(1, 2 ** (num_classes - 1)) >> class_ids) % 2 == 1
    return (
        np.bitwise_count(np.arange(1, 2 ** (num_classes - 1).bit_length()) & class_ids)
        % 2
        == 1
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_features(texts: pa.Array) -> SparseRows:
    code_points = CodePointBatch(texts, lower_case=True)
    ngrams = (
        (code_points.rows, hashes) for hashes in code_points.ngrams(MAX_NGRAM_LENGTH)
    )
    return compute_sqrt_frequencies(code_points.count, FEATURE_BITS, *ngrams)


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    rng = np.random.default_rng(0)
    excerpts = []
    for text in texts.to_pylist():
        length = rng.integers(MAX_EXCERPT_LENGTH // 10, MAX_EXCERPT_LENGTH)
        start = rng.integers(max(len(text) - length, 1))
        excerpts.append(text[start : start + length])
    return pa.array(excerpts, texts.type)


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier. ``code`` and ``reliability`` have one row per language and one column per classifier."""

    languages: tuple[str, ...]
    code: np.ndarray
    classifiers: tuple[LinearModel, ...]
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities. The nearest codeword scores highest."""
        distances = np.logaddexp(0, -margins) @ (self.reliability * self.code).T
        distances += np.logaddexp(0, margins) @ (self.reliability * ~self.code).T
        # Scale by 2: codewords differ in only about half their bits, and all bits use the same evidence.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> Columns:
        features = _extract_features(texts)
        has_letter = _has_letter(texts)
        margins = np.array(
            [classifier.margins(features) for classifier in self.classifiers]
        )
        probabilities = self.decode(margins.reshape(-1, len(texts)).T)
        confidence = probabilities.max(axis=1)
        is_ambiguous = has_letter & (
            (probabilities * MIN_UNAMBIGUOUS_ODDS > confidence[:, None]).sum(axis=1) > 1
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return {
            "lang_pred": predictions,
            "score": np.where(predictions == UNDETERMINED, 0.0, confidence),
            "ambiguous": is_ambiguous,
            "kept": has_letter & ~is_ambiguous,
        }


def fit_language_model(
    docs_df: DataFrame, labels_df: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> LanguageModel:
    """Train a language identifier on the documents labelled in ``labels_df`` (``doc_id``, ``label``).

    The sample budget in ``limits`` is split equally across languages, so increase it when there are
    many. Null labels and texts with no letters are ignored. If no examples remain, the model always
    predicts ``und``.
    """
    sample = sample_labelled_texts(
        docs_df, labels_df.select("doc_id", col("label").cast("string")), limits
    )
    sample = sample.where(_has_letter(sample.texts))
    class_names, class_ids = np.unique(np.tile(sample.labels, 2), return_inverse=True)
    languages = tuple(class_names) or (UNDETERMINED,)
    codewords = build_codewords(len(languages))
    if len(languages) == 1:
        return LanguageModel(languages, codewords, (), np.ones(codewords.shape))

    texts = pa.concat_arrays([sample.texts, _extract_excerpts(sample.texts)])
    features = SparseRows.stacked(map(_extract_features, text_chunks(texts)))
    sample_weights = 1 / np.bincount(class_ids)[class_ids]
    classifiers = tuple(
        fit_logistic(features, bits, L2_PENALTY, sample_weights)
        for bits in codewords[class_ids].T
    )
    is_correct = (
        np.array([classifier.margins(features) for classifier in classifiers]).T > 0
    ) == codewords[class_ids]
    correct_counts = np.array(
        [
            is_correct[class_ids == class_id].sum(axis=0) + 1
            for class_id in range(len(languages))
        ]
    )
    return LanguageModel(
        languages,
        codewords,
        classifiers,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability), ``ambiguous`` and ``kept``, based only on the full ``text``.

    Null texts and texts with no letters get ``und`` and a score of 0. ``kept`` is true if the text
    contains a letter and is not ambiguous. Ties are broken alphabetically and flagged as ambiguous.
    Rows are scored independently, and existing columns with these names are overwritten.
    """
    return with_text_columns(
        docs_df,
        "text",
        model.predict,
        "lang_pred string, score double, ambiguous boolean, kept boolean",
    )


def filter_by_language(
    docs_df: DataFrame, model: LanguageModel, languages: list[str] | None = None
) -> DataFrame:
    """Return the input rows, unchanged, whose language is unambiguous and, if given, in ``languages``."""
    filtered_df = identify_languages(
        docs_df.select("text", struct("*").alias("document")), model
    ).where("kept")
    if languages is not None:
        filtered_df = filtered_df.where(col("lang_pred").isin(languages))
    return filtered_df.select("document.*")
