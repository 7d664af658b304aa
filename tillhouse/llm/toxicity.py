"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or not, using the word, its prefixes and its neighbours as features.
Forward-backward computes each word's marginal probability. Consecutive high-probability words form
the toxic spans, and a calibration model maps the word probabilities to a document score.

Word-level labels come from annotated spans. If only document-level labels are available, word labels
are inferred first: a word in a toxic document is labelled toxic if the word, or one of its prefixes,
is significantly overrepresented in toxic documents.
"""

import hashlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, collect_list, sha2, sort_array

from tillhouse.llm.corpus import sanitise_utf8
from tillhouse.llm.numerics.crf import MAX_SCORE, SequenceBatch, Crf, fit_crf
from tillhouse.llm.numerics.linear import (
    LinearModel,
    SparseRows,
    fit_calibration,
    sigmoid,
)
from tillhouse.llm.numerics.ngrams import (
    CodePointBatch,
    combine_hashes,
    is_letter_or_digit,
)
from tillhouse.llm.sampling import MIB, Sample, SampleLimits, sample_labelled_texts
from tillhouse.llm.workers import Columns, text_chunks, with_text_columns
from tillhouse.session import create_local_df

TRAINING_SAMPLE = SampleLimits(rows=4000, text_bytes=12 * MIB)
TOXICITY_THRESHOLD = 0.3
SPAN_THRESHOLD = 0.5
TYPICAL_WORD_COUNT = 400

PREFIX_LENGTHS = np.arange(3, 9)
FEATURE_BITS = 20
REGULARIZATION_STRENGTH = 0.3

# To be a toxicity cue, a stem must be this many times as frequent in toxic texts and occur in several of them.
MIN_CUE_RATIO = 12
MIN_CUE_TEXTS = 3
MAX_VOTES_PER_TEXT = 4

# Expected number of false positives allowed in the significance test, per stem length.
CHANCE_CUES = 0.135

# The CRF is trained on excerpts of the sample: all that contain a cue, plus a random subset of the rest.
EXCERPT_WORDS = 6
PLAIN_EXCERPT_WORDS = 150_000

SPANS_SCHEMA = "spans array<struct<start: bigint, stop: bigint, probability: double>>"


class Tokens(NamedTuple):
    """Each word's text index, character offsets and stem hashes (its prefixes, followed by the full word)."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        code_points = CodePointBatch(texts, lower_case=True)
        starts, stops, row_ids = code_points.words(is_letter_or_digit)
        stem_ends = np.vstack(
            [np.minimum(starts + PREFIX_LENGTHS[:, None], stops), stops]
        )
        offsets = code_points.firsts[row_ids]
        return cls(
            row_ids.astype(np.intp),
            starts - offsets,
            stops - offsets,
            code_points.span_hashes(starts, stem_ends),
        )


def _build_crf_chains(row_ids: np.ndarray, stems: np.ndarray) -> SequenceBatch:
    is_start = np.diff(row_ids, prepend=-1) != 0
    prev_word = np.where(is_start, 0, np.roll(stems[-1], 1))
    next_word = np.where(np.roll(is_start, -1), 0, np.roll(stems[-1], -1))
    features = [
        combine_hashes(hashes, i) >> (32 - FEATURE_BITS)
        for i, hashes in enumerate([*stems, prev_word, next_word])
    ]
    return SequenceBatch(np.array(features), is_start)


def _build_document_features(
    marginals: np.ndarray, row_ids: np.ndarray, n_texts: int
) -> SparseRows:
    """Return log-scaled toxic and total word counts per text. Squaring keeps many low marginals from adding up."""
    toxic_counts = np.bincount(row_ids, marginals**2, n_texts)
    word_counts = np.bincount(row_ids, minlength=n_texts)
    return SparseRows.dense(
        np.log1p(toxic_counts), np.log((word_counts + 1) / TYPICAL_WORD_COUNT)
    )


def _extract_spans(tokens: Tokens, marginals: np.ndarray, n_texts: int) -> pa.Array:
    toxic_idx = np.flatnonzero(marginals >= SPAN_THRESHOLD)
    run_starts = np.flatnonzero(
        (np.diff(toxic_idx, prepend=-2) > 1)
        | (np.diff(tokens.rows[toxic_idx], prepend=-1) > 0)
    )
    first_idx = toxic_idx[run_starts]
    last_idx = toxic_idx[np.roll(run_starts, -1) - 1]
    fields = [
        tokens.starts[first_idx],
        tokens.stops[last_idx],
        np.maximum.reduceat(marginals[toxic_idx], run_starts),
    ]
    offsets = np.searchsorted(tokens.rows[first_idx], np.arange(n_texts + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "stop", "probability"])
    )


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Crf
    calibration: LinearModel

    def score(self, texts: pa.Array) -> Columns:
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(_build_crf_chains(tokens.rows, tokens.stems))
        scores = sigmoid(
            self.calibration.margins(
                _build_document_features(marginals, tokens.rows, len(texts))
            )
        )
        has_words = np.bincount(tokens.rows, minlength=len(texts)) > 0
        return {
            "score": scores * has_words,
            "spans": _extract_spans(tokens, marginals, len(texts)),
        }


def _tokenize_sample(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a sample in chunks and return the row index and stem hashes of every word."""
    row_ids = [np.empty(0, np.intp)]
    stems = [np.empty((len(PREFIX_LENGTHS) + 1, 0), np.uint32)]
    row_offset = 0
    for chunk in text_chunks(texts):
        tokens = Tokens.of(chunk)
        row_ids.append(row_offset + tokens.rows)
        stems.append(tokens.stems)
        row_offset += len(chunk)
    return np.concatenate(row_ids), np.hstack(stems)


def _drop_near_duplicate_texts(sample: Sample) -> Sample:
    """Drop texts whose trigrams mostly occur in earlier texts, since duplicates make any word look like a cue."""
    row_ids, stems = _tokenize_sample(sample.texts)
    trigrams = combine_hashes(
        combine_hashes(stems[-1, :-2], stems[-1, 1:-1]), stems[-1, 2:]
    )
    novel_counts = np.bincount(
        row_ids[np.unique(trigrams, return_index=True)[1]], minlength=len(sample.texts)
    )
    return sample.where(
        4 * (novel_counts + 2) >= np.bincount(row_ids, minlength=len(sample.texts))
    )


def _find_cue_words(
    row_ids: np.ndarray, stems: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the words with a stem that a likelihood-ratio test associates with toxic texts."""
    cue_mask = np.zeros(len(row_ids), bool)
    if not len(row_ids):
        return cue_mask
    for hashes in stems:
        pairs, counts = np.unique(
            hashes.astype(np.int64) << 31 | row_ids, return_counts=True
        )
        group_starts = np.flatnonzero(np.diff(pairs >> 31, prepend=-1))
        in_toxic = is_toxic[pairs & 2**31 - 1]
        votes = np.minimum(counts, MAX_VOTES_PER_TEXT)
        doc_freq, n_toxic, n_clean = np.add.reduceat(
            [in_toxic, votes * in_toxic, votes * ~in_toxic], group_starts, axis=1
        )
        base_rate = (n_toxic.sum() + 1) / (votes.sum() + 2)
        toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        is_candidate = doc_freq >= MIN_CUE_TEXTS
        is_overrepresented = n_toxic / base_rate >= MIN_CUE_RATIO * (n_clean + 0.5) / (
            1 - base_rate
        )
        is_significant = llr >= np.log((is_candidate.sum() + 1) / CHANCE_CUES)
        cue_mask |= np.isin(
            hashes,
            pairs[group_starts][is_candidate & is_overrepresented & is_significant]
            >> 31,
        )
    return cue_mask


def _find_annotated_words(
    texts: pa.Array, docs: DataFrame, spans: DataFrame
) -> np.ndarray:
    """Return a mask of the sampled words that overlap a span. At most one span per character is collected."""
    records = (
        (row, hashlib.sha256(text.encode()).hexdigest(), len(text))
        for row, text in enumerate(texts.to_pylist())
    )
    sample_df = create_local_df(
        docs.sparkSession, records, "row int, digest string, length bigint"
    )
    sampled_docs = docs.select(
        "doc_id", sha2(sanitise_utf8("text"), 256).alias("digest")
    ).join(broadcast(sample_df), "digest")
    sampled_spans = (
        spans.select("doc_id", "start", "stop")
        .distinct()
        .join(sampled_docs.distinct(), "doc_id")
    )
    longest_spans = (
        sampled_spans.where("start >= 0 AND start < stop AND start < length")
        .groupBy("row", "start")
        .max("stop")
    )
    spans_by_row = dict(
        longest_spans.groupBy("row")
        .agg(sort_array(collect_list(array("start", "max(stop)"))))
        .collect()
    )

    masks = [np.zeros(0, bool)]
    for row in range(len(texts)):
        tokens = Tokens.of(texts[row : row + 1])
        starts, stops = np.array([[-1, -1], *spans_by_row.get(row, ())]).T
        masks.append(
            np.maximum.accumulate(stops)[np.searchsorted(starts, tokens.stops) - 1]
            > tokens.starts
        )
    return np.concatenate(masks)


def _fit_tagger(
    row_ids: np.ndarray, stems: np.ndarray, cue_mask: np.ndarray, is_toxic: np.ndarray
) -> Crf:
    """Train a CRF with the cue words in toxic texts as positive labels."""
    if not cue_mask.any():
        return Crf(
            np.zeros(2**FEATURE_BITS, np.float32), np.array([[0, -MAX_SCORE]] * 2)
        )
    features, is_start = _build_crf_chains(row_ids, stems)
    excerpt_ids = np.arange(len(row_ids)) // EXCERPT_WORDS
    is_sampled = np.random.default_rng(0).random(
        excerpt_ids[-1] + 1
    ) < PLAIN_EXCERPT_WORDS / len(row_ids)
    is_sampled[excerpt_ids[cue_mask]] = True
    train_idx = np.flatnonzero(is_sampled[excerpt_ids])
    chains = SequenceBatch(
        features[:, train_idx],
        is_start[train_idx] | (np.diff(train_idx, prepend=-2) > 1),
    )
    return fit_crf(
        chains,
        (cue_mask & is_toxic[row_ids])[train_idx],
        2**FEATURE_BITS,
        REGULARIZATION_STRENGTH,
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE,
    spans: DataFrame | None = None,
) -> ToxicityModel:
    """Train a model on the documents in ``labels`` (``doc_id``, ``label``: 1 is toxic, 0 clean, null unknown).

    ``spans`` (``doc_id``, ``start``, ``stop``, as zero-based code point offsets) annotate the toxic
    words in toxic documents. Spans may overlap or repeat; those that contain a null, are empty or
    start outside their text are ignored. Without ``spans``, word labels are inferred from ``labels``.

    The training sample is class-balanced and capped by ``limits``; calibration restores the true class priors.
    If no word is associated with the toxic label, the model predicts no spans. If there are no toxic
    labels, every score is 0.
    """
    sample = _drop_near_duplicate_texts(sample_labelled_texts(docs, labels, limits))
    is_toxic = sample.labels == 1
    row_ids, stems = _tokenize_sample(sample.texts)
    cue_mask = (
        _find_cue_words(row_ids, stems, is_toxic)
        if spans is None
        else _find_annotated_words(sample.texts, docs, spans)
    )
    tagger = _fit_tagger(row_ids, stems, cue_mask, is_toxic)

    def extract_features(texts: pa.Array) -> SparseRows:
        tokens = Tokens.of(texts)
        return _build_document_features(
            tagger.marginals(_build_crf_chains(tokens.rows, tokens.stems)),
            tokens.rows,
            len(texts),
        )

    if not is_toxic.any():
        return ToxicityModel(
            tagger,
            LinearModel(np.zeros(extract_features(sample.texts[:0]).width), -np.inf),
        )
    features = SparseRows.stacked(map(extract_features, text_chunks(sample.texts)))
    return ToxicityModel(tagger, fit_calibration(features, is_toxic, sample.weights))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= ``threshold``) and ``spans``, using only the full ``text``.

    A span covers the zero-based code point range [``start``, ``stop``), and its ``probability`` is
    the maximum over its words. A text that is null or has no words scores 0 and has no spans.
    Rows are scored independently, and existing columns with these names are replaced.
    """
    scored_df = with_text_columns(
        docs, "text", model.score, f"score double, {SPANS_SCHEMA}"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
