"""Test that samples respect their size limits and do not depend on partitioning."""

from collections import Counter

import pytest

from tests.llm.support import documents, labels
from tillhouse.llm.sampling import SampleLimits, sample_labelled_texts, sample_texts


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, f"{doc_id:010d}") for doc_id in range(2000)])


def test_stratified_sample_keeps_rare_label_and_weights_estimate_counts(spark, docs):
    labels_df = labels(
        spark,
        [
            (doc_id, None if doc_id >= 1800 else int(doc_id < 40))
            for doc_id in range(2000)
        ],
    )
    sample = sample_labelled_texts(
        docs, labels_df, SampleLimits(rows=200, text_bytes=10**6)
    )
    assert Counter(sample.labels)[1] == 40 and len(sample.texts) <= 200
    assert sample.weights[sample.labels == 0].sum() == pytest.approx(1760, rel=0.25)


def test_sample_respects_limits_and_is_deterministic(docs):
    limits = SampleLimits(rows=100, text_bytes=305)
    sample = sample_texts(docs, limits)
    assert len(sample) == 30
    assert sample_texts(docs.repartition(7), limits) == sample


def test_duplicate_texts_are_sampled_once(spark):
    duplicates_df = documents(spark, [(1, "same")] * 50 + [(2, "same"), (3, "other")])
    assert sorted(
        sample_texts(duplicates_df, SampleLimits(rows=100, text_bytes=1000)).to_pylist()
    ) == ["other", "same"]
