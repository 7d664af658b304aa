"""Test the pipeline end to end on a corpus with known cases for each stage. All texts are synthetic."""

from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    TYPICAL_TEXT,
    VERY_LONG_TEXT,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.test_quality import make_low_quality_text
from tests.support.compare import as_dicts, to_dict_by_key
from tillhouse.llm.corpus import Corpus
from tillhouse.session import create_local_df
from tillhouse.storage.scratch import materialize

CLEAN_DOC_IDS = set(range(120))
LOW_QUALITY_DOC_IDS = set(range(200, 230))
NO_LANGUAGE, COPY, NEAR_COPY, LEAK = range(300, 304)


def write_corpus(spark, output_dir, doc_rows, label_rows, benchmark_texts):
    docs = documents(spark, doc_rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_local_df(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    create_local_df(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = Random(0)
    languages = zip(CLEAN_DOC_IDS, cycle(["ka", "zu"]))
    doc_rows = [
        (n, prose(rng, 3000 if n == 0 else 80, lang), lang, f"s{n % 3}")
        for n, lang in languages
    ]
    doc_rows += [
        (doc_id, make_low_quality_text(rng), "ka", "s0")
        for doc_id in LOW_QUALITY_DOC_IDS
    ]
    benchmark_text = prose(rng, 30)
    doc_rows += [
        (NO_LANGUAGE, " ".join(map(str, range(50))), "ka", "s0"),
        (COPY, doc_rows[1][1], "zu", "s1"),
        (NEAR_COPY, f"{doc_rows[0][1]} kati", "ka", "s1"),
        (LEAK, f"{prose(rng, 200)} {benchmark_text}", "ka", None),
    ]
    label_rows = [
        (doc_id, int(doc_id in CLEAN_DOC_IDS), 0)
        for doc_id in CLEAN_DOC_IDS | LOW_QUALITY_DOC_IDS
        if doc_id % 3
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        doc_rows,
        label_rows,
        [benchmark_text],
    )


def test_each_stage_drops_only_expected_documents(spark, planted_dir):
    docs = Corpus(spark, planted_dir).documents
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, planted_dir))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            set(to_dict_by_key(docs.exceptAll(filtered_df), "doc_id", "text"))
        )
        docs = filtered_df
    assert dropped_ids_by_stage == [
        {NO_LANGUAGE},
        LOW_QUALITY_DOC_IDS,
        {COPY, NEAR_COPY},
        {LEAK},
    ]


def test_run_packs_exactly_the_clean_documents(spark, planted_dir):
    assert {
        piece["doc_id"] for piece in as_dicts(corpus_pipeline.run(spark, planted_dir))
    } == CLEAN_DOC_IDS


def test_stages_handle_edge_case_rows_and_conflicting_column_names(spark, planted_dir):
    docs = edge_case_df = make_edge_case_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == edge_case_df.dtypes
    expected_texts = [
        TYPICAL_TEXT,
        EDGE_CASE_ROWS[6][1],
        EDGE_CASE_ROWS[7][1],
        VERY_LONG_TEXT,
    ]
    assert sorted(row["text"] for row in as_dicts(docs)) == sorted(expected_texts)
    assert (
        corpus_pipeline.pack(spark, docs, planted_dir).where("start = 0").count() == 4
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
