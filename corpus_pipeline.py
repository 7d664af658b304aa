"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. The first four stages filter ``docs`` and preserve all input columns,
regardless of their names. Empty input produces empty output. Rows are filtered on their text:
null or duplicate IDs and null languages or sources never cause a row to be dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import Corpus, select_training_labels
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import fit_language_model, filter_by_language
from tillhouse.llm.quality import fit_quality_model, filter_by_quality
from tillhouse.llm.queries import PACKING_TOKENIZER, piece_checksums
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tokens.encoding import Vocabulary
from tillhouse.llm.tokens.packing import pack_mixture
from tillhouse.storage.scratch import create_run_folder, save


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not clearly match a language labelled in ``docs``."""
    return filter_by_language(
        docs, fit_language_model(docs, select_training_labels(docs, "lang"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive or classified as low quality.

    The model is trained on the full corpus's labelled documents, including low-quality ones that earlier stages drop.
    """
    corpus = Corpus(spark, sf_dir)
    return filter_by_quality(
        docs,
        fit_quality_model(
            corpus.documents, select_training_labels(corpus.labels, "quality")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into sequences. A null or empty text becomes one EOS token."""
    return piece_checksums(pack_mixture(docs, Vocabulary.load(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed pieces.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and read
    back by the next stage, so losing an executor never forces an earlier stage to be recomputed.
    """
    run_folder = create_run_folder(spark, "corpus_pipeline")
    docs = Corpus(spark, sf_dir).documents
    previous_stage_name = None
    for stage_name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), run_folder / stage_name)
        if previous_stage_name:
            run_folder.remove(run_folder / previous_stage_name)
        previous_stage_name = stage_name
    return docs
