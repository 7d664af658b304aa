"""Queries that run each operator with its production parameters on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length, lower, lpad

from tillhouse.llm.corpus import Corpus, held_out, select_training_labels
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.html.extraction import extract_main_text, fit_block_labeller
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.tokens.counts import context_limit_stats, length_histogram
from tillhouse.llm.tokens.encoding import Vocabulary
from tillhouse.llm.tokens.packing import pack_mixture
from tillhouse.llm.tokens.store import write_token_store
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_list
from tillhouse.storage.scratch import create_run_folder

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

URL_LIST = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store and read back each one's offset, token count and checksum."""
    vocabulary = Vocabulary.load(STORAGE_TOKENIZER)
    store = write_token_store(
        Corpus(spark, data_dir).documents,
        create_run_folder(spark, "tokens").path,
        vocabulary,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words replaced."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per context limit, the document count at that length, the fraction that fit and the tokens retained."""
    return context_limit_stats(
        length_histogram(
            Corpus(spark, data_dir).documents, Vocabulary.load(STORAGE_TOKENIZER)
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = Corpus(spark, data_dir).pages
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL list, falling back to rules mined from listed pages."""
    return classify_urls(
        Corpus(spark, data_dir).pages.select("page_id", "url"),
        create_url_list(spark, URL_LIST),
    ).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = Corpus(spark, data_dir).documents
    model = fit_language_model(docs, select_training_labels(docs, "lang"))
    return identify_languages(
        docs.select("doc_id", held_out().alias("held_out"), "text"), model
    ).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its probability of good quality and whether it passes the filter."""
    corpus = Corpus(spark, data_dir)
    model = fit_quality_model(
        corpus.documents, select_training_labels(corpus.labels, "quality")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(corpus.documents, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "score", "tier"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model fitted on the training split."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity_model(
        corpus.documents, select_training_labels(corpus.labels, "toxic")
    )
    scored = score_toxicity(corpus.documents, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "spans"
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source mixture, and return each piece's position.

    Sources with less than one token per sequence are pooled into a single share.
    """
    return piece_checksums(
        pack_mixture(
            Corpus(spark, data_dir).documents, Vocabulary.load(PACKING_TOKENIZER)
        )
    )
