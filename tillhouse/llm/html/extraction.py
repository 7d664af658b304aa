"""Main-text extraction with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model"
(WWW 2020). A page is a sequence of leaf blocks. A bidirectional LSTM over their feature vectors
classifies each block in the context of the whole page, and the content blocks form the main text.
"""

from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.html.blocks import Page, parse_page
from tillhouse.llm.html.layouts import generate_synthetic_pages
from tillhouse.llm.html.vectors import HEADING_TAGS, vectorise_blocks, compute_tag_paths
from tillhouse.llm.numerics.lstm import BiLstm, fit_bilstm
from tillhouse.llm.sampling import MIB, SampleLimits, sample_texts
from tillhouse.llm.workers import Columns, with_text_columns

TRAINING_SAMPLE = SampleLimits(rows=200, text_bytes=8 * MIB)
NUM_SYNTHETIC_PAGES = 1200
HIDDEN_SIZE = 24
EPOCHS = 6

# Longer training pages are split into sequences of this many blocks to truncate backpropagation through time.
TRAINING_SEQUENCE_LENGTH = 64

# Blocks with at least this link density are treated as menus, unless they are paragraphs or headings.
MENU_LINK_DENSITY = 0.8

# Batching more pages together reduces the number of LSTM steps per page.
PAGE_CHUNK_BYTES = MIB


def _labels_from_markup(page: Page) -> np.ndarray:
    """Derive a weak content label for each block from the page's article markup. All false if there is none."""
    paths = compute_tag_paths(page)
    has_article_tag = any(
        path.in_article_tag and not path.in_furniture for path in paths
    )
    return np.array(
        [
            (path.in_article_tag if has_article_tag else path.in_article)
            and not path.in_furniture
            and (
                block.link_share < MENU_LINK_DENSITY
                or block.element.tag in {"p", *HEADING_TAGS}
            )
            for block, path in zip(page.blocks, paths, strict=True)
        ],
        bool,
    )


def fit_block_labeller(
    pages: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> BiLstm:
    """Train on a sample of ``pages`` (``page_id``, ``html``) within ``limits``. No manual labels are needed.

    Sampled pages with article markup provide weak labels, and words from all sampled pages populate
    synthetic layouts. If there are no pages, the model trains on the synthetic layouts alone.
    """
    sample = sample_texts(
        pages.select(col("page_id").alias("doc_id"), col("html").alias("text")), limits
    )
    parsed_pages = [parse_page(html) for html in sample.to_pylist()]
    examples = [
        (page, labels)
        for page in parsed_pages
        if (labels := _labels_from_markup(page)).any()
    ]
    words = [
        word
        for page in parsed_pages
        for block in page.blocks
        for word in block.text.split()
    ]
    sequences, targets = [], []
    for page, labels in examples + generate_synthetic_pages(words, NUM_SYNTHETIC_PAGES):
        split_indices = range(
            TRAINING_SEQUENCE_LENGTH, len(labels), TRAINING_SEQUENCE_LENGTH
        )
        sequences += np.split(vectorise_blocks([page]), split_indices)
        targets += np.split(labels, split_indices)
    return fit_bilstm(sequences, targets, HIDDEN_SIZE, EPOCHS)


def _extract_main_text_batch(labeller: BiLstm, htmls: pa.Array) -> Columns:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    margins = labeller.margins(
        vectorise_blocks(pages), np.array([len(page.blocks) for page in pages])
    )
    is_content = iter((margins > 0).tolist())
    content_blocks = [
        compress(page.blocks, list(islice(is_content, len(page.blocks))))
        for page in pages
    ]
    return {
        "text": [
            "\n\n".join(block.text for block in blocks) for blocks in content_blocks
        ]
    }


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page: its content blocks in order, separated by blank lines.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, and any existing ``text`` column is replaced.
    """
    return with_text_columns(
        pages,
        "html",
        partial(_extract_main_text_batch, labeller),
        "text string",
        PAGE_CHUNK_BYTES,
    )
