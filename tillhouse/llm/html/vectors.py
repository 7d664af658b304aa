"""Feature extraction for the block labeller: tag paths, hashed words and structural features."""

import zlib
from collections.abc import Sequence
from functools import lru_cache
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.html.blocks import ARTICLE_TAGS, Block, Element, ContentHint, Page
from tillhouse.llm.numerics.ngrams import CodePointBatch, is_visible

PATH_BITS = 64
WORD_BITS = 6
NUM_STRUCTURAL_FEATURES = 16

# A path sets many bits, so scale them down to a combined weight of roughly one feature.
PATH_WEIGHT = np.float32(0.2)

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
NON_WRAPPER_TAGS = frozenset({"aside", "footer", "nav"})


class TagPath(NamedTuple):
    """Bitmask of the hashed tags and names from the root to an element, plus the content hints on that path."""

    bits: int = 0
    in_article: bool = False
    in_article_tag: bool = False
    in_furniture: bool = False


@lru_cache(maxsize=4096)
def _bits(tag: str, names: tuple[str, ...]) -> int:
    """Hash the tag into the lower half of a bitmask and the names into the upper half."""
    half = PATH_BITS // 2
    positions = {
        zlib.crc32(tag.encode()) % half,
        *(half + zlib.crc32(name.encode()) % half for name in names),
    }
    return sum(1 << position for position in positions)


def _find_layout_wrappers(page: Page) -> set[Element]:
    """Find wrappers that could be mistaken for boilerplate, such as a page-wide form or a ``with-sidebar`` layout.

    The first article with a title always counts, as do its ancestors that contain most of the prose.
    If there is no such article, the search starts from the first title or other article hint.
    """
    articles = [element for element in page.elements if element.tag in ARTICLE_TAGS]
    titles = [element for element in page.elements if element.tag == "h1"]
    hinted_articles = [
        element for element in page.elements if element.hint is ContentHint.ARTICLE
    ]
    titled_articles = [element for element in articles if element.has_title]
    element, wrappers = next(
        iter(titled_articles or titles or hinted_articles or articles), None
    ), set(titled_articles[:1])
    while element:
        if (
            2 * element.prose > page.elements[0].prose
            and element.tag not in NON_WRAPPER_TAGS
        ):
            wrappers.add(element)
        element = element.parent
    return wrappers


def compute_tag_paths(page: Page) -> list[TagPath]:
    """Return the tag path of each block in the page."""
    wrappers = _find_layout_wrappers(page)
    paths = {page.elements[0]: TagPath()}
    for element in page.elements[1:]:
        parent_path = paths[element.parent]
        is_header = "header" in (element.tag, *element.names)
        is_content = (
            parent_path.in_article and element.has_title
            if is_header
            else element in wrappers
        )
        paths[element] = TagPath(
            parent_path.bits | _bits(element.tag, element.names),
            parent_path.in_article
            or element.hint is ContentHint.ARTICLE
            or element.tag in ARTICLE_TAGS,
            parent_path.in_article_tag or element.tag == "article",
            parent_path.in_furniture
            or (element.hint is ContentHint.FURNITURE and not is_content),
        )
    return [paths[block.element] for block in page.blocks]


def _aggregate_article_hints(paths: list[TagPath]) -> TagPath:
    """Combine the article hints of all non-boilerplate paths into page-level flags."""
    content_paths = [path for path in paths if not path.in_furniture]
    return TagPath(
        0,
        any(path.in_article for path in content_paths),
        any(path.in_article_tag for path in content_paths),
    )


def _compute_structural_features(
    block: Block, path: TagPath, page_hints: TagPath, page_prose: int
) -> tuple[float, ...]:
    element = block.element
    parent = element.parent or element
    return (
        2.0 * path.in_furniture,
        path.in_article,
        path.in_article_tag,
        page_hints.in_article and not path.in_article,
        page_hints.in_article_tag and not path.in_article_tag,
        block.link_share,
        min(log1p(len(block.text)), 7) / 4,
        block.text[-1] in ".!?",
        2.0 * ("©" in block.text),
        element.tag == "p",
        element.tag == "h1",
        element.tag in HEADING_TAGS,
        parent.has_title,
        parent.prose / (page_prose or 1),
        element.depth - block.shared_depth > 1,
        min(element.depth - block.shared_depth, 4) / 4,
    )


def _compute_word_vectors(blocks: list[Block]) -> np.ndarray:
    code_points = CodePointBatch(
        pa.array([block.text for block in blocks], pa.large_string()), lower_case=True
    )
    starts, stops, rows = code_points.words(is_visible)
    flat_indices = rows.astype(np.intp) << WORD_BITS | code_points.span_hashes(
        starts, stops
    ) >> (32 - WORD_BITS)
    counts = (
        np.bincount(flat_indices, minlength=len(blocks) << WORD_BITS)
        .reshape(-1, 2**WORD_BITS)
        .astype(np.float32)
    )
    return counts / (counts.sum(axis=1, keepdims=True) + 2)


def vectorise_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Build a feature matrix with one row per block, in page and block order."""
    path_bits, structural_features = [], []
    for page in pages:
        paths = compute_tag_paths(page)
        page_hints, page_prose = _aggregate_article_hints(paths), page.elements[0].prose
        path_bits += [path.bits for path in paths]
        structural_features += [
            _compute_structural_features(block, path, page_hints, page_prose)
            for block, path in zip(page.blocks, paths, strict=True)
        ]
    return np.hstack(
        [
            np.unpackbits(np.array(path_bits, np.uint64).view(np.uint8)).reshape(
                -1, PATH_BITS
            )
            * PATH_WEIGHT,
            _compute_word_vectors([block for page in pages for block in page.blocks]),
            np.array(structural_features, np.float32).reshape(
                -1, NUM_STRUCTURAL_FEATURES
            ),
        ]
    )
