"""Vectorised hashing of character and word n-grams over a batch of texts."""

import unicodedata
from collections.abc import Callable
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.numerics.linear import SparseRows

MAX_NGRAM_LENGTH = 4

# Added before and after each text so that no n-gram spans two texts and every text has at least one n-gram.
PADDING = " " * (MAX_NGRAM_LENGTH - 1)

# Lookup tables stop here, which covers emoji. Higher code points, mostly ideographs, are treated as letters.
FIRST_UNCLASSIFIED_CODE_POINT = 0x20000

# Odd multipliers: 2^64 and 2^32 divided by the golden ratio, and the 64-bit FNV prime.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
HASH_BASE = 0x100000001B3


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def is_visible(character: str) -> bool:
    return not character.isspace()


def _lower_case_code(character: str) -> np.uint32:
    return np.uint32(ord(character.lower()[0]))


@cache
def _build_lookup_table(of_character: Callable[[str], object]) -> np.ndarray:
    return np.array(
        [
            of_character(chr(code_point))
            for code_point in range(FIRST_UNCLASSIFIED_CODE_POINT + 1)
        ]
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 32-bit values into a 32-bit hash."""
    return ((first ^ first >> 15) + second) * GOLDEN_RATIO_32


class WordSpans(NamedTuple):
    """Start and stop offsets of each word, and the row index of its source text."""

    starts: np.ndarray
    stops: np.ndarray
    rows: np.ndarray


class CodePointBatch:
    """A batch of texts stored as a single code point array. Text ``i`` starts at offset ``firsts[i]``."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        strings = texts.to_pylist()
        self.count = len(strings)
        self._sizes = np.array([len(text) + len(PADDING) for text in strings], np.int64)
        self.firsts = np.cumsum(self._sizes) - self._sizes + len(PADDING)
        self.codes = np.frombuffer(
            PADDING.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        if lower_case:
            lower_case_codes = _build_lookup_table(_lower_case_code).take(
                self.codes, mode="clip"
            )
            self.codes = np.where(
                self.codes < FIRST_UNCLASSIFIED_CODE_POINT, lower_case_codes, self.codes
            )

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the source text for each n-gram."""
        return np.repeat(np.arange(self.count, dtype=np.uint32), self._sizes)

    def ngrams(self, max_length: int) -> list[np.ndarray]:
        """Return the 32-bit hash of the character n-gram at each position, for n from 1 to ``max_length``."""
        hashes = [self.codes[: len(self.rows)] * GOLDEN_RATIO_32]
        for offset in range(1, max_length):
            hashes.append(
                combine_hashes(hashes[-1], self.codes[offset : offset + len(self.rows)])
            )
        return hashes

    def words(self, is_word_char: Callable[[str], bool]) -> WordSpans:
        word_mask = _build_lookup_table(is_word_char).take(self.codes, mode="clip")
        starts, stops = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        counts = np.diff(np.searchsorted(starts, self.firsts), append=len(starts))
        return WordSpans(
            starts, stops, np.repeat(np.arange(self.count, dtype=np.uint32), counts)
        )

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return 32-bit hashes of the spans from ``starts`` to ``stops``. The offset arrays may be multidimensional."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(self.codes), HASH_BASE, np.uint64)) * self.codes,
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(len(self.codes), pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        return (
            (prefix_sums[stops] - prefix_sums[starts])
            * (inverse_powers[starts] * GOLDEN_RATIO_64)
            >> 32
        ).astype(np.uint32)


def compute_sqrt_frequencies(
    num_texts: int, bits: int, *features: tuple[np.ndarray, np.ndarray]
) -> SparseRows:
    """Bucket (rows, hashes) pairs into ``2**bits`` columns and return the square roots of the relative frequencies.

    Each row has unit L2 norm, so the same model works for both short and long texts.
    """
    if num_texts > 2 ** (32 - bits):
        raise ValueError(f"{num_texts} texts are too many for one chunk")
    keys = np.concatenate(
        [rows << bits | hashes >> (32 - bits) for rows, hashes in features]
    )
    keys.sort()
    run_offsets = np.flatnonzero(
        np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    )
    unique_keys = keys[run_offsets[:-1]]
    row_offsets = np.append(
        np.searchsorted(unique_keys, np.arange(num_texts, dtype=np.uint32) << bits),
        len(unique_keys),
    )
    sizes = np.diff(row_offsets)
    totals = np.diff(run_offsets[row_offsets]).astype(np.float32)
    values = np.sqrt(np.diff(run_offsets).astype(np.float32) / np.repeat(totals, sizes))
    return SparseRows(
        sizes, (unique_keys & 2**bits - 1).astype(np.intp), values, 2**bits
    )
