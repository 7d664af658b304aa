"""Cached text encoding using a tokenizer file from the ``tokenizers`` library.

The library spends most of its time re-encoding repeated words. To avoid this, texts are split at
boundaries where its pre-tokenizer is guaranteed to split, and only pieces missing from the
per-process cache are tokenized. The token ids match those from encoding the whole text.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.workers import slice_binaries, flatten_bytes

EOS_TOKEN_ID = 2

# Each distinct word is looked up once per chunk, so larger chunks save more lookups.
ENCODING_CHUNK_BYTES = 2**21

# Per-process cache capacity: about 130 MB.
REMEMBERED_PIECES = 690_000
MAX_CACHED_PIECE_BYTES = 32

PIECES_PER_CALL = 1024

# Covers every kind of split boundary, to check that pre-splitting preserves a tokenizer's output.
SPLIT_PROBE_TEXT = (
    "It's 12  o'clock, Zoé.\nNext line,\n\nand\tÉ é\r\nmore... a.b,c 1,000.5 \n (done).\n"
    + string.punctuation
)


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


def _piece_start_mask(content: np.ndarray) -> np.ndarray:
    """Mark split points in UTF-8 bytes: whitespace after a word, a full stop or comma after a letter, or a line start."""
    is_visible = content - np.uint8(0x21) <= 0x7E - 0x21
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= content[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_letter = (content | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_newline = content == ord("\n")
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & (is_newline[1:] | (content[1:] == ord(" ")))
    is_start[1:-1] |= is_letter[:-1] & (
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_start


class Encoder:
    """A tokenizer with a cache of encoded pieces. Pre-splitting is disabled if it would change the token ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._known: dict[bytes, bytes] = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = SPLIT_PROBE_TEXT + "".join(
            f" {token.content} a\n{token.content}\nb" for token in added_tokens
        )
        self._may_cut = (
            self._encode(pa.array([probe]), cut=True).ids.tobytes()
            == self._ask([probe.encode()])[0]
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> EncodedBatch:
        """Encode each text as token ids, appending ``end_id`` if given. Null texts are treated as empty."""
        ids, bounds = self._encode(texts, self._may_cut)
        if end_id is None:
            return EncodedBatch(ids, bounds)
        return EncodedBatch(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _encode(self, texts: pa.Array, cut: bool) -> EncodedBatch:
        content, text_bounds = flatten_bytes(
            texts.cast(pa.large_string()).fill_null("")
        )
        is_start = (
            _piece_start_mask(content) if cut else np.zeros(len(content) + 1, bool)
        )
        is_start[text_bounds] = True
        piece_bounds = np.flatnonzero(is_start)
        pieces = slice_binaries(content, piece_bounds).dictionary_encode()
        distinct_ids = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        raw_ids, byte_bounds = flatten_bytes(
            pa.array(distinct_ids, pa.large_binary()).take(pieces.indices)
        )
        bounds = (
            byte_bounds[np.searchsorted(piece_bounds, text_bounds)]
            // self.id_type.itemsize
        )
        return EncodedBatch(raw_ids.view(self.id_type), bounds)

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        for miss_indices in batched(
            [i for i, ids in enumerate(encoded) if ids is None], PIECES_PER_CALL
        ):
            self._make_room(len(miss_indices))
            for i, ids in zip(
                miss_indices, self._ask([pieces[i] for i in miss_indices]), strict=True
            ):
                encoded[i] = ids
                if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                    self._known[pieces[i]] = ids
        return encoded

    def _make_room(self, n_pieces: int) -> None:
        """Evict the newest quarter of the cache if it would overflow, since frequent words tend to be cached first."""
        if len(self._known) + n_pieces > REMEMBERED_PIECES:
            for _ in range(len(self._known) // 4):
                self._known.popitem()

    def _ask(self, pieces: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [piece.decode() for piece in pieces], add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so executors do not need access to its file."""

    name: str
    definition: str

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer file. Relative paths resolve against ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        return cls(path.name, path.read_text(encoding="utf-8"))

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, reused across tasks."""
        return _get_encoder(self.definition)
