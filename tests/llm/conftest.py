"""Fixtures for the tokenizers and the corpus used in end-to-end query tests."""

import pyarrow.parquet as pq
import pytest

from tillhouse.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tillhouse.llm.tokens.encoding import Vocabulary


@pytest.fixture(scope="session")
def byte_vocabulary() -> Vocabulary:
    return Vocabulary.load(STORAGE_TOKENIZER)


@pytest.fixture(scope="session")
def word_vocabulary() -> Vocabulary:
    return Vocabulary.load(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_table(corpus_dir):
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
