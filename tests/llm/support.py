"""Helpers for building small test corpora. All languages, texts and insults are synthetic."""

import zlib
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillhouse.llm.tokens.encoding import Vocabulary
from tillhouse.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ti mo ru ne sa po li ha yu wen dor".split(),
    "zu": "zu sch ei öst ber ung ach ü pf lich tz ge".split(),
    "жи": "жи да но ет ол ве ра ский по ми ту ль".split(),
}


def prose(rng: Random, words: int, language: str = "ka") -> str:
    generated_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        for word in generated_words
    )


TYPICAL_TEXT = prose(Random(1), 60)
VERY_LONG_TEXT = prose(Random(2), 120_000)

# Covers nulls in every column, texts without words, a duplicate row, a duplicate ID, and a text larger than a chunk.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "ka", "web"),
    (3, " \t\r\n\x0b\x0c", "ka", None),
    (4, "12 + 34 = 46", None, "web"),
    (5, TYPICAL_TEXT, "ka", "web"),
    (5, TYPICAL_TEXT, "ka", "web"),
    (5, prose(Random(3), 60, "zu"), "zu", "books"),
    (None, prose(Random(4), 60), "ka", "web"),
    (-7, "İ Ǆ ß 😀 \x00 𠀀 a b <|endoftext|>", "zu", ""),
    (2**62, VERY_LONG_TEXT, "ka", "books"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key document text_hash salt rank label weight score kept fingerprint words position seed queue length ids start "
    "n_words lang_pred spans predicted"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    return create_local_df(
        spark, ((*row, None, None)[:4] for row in rows), DOCUMENT_SCHEMA
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, label int")


@cache
def _tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


def encode_with_reference_tokenizer(
    vocabulary: Vocabulary, text: str | None
) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and return its token IDs."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
