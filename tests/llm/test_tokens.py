"""Test token encoding, storage and counts against the tokenizers library run on unsplit texts."""

import hashlib
import json
import math
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    prose,
    unpack_token_ids,
)
from tests.support.compare import as_dicts, to_dict_by_key
from tillhouse.llm.tokens.counts import (
    context_limit_stats,
    length_histogram,
    length_quantiles,
)
from tillhouse.llm.tokens.encoding import EOS_TOKEN_ID, Encoder, Vocabulary
from tillhouse.llm.tokens.store import TokenStore, train_dictionary, write_token_store
from tillhouse.session import default_settings

FRAGMENTS = [
    *" \n\t\r.,'!aZs1é×Σ\u0301  \u0085\u3000語😀",
    "  ",
    "\n\n",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    max_size=6,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_cached_encoding_matches_reference_tokenizer(request, name):
    vocabulary = request.getfixturevalue(name)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_to_lists(vocabulary.encoder, texts) == [
            encode_with_reference_tokenizer(vocabulary, text) for text in texts
        ]

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(byte_vocabulary, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokens.encoding.REMEMBERED_PIECES", 1500)
    encoder = Encoder(byte_vocabulary.definition)
    texts = [prose(Random(seed), 5000) for seed in range(3)]
    assert [encode_to_lists(encoder, [text])[0] for text in texts] == [
        encode_with_reference_tokenizer(byte_vocabulary, t) for t in texts
    ]


def test_encodes_whole_texts_when_tokenizer_merges_across_splits(byte_vocabulary):
    definition = json.loads(byte_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary("prefixed", json.dumps(definition))
    assert encode_to_lists(vocabulary.encoder, ["One, two.\nThree"]) == [
        encode_with_reference_tokenizer(vocabulary, "One, two.\nThree")
    ]


@pytest.fixture(scope="module")
def short_texts():
    rng = Random(0)
    return {
        doc_id: prose(rng, rng.randint(5, 60))
        for doc_id in rng.sample(range(10_000), 900)
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, short_texts, byte_vocabulary):
    with default_settings(spark, NO_COALESCE_CONF):
        store_dir = tmp_path_factory.mktemp("a store")
        return write_token_store(
            documents(spark, short_texts.items()), str(store_dir), byte_vocabulary
        )


def test_store_round_trips_all_documents_in_id_order(
    store, short_texts, byte_vocabulary
):
    rows = sorted(
        as_dicts(TokenStore(store.spark, store.path).read()),
        key=lambda row: row["doc_id"],
    )
    expected = [
        [
            *encode_with_reference_tokenizer(byte_vocabulary, short_texts[doc_id]),
            EOS_TOKEN_ID,
        ]
        for doc_id in sorted(short_texts)
    ]
    assert [unpack_token_ids(row["ids"]) for row in rows] == expected
    assert [row["start"] for row in rows] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]
    assert store.index.select("shard").distinct().count() > 1


def test_document_lookup_needs_only_one_seek_and_the_dictionary(
    store, short_texts, byte_vocabulary
):
    doc_id = max(short_texts)
    expected = [
        *encode_with_reference_tokenizer(byte_vocabulary, short_texts[doc_id]),
        EOS_TOKEN_ID,
    ]
    assert [
        unpack_token_ids(row["ids"])
        for row in as_dicts(store.read(f"doc_id = {doc_id}"))
    ] == [expected]

    entry = store.index.where(f"doc_id = {doc_id}").first()
    with open(f"{store.path}/dictionary", "rb") as file, open(
        f"{store.path}/shards/{entry.file}", "rb"
    ) as shard:
        dictionary = file.read()
        assert shard.read(32) == hashlib.sha256(dictionary).digest()
        shard.seek(entry.byte_offset)
        frame = shard.read(entry.n_bytes)
    ids = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(ids, "<u2").tolist() == expected


def test_dictionary_improves_compression_of_short_documents(
    store, short_texts, byte_vocabulary
):
    arrays = (
        np.array(
            [*encode_with_reference_tokenizer(byte_vocabulary, text), EOS_TOKEN_ID],
            "<u2",
        )
        for text in short_texts.values()
    )
    size_without_dictionary = sum(
        len(zstandard.compress(ids.tobytes())) for ids in arrays
    )
    assert (
        store.index.groupBy().sum("n_bytes").first()[0] < 0.8 * size_without_dictionary
    )


@pytest.mark.parametrize(
    "arrays",
    [
        [],
        [b"\x02\x00"] * 50_000,
        [b"\x07\x00" * 40_000] * 20,
        [bytes(10**6), *[b"ab"] * 20],
    ],
)
def test_dictionary_training_handles_degenerate_samples(arrays):
    dictionary = zstandard.ZstdCompressionDict(train_dictionary(arrays))
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(b"\x07\x00" * 9)
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == b"\x07\x00" * 9


def test_stores_edge_case_rows_and_ignores_shard_from_failed_attempt(
    spark, tmp_path, byte_vocabulary
):
    store = write_token_store(
        make_edge_case_documents(spark), str(tmp_path), byte_vocabulary
    )
    (tmp_path / "shards" / "000000-999999.bin").write_bytes(b"half written")
    rows = sorted(as_dicts(store.read()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in rows] == [None, -7, 1, 2, 3, 4, 5, 5, 5, 2**62]
    expected = sorted(
        [*encode_with_reference_tokenizer(byte_vocabulary, text), EOS_TOKEN_ID]
        for _, text, *_ in EDGE_CASE_ROWS
    )
    assert sorted(unpack_token_ids(row["ids"]) for row in rows) == expected


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, tmp_path, byte_vocabulary
):
    # The text is deliberately corrupted with an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    expected = encode_with_reference_tokenizer(byte_vocabulary, "a\ufffdb")
    assert unpack_token_ids(
        write_token_store(docs, str(tmp_path), byte_vocabulary).read().first().ids
    ) == [*expected, EOS_TOKEN_ID]
    assert length_histogram(docs, byte_vocabulary).first().length == len(expected)


def test_read_raises_on_dictionary_hash_mismatch(spark, tmp_path, byte_vocabulary):
    store = write_token_store(
        documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), byte_vocabulary
    )
    shard = next((tmp_path / "shards").glob("*.bin"))
    # Deliberately corrupt the shard header so that its dictionary hash no longer matches.
    shard.write_bytes(bytes(32) + shard.read_bytes()[32:])
    with pytest.raises(PySparkException, match="another dictionary"):
        store.read().collect()


def test_empty_input_produces_empty_store_and_counts(spark, tmp_path, byte_vocabulary):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), byte_vocabulary)
        .read()
        .isEmpty()
    )
    histogram = length_histogram(documents(spark, []), byte_vocabulary)
    assert (
        context_limit_stats(histogram).isEmpty()
        and length_quantiles(histogram, [0.5]).isEmpty()
    )


def test_context_limit_stats_match_per_document_truncation(
    spark, short_texts, byte_vocabulary
):
    texts = [*short_texts.values(), None, "", prose(Random(0), 400)]
    lengths = np.array(
        [len(encode_with_reference_tokenizer(byte_vocabulary, text)) for text in texts]
    )
    histogram = length_histogram(documents(spark, enumerate(texts)), byte_vocabulary)
    assert sorted(
        as_dicts(context_limit_stats(histogram)), key=lambda row: row["context_limit"]
    ) == [
        {
            "context_limit": limit,
            "documents": (lengths == limit).sum(),
            "documents_cut": (lengths > limit).sum(),
            "quantile": (lengths <= limit).mean(),
            "truncated_tokens": np.minimum(lengths, limit).sum(),
            "total_documents": len(lengths),
            "total_tokens": lengths.sum(),
        }
        for limit in range(lengths.max() + 1)
    ]


def test_quantiles_of_edge_case_rows_use_nearest_rank(spark, byte_vocabulary):
    lengths = sorted(
        len(encode_with_reference_tokenizer(byte_vocabulary, text))
        for _, text, *_ in EDGE_CASE_ROWS
    )
    deciles = range(11)
    actual = length_quantiles(
        length_histogram(make_edge_case_documents(spark), byte_vocabulary),
        [decile / 10 for decile in deciles],
    )
    expected = {
        decile / 10: lengths[max(math.ceil(decile * len(lengths) / 10), 1) - 1]
        for decile in deciles
    }
    assert to_dict_by_key(actual, "quantile", "length") == expected
