"""Test sequence packing against a step-by-step simulation of deficit round-robin."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    prose,
    unpack_token_ids,
)
from tests.support.compare import as_dicts, assert_same_rows
from tillhouse.llm.tokens.encoding import EOS_TOKEN_ID
from tillhouse.llm.tokens.packing import assemble_sequences, pack_mixture
from tillhouse.llm.tokens.round_robin import QUANTUM_SCALE, Schedule
from tillhouse.session import default_settings

CONTEXT_LENGTH = 64


def simulate_interleaving(lengths, shares, context_length):
    """Simulate deficit round-robin and return the source queue index of each output token."""
    remaining, deficits, output, active_mask = (
        list(lengths),
        [0] * len(lengths),
        [],
        None,
    )
    while any(remaining):
        if active_mask != (
            active_mask := [token_count > 0 for token_count in remaining]
        ):
            weights = [
                share * is_active for share, is_active in zip(shares, active_mask)
            ]
            weights = weights if any(weights) else list(remaining)
            quanta = [
                weight * context_length * QUANTUM_SCALE // sum(weights)
                for weight in weights
            ]
        for queue, quantum in enumerate(quanta):
            token_budget, deficits[queue] = divmod(
                deficits[queue] + quantum, QUANTUM_SCALE
            )
            output += [queue] * min(token_budget, remaining[queue])
            remaining[queue] -= min(token_budget, remaining[queue])
    return output


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(0, 20)), min_size=1, max_size=5),
    st.integers(1, 16),
)
def test_closed_form_schedule_matches_simulation(queues, context_length):
    lengths = [length for length, _ in queues]
    shares = [Fraction(share, 7) for _, share in queues]
    schedule = Schedule(lengths, shares, context_length)
    output = simulate_interleaving(lengths, shares, context_length)
    emitted_counts = Counter()
    for position, queue in enumerate(output):
        (queue_offset,), (output_offset,) = schedule.turns(
            queue, emitted_counts[queue], emitted_counts[queue] + 1
        )
        assert output_offset + emitted_counts[queue] - queue_offset == position
        emitted_counts[queue] += 1


def test_schedules_100_trillion_tokens_without_overflow():
    lengths = [7 * 10**13, 3 * 10**13, 5]
    schedule = Schedule(lengths, [Fraction(length) for length in lengths], 4096)
    last_turns = [
        schedule.turns(queue, length - 1, length)
        for queue, length in enumerate(lengths)
    ]
    assert max(
        output_offsets[0] + length - queue_offsets[0]
        for (queue_offsets, output_offsets), length in zip(last_turns, lengths)
    ) == sum(lengths)


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = rng.choices(["web", "books", "code", None], [10, 4, 3, 1], k=300)
    return [
        (doc_id, prose(rng, rng.randint(0, 50)), None, source)
        for doc_id, source in enumerate(sources)
    ]


def sort_by_output_position(pieces_df):
    return sorted(
        as_dicts(pieces_df), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )


def assert_contiguous(pieces, context_length):
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, context_length
        )
        assert (
            0
            < piece["length"]
            == len(unpack_token_ids(piece["ids"]))
            <= context_length - piece["offset"]
        )
        position += piece["length"]


def test_packs_each_token_once_and_preserves_source_mix_per_window(
    spark, rows, word_vocabulary
):
    pieces = sort_by_output_position(
        pack_mixture(documents(spark, rows), word_vocabulary, window=CONTEXT_LENGTH)
    )
    assert_contiguous(pieces, CONTEXT_LENGTH)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert tokens_by_doc == {
        doc_id: [*encode_with_reference_tokenizer(word_vocabulary, text), EOS_TOKEN_ID]
        for doc_id, text, *_ in rows
    }

    sources = [piece["source"] for piece in pieces for _ in range(piece["length"])]
    for window in list(batched(sources, CONTEXT_LENGTH))[:-1]:
        for source, token_count in Counter(sources).items():
            assert window.count(source) == pytest.approx(
                CONTEXT_LENGTH * token_count / len(sources), abs=3
            )


def test_target_shares_hold_until_source_is_exhausted_regardless_of_partitioning(
    spark, rows, word_vocabulary
):
    def pack_with_targets(docs):
        return sort_by_output_position(
            pack_mixture(
                docs, word_vocabulary, {"code": 0.51, "web": 0.3}, CONTEXT_LENGTH
            )
        )

    pieces = pack_with_targets(documents(spark, rows))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            pack_with_targets(documents(spark, rows[::-1]).repartition(5)), pieces
        )
    assert_contiguous(pieces, CONTEXT_LENGTH)
    sources = [piece["source"] for piece in pieces for _ in range(piece["length"])]
    windows_with_code = int(sources.count("code") / (0.51 * CONTEXT_LENGTH))
    for window_count in range(1, windows_with_code):
        assert sources[: window_count * CONTEXT_LENGTH].count("code") == pytest.approx(
            0.51 * CONTEXT_LENGTH * window_count, abs=1
        )
    assert "code" not in sources[(windows_with_code + 1) * CONTEXT_LENGTH :]


def test_rare_sources_share_a_queue_without_losing_tokens(spark, rows, word_vocabulary):
    rare_rows = [
        (1000 + n, "a few words", None, f"{'acdz'[n % 4]}-rare-{n}") for n in range(80)
    ]
    rows = rows + rare_rows
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pieces = sort_by_output_position(
            pack_mixture(documents(spark, rows), word_vocabulary, window=CONTEXT_LENGTH)
        )
    assert_contiguous(pieces, CONTEXT_LENGTH)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece["doc_id"], piece["source"]] += unpack_token_ids(
            piece["ids"]
        )
    assert tokens_by_doc == {
        (row[0], row[3]): [
            *encode_with_reference_tokenizer(word_vocabulary, row[1]),
            EOS_TOKEN_ID,
        ]
        for row in rows
    }

    is_rare = [
        piece["doc_id"] >= 1000 for piece in pieces for _ in range(piece["length"])
    ]
    for window in list(batched(is_rare, CONTEXT_LENGTH))[:-1]:
        assert sum(window) == pytest.approx(
            CONTEXT_LENGTH * sum(is_rare) / len(is_rare), abs=3
        )


def test_preserves_token_shares_across_many_sources(spark, word_vocabulary):
    rng, context_length = Random(1), 1024
    rows = [
        (n, prose(rng, rng.randint(40, 80)), None, f"site-{n % 100}")
        for n in range(200)
    ]
    rows.append((200, prose(rng, 4000), None, "one-long-book"))
    pieces = sort_by_output_position(
        pack_mixture(documents(spark, rows), word_vocabulary, window=context_length)
    )
    assert_contiguous(pieces, context_length)

    token_counts = Counter()
    for _, text, _, source in rows:
        token_counts[source] += (
            len(encode_with_reference_tokenizer(word_vocabulary, text)) + 1
        )
    source_names, lengths = zip(
        *sorted(token_counts.items(), key=lambda pair: (-pair[1], pair[0]))
    )
    sources = [piece["source"] for piece in pieces for _ in range(piece["length"])]
    assert all(
        set(window_sources) == set(source_names)
        for window_sources in list(batched(sources, context_length))[:-1]
    )
    assert sources == [
        source_names[queue]
        for queue in simulate_interleaving(lengths, lengths, context_length)
    ]


def test_packs_edge_case_rows_and_pads_only_last_sequence(spark, word_vocabulary):
    pieces_df = pack_mixture(make_edge_case_documents(spark), word_vocabulary)
    assert_contiguous(sort_by_output_position(pieces_df), 4096)
    sequences = sorted(
        as_dicts(assemble_sequences(pieces_df, pad_id=70_000)),
        key=lambda row: row["sequence_id"],
    )
    assert (
        {len(unpack_token_ids(row["ids"])) for row in sequences}
        == {row["n_tokens"] for row in sequences[:-1]}
        == {4096}
    )
    expected = Counter(
        token
        for _, text, *_ in EDGE_CASE_ROWS
        for token in [
            *encode_with_reference_tokenizer(word_vocabulary, text),
            EOS_TOKEN_ID,
        ]
    )
    expected[70_000] = 4096 - sequences[-1]["n_tokens"]
    assert (
        Counter(token for row in sequences for token in unpack_token_ids(row["ids"]))
        == expected
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark, word_vocabulary):
    [sequence] = as_dicts(
        assemble_sequences(
            pack_mixture(documents(spark, [(1, None), (2, "")]), word_vocabulary)
        )
    )
    assert (
        unpack_token_ids(sequence["ids"]),
        sequence["doc_ids"],
        sequence["offsets"],
    ) == ([EOS_TOKEN_ID] * 2, [1, 2], [0, 1])


def test_empty_input_produces_no_pieces(spark, word_vocabulary):
    assert pack_mixture(documents(spark, []), word_vocabulary, {"web": 0.5}).isEmpty()
