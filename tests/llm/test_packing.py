"""Tests for sequence packing: the subset-sum solver against brute force, and token round trips."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    unpack_token_ids,
    make_reference_encoder,
    generate_text,
)
from tests.support import records, to_sorted_tuples
from tickstrata.llm import queries
from tickstrata.llm.packing import (
    find_best_window_fill,
    pack_documents,
    plan_runs,
    build_sequences,
)


def get_sequence_lengths(pieces):
    """Return each sequence's token count, asserting that sequence IDs and piece offsets are contiguous."""
    by_sequence = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        by_sequence[piece["sequence_id"]].append(piece)
    assert list(by_sequence) == list(range(len(by_sequence)))
    for sequence in by_sequence.values():
        assert [piece["offset"] for piece in sequence] == [
            0,
            *accumulate(piece["length"] for piece in sequence),
        ][:-1]
    return [
        sum(piece["length"] for piece in sequence) for sequence in by_sequence.values()
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40) | st.integers(3, 6), min_size=1, max_size=10))
def test_window_fill_includes_longest_piece_and_minimizes_slack(lengths):
    longest, *others = sorted(lengths, reverse=True)
    totals = (
        longest + sum(subset)
        for count in range(len(lengths))
        for subset in combinations(others, count)
    )
    selected = find_best_window_fill(Counter(lengths), 40)
    assert selected <= Counter(lengths) and selected[longest]
    assert sum(selected.elements()) == max(total for total in totals if total <= 40)


def test_plan_for_large_corpus_is_compact_and_covers_all_pieces():
    length_counts = {length: 10**10 // (20 + length) for length in range(1, 513)}
    runs = plan_runs(length_counts, 512, 4)
    assigned_counts = Counter()
    for run in runs:
        assert run.first_rank == assigned_counts[run.length]
        assigned_counts[run.length] += run.pieces
    assert assigned_counts == length_counts and len(runs) < 10 * 512


@pytest.mark.parametrize(("capacity", "max_slack"), [(2048, 16), (64, 0), (300, 300)])
def test_every_token_is_packed_exactly_once(spark, byte_encoding, capacity, max_slack):
    rows = make_edge_case_rows()
    encode = make_reference_encoder(byte_encoding)
    pieces = records(
        pack_documents(documents(spark, rows), byte_encoding, capacity, max_slack)
    )
    expected = Counter(
        (doc_id, len(ids), i, token)
        for doc_id, text in rows
        for ids in [encode(text)]
        for i, token in enumerate(ids)
    )
    assert expected == Counter(
        (piece["doc_id"], piece["doc_tokens"], i, token)
        for piece in pieces
        for i, token in enumerate(unpack_token_ids(piece["ids"]), piece["start"])
    )
    assert all(len(piece["ids"]) == 4 * piece["length"] > 0 for piece in pieces)
    *full_lengths, last_length = get_sequence_lengths(pieces)
    assert (
        all(capacity - max_slack <= length <= capacity for length in full_lengths)
        and last_length <= capacity
    )
    if max_slack == capacity:
        assert all(piece["start"] % capacity == 0 for piece in pieces)


def test_poorly_fitting_documents_are_split_instead_of_padded(
    spark, byte_encoding, as_if_huge
):
    rows = [(doc_id, "word" + " word" * 53) for doc_id in range(200)]
    pieces_df = pack_documents(
        documents(spark, rows), byte_encoding, capacity=100, max_slack=1
    )
    assert get_sequence_lengths(records(pieces_df)) == [100] * 110
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(
        pack_documents(documents(spark, rows[::-1]).coalesce(1), byte_encoding, 100, 1)
    )


@pytest.mark.parametrize(("words", "padded"), [(7, 8), (9, 16), (15, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, byte_encoding, words, padded
):
    text = " word" * words
    (row,) = records(
        build_sequences(
            pack_documents(documents(spark, [(5, text)]), byte_encoding, 16), 70_000, 16
        )
    )
    assert unpack_token_ids(row["ids"]) == make_reference_encoder(byte_encoding)(
        text
    ) + [70_000] * (padded - words - 1)
    assert (row["length"], row["offsets"], row["doc_ids"]) == (words + 1, [0], [5])


def test_sequences_contain_pieces_at_their_offsets(spark, byte_encoding):
    pieces_df = pack_documents(
        documents(spark, [(seed, generate_text(seed, seed)) for seed in range(60)]),
        byte_encoding,
        128,
    )
    sequences = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in records(build_sequences(pieces_df, 0, 128))
    }
    for piece in records(pieces_df):
        assert sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ] == unpack_token_ids(piece["ids"])


def test_empty_input_returns_no_rows(spark, byte_encoding):
    assert pack_documents(documents(spark, []), byte_encoding).collect() == []


def test_sample_corpus_matches_reference_and_packs_densely(
    spark, sample_dir, sample_documents, byte_encoding
):
    pieces = records(queries.packed_pieces(spark, sample_dir))
    encode = make_reference_encoder(byte_encoding)
    ids = {
        doc_id: np.array(encode(row["text"]), "<u4")
        for doc_id, row in sample_documents.items()
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    lengths = get_sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 2048 * len(lengths)
