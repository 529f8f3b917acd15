"""Tests that sequence packing preserves all tokens in order and finds minimum-cost cuts."""

import random
import zlib
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tokenwharf.llm import queries
from tokenwharf.llm.packing import Packing, find_optimal_cuts, pack_documents

SMALL_PACKING = Packing(window=64, run_bytes=3000, block_tokens=700)


def unpack_sequences(sequences_df, packing):
    """Reconstruct each document's token IDs using only the packed sequences."""
    restored = []
    for index, sequence in enumerate(sorted(sequences_df.collect())):
        token_ids, offset = (
            np.frombuffer(sequence.token_ids, f"<u{packing.token_bytes}").tolist(),
            0,
        )
        assert (
            sequence.sequence_id == index
            and 0 < sequence.length == len(token_ids) <= packing.window
        )
        for piece in sequence.pieces:
            if piece.start == 0:
                restored.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.offset, piece.start) == (
                restored[-1][0],
                offset,
                len(restored[-1][2]),
            )
            restored[-1][2].extend(token_ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(token_ids)
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in restored)
    return [(doc_id, tuple(token_ids)) for doc_id, _, token_ids in restored]


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 20)), min_size=1, max_size=9)
)
def test_optimal_cuts_have_minimum_cost(steps):
    window = 8
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        spans = list(pairwise(cuts))
        fits_window = all(end - start <= window for start, end in spans)
        return (
            sum(window - (end - start) + penalties[end] for start, end in spans)
            if fits_window
            else np.inf
        )

    inner_positions = positions[1:-1]
    candidates = [
        (0, *subset, positions[-1])
        for size in range(len(steps))
        for subset in combinations(inner_positions, size)
    ]
    actual = find_optimal_cuts(positions, list(penalties.values()), window)
    assert tuple(actual) in candidates and compute_cost(actual) == min(
        map(compute_cost, candidates)
    )


@pytest.mark.parametrize("packing", [SMALL_PACKING, Packing(token_bytes=2)])
def test_edge_case_documents_round_trip_in_order(
    spark, tokenizer, library_tokenizer, packing
):
    rng = random.Random(0)
    rows = [
        (doc_id, random_prose(rng, rng.randrange(200)))
        for doc_id in rng.sample(range(500), 60)
    ]
    rows += [*EDGE_CASE_ROWS, (700, random_prose(rng, 60_000)), (701, "no end " * 5000)]
    restored = unpack_sequences(
        pack_documents(
            with_clashing_columns(make_documents_df(spark, rows)), tokenizer, packing
        ),
        packing,
    )
    assert_same_rows(
        restored,
        [
            (doc_id, (*library_tokenizer.encode(text or "").ids, 1))
            for doc_id, text in rows
        ],
    )
    sort_keys = [(doc_id is not None, doc_id) for doc_id, _ in restored]
    assert sort_keys == sorted(sort_keys)


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer):
    sentence = " one two three four five."

    def get_sequence_lengths(*texts):
        packed_df = pack_documents(
            make_documents_df(spark, enumerate(texts)), tokenizer, Packing(window=64)
        )
        return [row.length for row in sorted(packed_df.collect())]

    assert get_sequence_lengths(sentence * 9, sentence * 9) == [55, 55]
    assert get_sequence_lengths(sentence * 20) == [60, 61]


def test_result_is_independent_of_input_partitioning(spark, tokenizer):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, [(doc_id, random_prose(rng, 50)) for doc_id in range(80)]
    )
    expected, actual = [
        sorted(
            pack_documents(
                docs_df.repartition(n_partitions), tokenizer, SMALL_PACKING
            ).collect()
        )
        for n_partitions in (1, 5)
    ]
    assert expected == actual


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_rejects_token_ids_that_overflow_token_bytes(spark, tokenizer):
    with pytest.raises(ValueError, match="do not fit"):
        pack_documents(
            make_documents_df(spark, []),
            tokenizer,
            Packing(token_bytes=2, end_id=2**16),
        )


def test_packed_sample_has_low_padding_and_valid_checksums(
    spark, sample_dir, library_tokenizer
):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*library_tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})
