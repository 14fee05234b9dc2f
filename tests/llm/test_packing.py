"""Tests for sequence packing, using a reference sum-of-squares rule and round-trip checks."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from centavo.llm import queries
from centavo.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
    pack_sum_of_squares,
)
from centavo.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def get_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    return list(seq_lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 200)
    seq_lengths = Counter()

    def compute_cost(sequence_id, length):
        gap_counts = Counter(
            20 - seq_length
            for seq_length in (seq_lengths + Counter({sequence_id: length})).values()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, sequence_id in zip(
        lengths.tolist(), pack_sum_of_squares(lengths, 20).tolist()
    ):
        candidates = [
            candidate
            for candidate in range(len(seq_lengths) + 1)
            if seq_lengths[candidate] + length <= 20
        ]
        assert sequence_id in candidates and compute_cost(sequence_id, length) == min(
            compute_cost(c, length) for c in candidates
        )
        seq_lengths[sequence_id] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 20"):
        pack_lengths(np.array([21]), 20)


def test_sample_is_split_correctly_and_packed_efficiently(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_sample_table(sample_dir, "documents")
        )
    )
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := np.array(token_ids[start : start + 2048], "<u4")),
            zlib.crc32(piece),
        )
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(texts, queries.TOKENIZER_FILE, 0)
        )
        for start in range(0, len(token_ids), 2048)
    ]
    packed_df = queries.packed_sequences(spark, sample_dir)
    seq_lengths = get_sequence_lengths(packed_df)
    assert [row[:5] for row in collect_sorted_rows(packed_df)] == expected
    assert (
        max(seq_lengths) <= 2048 and len(seq_lengths) <= 1.01 * sum(seq_lengths) / 2048
    )


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_repacks_partially_filled_sequences_across_pools(spark):
    pieces_df = create_pieces_df(spark, [5] * 2000)
    packed_df = pack_pieces(pieces_df, n_pieces=2000, capacity=20, pool_pieces=100)
    assert get_sequence_lengths(packed_df) == [20] * 500
    assert collect_sorted_rows(
        packed_df.select(pieces_df.columns)
    ) == collect_sorted_rows(pieces_df)


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    assert (
        get_sequence_lengths(
            pack_pieces(
                create_pieces_df(spark, [11] * 200),
                n_pieces=200,
                capacity=20,
                pool_pieces=10,
            )
        )
        == [11] * 200
    )


def test_edge_case_rows_round_trip_across_multiple_pools(odd_docs):
    pieces_df = split_into_pieces(
        odd_docs, Vocabulary.load(queries.TOKENIZER_FILE, 0), capacity=512
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df),
        n_pieces=2000,
        capacity=512,
        pool_pieces=300,
    )
    assert max(get_sequence_lengths(packed_df)) <= 512
    actual = Counter(
        (doc_id, piece.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, piece in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert actual == Counter(
        (doc_id, np.array(token_ids[start : start + 512], "<u4").tobytes())
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(texts, queries.TOKENIZER_FILE, 0)
        )
        for start in range(0, len(token_ids), 512)
    )
