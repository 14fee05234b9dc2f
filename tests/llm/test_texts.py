"""Tests for the chunking, word splitting and hashing utilities shared by all operators."""

from itertools import product

import pyarrow as pa

from centavo.llm.texts import chunk_slices, hash_strings, split_words


def test_chunks_cover_every_row_without_splitting_long_texts():
    texts = pa.array([None, "", "a" * 5000, "b" * 200, "c" * 200, "d" * 200])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 1000)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_only_ascii_whitespace_separates_words():
    texts = ["skipped", " a\tb\n\x0bc\x0c\ra ", None, "", "x\xa0y\x1cz"]
    word_indices, vocabulary = split_words(pa.array(texts)[1:])
    assert [vocabulary.take(row).to_pylist() for row in word_indices] == [
        ["a", "b", "c", "a"],
        [],
        [],
        ["x\xa0y\x1cz"],
    ]


def test_hash_is_sensitive_to_order_and_null_bytes():
    parts = ["", "\x00", "a", "abcdefgh", "ijklmnop", "\x00" * 8]
    strings = sorted(set(map("".join, product(parts, repeat=4))))
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert hash_strings(pa.array(strings[::-1])).tolist() == hashes[::-1]
