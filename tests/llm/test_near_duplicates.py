"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from centavo.definitions import get_sql_definition
from centavo.llm import near_duplicates, queries
from centavo.llm.arrays import Ragged, mix64
from centavo.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from centavo.llm.shingles import (
    SimilarityConfig,
    find_component_roots,
    min_max_signatures,
    build_shingle_sets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, threshold_pct):
    shingles, groups = list(map(shingles_of, texts)), {
        doc_id: {doc_id} for doc_id in range(len(texts))
    }
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= threshold_pct * len(
            shingles[i] | shingles[j]
        ):
            groups |= dict.fromkeys(merged := groups[i] | groups[j], merged)
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, doc_shingles in enumerate(shingles)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile at every text comparison step."""
    sizes = []
    original_confirmed_links = near_duplicates._confirmed_links

    def record_tile_sizes(tiles_df, *args):
        sizes.append(
            [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
        )
        return original_confirmed_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", record_tile_sizes)
    return sizes


def test_sample_matches_sql_definition(spark, sample_dir):
    expected = run_sql(get_sql_definition(queries.near_duplicates), sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_dense_cluster_near_threshold_matches_brute_force(
    spark, no_broadcast, tile_sizes
):
    rng = random.Random(0)
    base = generate_text(0, 120)
    chain = [generate_text(1, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    texts = (
        [apply_random_edits(base, rng, rng.randint(1, 3)) for _ in range(200)]
        + chain
        + [chain[9].upper()] * 40
    )
    texts += [f"{base} {generate_text(seed, 30)}" for seed in range(2, 40)]
    texts += ["One two", "one\ttwo ", "one two three", "É", "é"]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(85), tile_shingles=8 * 512
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts, 85)
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) < 60


def test_avoids_all_pairs_comparison_for_large_groups_and_boilerplate(
    spark, tile_sizes
):
    texts = [f"{generate_text(0, 200)} ending{i}" for i in range(300)]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 30, 'bb')}"
        for seed in range(300)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), tile_shingles=16 * 512
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0] * 300 + list(
        range(300, 600)
    )
    assert max(tile_sizes[0]) < 40 and tile_sizes[1] == []


def test_templated_documents_are_compared_with_template_but_not_each_other(
    spark, tile_sizes
):
    templates = generate_text(0, 100), generate_text(1, 100)
    texts = [
        f"{templates[seed % 2]} {generate_text(seed, 15, 'bb')}" for seed in range(600)
    ] + [templates[0]]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), tile_shingles=8 * 512
        )
    )
    assert actual == brute_force_duplicate_groups(texts, 80)
    assert Counter(row[2] for row in actual).most_common(2) == [(0, 301), (1, 1)]
    assert sum(tile_sizes[1]) < 2 * sum(tile_sizes[0])


@pytest.mark.parametrize("shared, linked", [(85, True), (84, False)])
def test_similarity_threshold_is_exact(shared, linked):
    words = [f"w{i}" for i in range(104)]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words), " ".join(words[: shared + 4])]), 5
    )
    assert find_component_roots(shingle_sets, 85).tolist() == [0, 0 if linked else 1]


def test_min_max_hash_estimates_jaccard_with_lower_variance_than_minhash():
    elements = mix64(np.arange(2000 * 30, dtype=np.uint64)).reshape(2000, 30)
    left, right = (
        Ragged.of_sizes(subset.ravel(), [20] * 2000)
        for subset in (elements[:, :20], elements[:, 10:])
    )
    is_match = min_max_signatures(left, 32) == min_max_signatures(right, 32)
    assert is_match.mean() == pytest.approx(1 / 3, abs=0.01)
    assert is_match.mean(axis=(0, 1)).var() < 0.6 * is_match[:, 0].mean(axis=0).var()


def test_preserves_edge_case_rows(odd_docs):
    expected = Counter(
        (doc_id, len(shingles_of(text)), doc_id, True)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(collect_sorted_rows(find_near_duplicate_groups(odd_docs))) == expected
    )


def test_keeps_one_row_per_group_without_broadcast(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("centavo.llm.selection.MAX_BROADCAST_KEYS", 0)
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (3, re.sub("^..", "", text_a)),
        (3, text_b),
        (None, text_a),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, text_a),
        (1, text_a),
        (4, None),
    ]


def test_empty_table_has_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
