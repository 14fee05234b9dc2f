"""Tests for vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from centavo.definitions import get_sql_definition
from centavo.llm import queries, vector_search
from centavo.llm.vector_search import build_approximation_file, quantize_vectors, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def create_vectors_df(spark, rows):
    return quantize_vectors(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        ranked = sorted(
            (-sum(map(math.prod, zip(query, candidate))), id_)
            for id_, candidate in vectors
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:k], 1)
        )


def test_sample_results_match_sql_definition(spark, sample_dir):
    expected = run_sql(get_sql_definition(queries.nearest_vectors), sample_dir)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("bits, k", [(1, 400), (6, 4)])
def test_top_k_handles_ties_duplicates_and_edge_cases_across_blocks(spark, bits, k):
    rng = np.random.default_rng(0)
    rows = [(id_, rng.normal(0, 1, 6).tolist()) for id_ in range(-20, 120)]
    rows += [(id_, [3.0] * 6) for id_ in range(200, 290)]
    rows += [
        rows[0],
        rows[1],
        (300, []),
        (305, [9.0]),
        (310, [-0.001] * 8),
        (315, [1e6, -1e6] * 3),
    ]
    invalid_rows = [
        (None, [1.0]),
        (320, None),
        (325, [None, 1.0]),
        (330, [math.nan]),
        (335, [-math.inf]),
        (340, [1e30]),
    ]
    index = build_approximation_file(
        create_vectors_df(spark, rows + invalid_rows), bits
    )
    assert collect_sorted_rows(
        top_k(index, index.rows.where("vec_id % 5 = 0"), k, block_rows=20)
    ) == sorted(brute_force_top_k(rows, k))


def test_bounds_prune_most_candidates_before_exact_scoring(
    spark, sample_dir, monkeypatch
):
    index = build_approximation_file(
        quantize_vectors(spark.read.parquet(f"{sample_dir}/embeddings.parquet"))
    )
    rows = index.rows.toArrow()
    candidate_counts = []
    original_read = vector_search._read_until_certain
    monkeypatch.setattr(
        vector_search,
        "_read_until_certain",
        lambda *args: candidate_counts.append(len(args[3])) or original_read(*args),
    )
    vector_search._search(
        rows, rows.append_column("query", rows["vec_id"]), index.marks, 5
    )
    assert np.mean(candidate_counts) < 0.1 * len(rows)


def test_block_size_is_bounded_with_duplicate_ids_and_high_dimensional_vectors(
    spark, monkeypatch
):
    original_search = vector_search._search

    def search_with_size_check(candidates, *args):
        assert len(candidates) <= 50
        return original_search(candidates, *args)

    monkeypatch.setattr(vector_search, "_search", search_with_size_check)
    monkeypatch.setattr(vector_search, "_BLOCK_COMPONENTS", 25 * 8)
    rows = [(1, [1.0] * 8)] * 600 + [(5, [0.5] * 8), (6, [2.0] * 8)]
    index = build_approximation_file(create_vectors_df(spark, rows))
    assert collect_sorted_rows(
        top_k(index, index.rows.where("vec_id % 5 = 0"), 3)
    ) == sorted(brute_force_top_k(rows, 3))


def test_empty_index_returns_no_neighbours(spark):
    index = build_approximation_file(create_vectors_df(spark, []))
    assert top_k(index, create_vectors_df(spark, [(0, [1.0])]), 5).isEmpty()
