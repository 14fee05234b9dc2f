"""Tests for word-count scoring against a reference implementation and for the context-mixing probability model."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import queries
from centavo.llm.arrays import count_keys, preaggregate_counts
from centavo.llm.context_mixing import ContextConfig, score_texts, train_mixing_model
from centavo.llm.word_counts import count_words, score_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_table
from tests.support import collect_sorted_rows

TRAINING_TEXTS = [generate_text(seed, 200) for seed in range(60)]
SMALL_CONTEXTS = ContextConfig(table_bits=16)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score
        )


def compute_total_bits(model, text):
    return model.costs(model.contexts.grams(pa.array([text], pa.string())).values).sum(
        dtype=float
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(
        documents(spark, enumerate(TRAINING_TEXTS)), SMALL_CONTEXTS
    )


def test_sample_scores_match_reference_and_held_out_texts_compress(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    )
    training_texts = [
        text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    scored_rows = queries.text_likelihood(spark, sample_dir).orderBy("doc_id").collect()
    expected = list(reference_scores([text for _, text in docs], training_texts))
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ] == expected
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    assert np.median([row.bits_per_byte for row in scored_rows if row.held_out]) < 2.5


@pytest.mark.parametrize("common_words", [0, 40])
def test_rare_word_join_matches_reference_on_edge_cases(
    spark, odd_docs, no_broadcast, common_words
):
    scored_df = score_words(
        odd_docs,
        count_words(documents(spark, enumerate(TRAINING_TEXTS[:3]))),
        common_words,
    )
    reference_rows = reference_scores(
        [text for _, text in EDGE_CASE_ROWS], TRAINING_TEXTS[:3]
    )
    expected = sorted(reference_rows, key=lambda row: (*row[:2], row[2].expected))
    assert (
        collect_sorted_rows(scored_df.select("n_tokens", "n_known", "base_score"))
        == expected
    )


def test_preaggregation_preserves_counts_when_capacity_is_exceeded():
    key_batches = np.random.default_rng(0).integers(0, 300, (20, 100), np.uint64)
    totals = Counter()
    for batch in preaggregate_counts(map(count_keys, key_batches), capacity=200):
        totals.update(dict(zip(*batch.to_pydict().values())))
    assert totals == Counter(key_batches.ravel().tolist())


def test_every_training_bit_is_counted_at_every_context_order(model):
    counts_by_order = np.bincount(
        model.counts.slots >> 56, model.counts.pairs[:-1].sum(axis=1)
    )
    assert (
        counts_by_order[1:].tolist()
        == [8 * sum(len(text) + 1 for text in TRAINING_TEXTS)] * model.contexts.depth
    )


@pytest.mark.parametrize("table_bits", [0, 8])
def test_scores_are_independent_of_broadcast_context_table_size(
    spark, no_broadcast, model, table_bits
):
    small_model = train_mixing_model(
        documents(spark, enumerate(TRAINING_TEXTS)),
        ContextConfig(table_bits=table_bits),
    )
    texts = [
        None,
        "",
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
        generate_text(999, 300),
        generate_text(999, 300, "bb"),
    ]
    scored_df = score_texts(documents(spark, enumerate(texts)), small_model).select(
        "doc_id", "score"
    )
    expected = [
        pytest.approx(-compute_total_bits(model, text) * math.log10(2))
        for text in texts
    ]
    assert collect_sorted_rows(scored_df) == list(enumerate(expected))
    assert (
        small_model.rare_orders and len(small_model.counts.slots) <= 5 * 2**table_bits
    )


@pytest.mark.parametrize("context", [b"kalo", b"zzzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    grams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.exp2(-model.costs(grams)).sum() == pytest.approx(1, abs=1e-4)


def test_only_trained_weights_approach_entropy_and_out_of_domain_text_costs_more(model):
    untrained_model = replace(
        model,
        weights=np.full_like(model.weights, 0.2),
        corrections=0 * model.corrections,
    )
    held_out = generate_text(999, 300)[:1500]
    out_of_domain = generate_text(999, 300, "bb")[:1500]
    # A synthetic word averages seven bytes and is drawn from three lengths and three choices among six syllables.
    entropy = 1500 / 7 * math.log2(3 * 6**3)
    assert (
        compute_total_bits(model, held_out)
        < 1.06 * entropy
        < compute_total_bits(untrained_model, held_out)
        < compute_total_bits(model, out_of_domain) / 3
    )


def test_correction_map_is_trained_on_every_byte_of_a_rare_script(spark):
    rare_text = "αβγδ жзий ქარ"
    model = train_mixing_model(
        documents(spark, enumerate([*TRAINING_TEXTS, rare_text])), SMALL_CONTEXTS, 2000
    )
    nodes, _ = SMALL_CONTEXTS.bits(SMALL_CONTEXTS.grams(pa.array([rare_text])).values)
    assert model.corrections.reshape(256, -1).any(axis=1)[nodes].all()


def test_edge_case_scores_are_exact_with_a_small_task_cache(odd_docs, model):
    scored_rows = (
        score_texts(odd_docs, model, remembered_bits=3)
        .select("text", "score", "bits_per_byte")
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score, bits_per_byte in scored_rows:
        bits = compute_total_bits(model, text)
        assert (score, bits_per_byte) == pytest.approx(
            (-bits * math.log10(2), bits / (len((text or "").encode()) + 1))
        )


def test_empty_training_set_gives_uniform_bit_probabilities(spark, no_docs):
    scored_df = score_texts(
        documents(spark, [(1, "some words")]),
        train_mixing_model(no_docs, SMALL_CONTEXTS),
    )
    (row,) = score_words(scored_df, count_words(no_docs)).collect()
    assert (row.bits_per_byte, row.n_tokens, row.n_known, row.base_score) == (
        pytest.approx(8),
        3,
        0,
        0,
    )
