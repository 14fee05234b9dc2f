"""Tests for the quality model on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from centavo.llm import queries
from centavo.llm.additive_model import fit_additive_model
from centavo.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_table
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    }
    assert len(predictions) == len(read_sample_table(sample_dir, "documents"))
    assert all(
        row == (zlib.crc32(b"%d" % id_) % 3 == 1, row[1], row[1] >= 0.5)
        for id_, row in predictions.items()
    )
    held_out = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if predictions[label["doc_id"]][0]
    ]
    assert (
        np.mean(
            [predictions[label["doc_id"]][2] == label["quality"] for label in held_out]
        )
        >= 0.97
    )


def test_learning_sign_agreement_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(features[:3000], labels[:3000], pairs=n_pairs)
        for n_pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert (
        accuracies[0] < 0.6
        and accuracies[1] > 0.95
        and interaction_model.terms[-1].features == (1, 3)
    )


def test_text_features_are_independent_of_other_rows_in_batch():
    text = "Go go go.\nGo go go.\n$$ $$"
    features = extract_text_features(pa.array(["Go", text, "", "$$"]))
    features_by_name = dict(zip(FEATURES, features[1]))
    assert (
        features[1].tolist() == extract_text_features(pa.array([text]))[0].tolist()
        and not features[2].any()
    )
    expected = {
        "words": 8,
        "symbol_share": 4 / 25,
        "stutter_share": 1 / 7,
        "distinct_line_share": 2 / 3,
    }
    assert {name: features_by_name[name] for name in expected} == pytest.approx(
        expected
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (5, 1),
        (5, 1),
        (7, 0),
        (7, 1),
        (2, None),
        (3, 9),
        (None, 1),
        (99, 0),
    ]
    scored_df = score_quality(
        odd_docs,
        train_quality_model(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    rows = scored_df.select("text", "score").collect()
    assert scored_df.columns == odd_docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert (
        all(0 < score < 1 for _, score in rows) and dict(rows)[None] == dict(rows)[""]
    )


def test_untrained_model_returns_neutral_score(spark, odd_docs, no_docs):
    untrained_model = train_quality_model(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert set(
        collect_sorted_rows(
            score_quality(odd_docs, untrained_model).select("score", "predicted")
        )
    ) == {(0.5, 1)}
    assert score_quality(no_docs, untrained_model).isEmpty()
