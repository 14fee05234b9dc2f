"""Score text quality with an additive model over interpretable features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.llm.additive_model import AdditiveModel, fit_additive_model
from centavo.llm.arrays import Ragged, is_run_start
from centavo.llm.selection import deterministic_uniform
from centavo.llm.texts import (
    byte_lengths,
    map_texts,
    split_lines,
    split_words,
    utf8_bytes,
)
from centavo.sources.scratch import materialize

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_word_share",
    "alphabetic_word_share",
    "distinct_word_share",
    "stutter_share",
    "distinct_word_pair_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on at most ``max_examples`` labelled documents, sampled by id hash.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Multiple labels for a document are
    averaged, and duplicate rows in ``docs`` count once. With no valid labels, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).where(
        F.col("quality").isin(0, 1)
    )
    sampled_labels = materialize(
        valid_labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(deterministic_uniform("doc_id"))
        .limit(max_examples)
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return Ragged.of_sizes(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        ).to_arrow()

    features = map_texts(featurize_batch, F.col("text"), "array<double>").alias(
        "features"
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features)
    )
    examples = (
        labelled.distinct().orderBy("doc_id", "features").limit(max_examples).toArrow()
    )
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted`` (1 if score >= 0.5).

    Null text is scored as empty text, whose features are all 0. All rows, including duplicates, and all other columns
    are preserved. Existing ``score`` and ``predicted`` columns are overwritten. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    score = map_texts(score_batch, F.col("text"), "double")
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    features = _extract_byte_features(texts) | _extract_word_features(texts)
    lines, distinct_lines = split_lines(texts)
    has_end_punctuation = pc.match_substring_regex(
        pc.utf8_slice_codeunits(distinct_lines, -2), "[.!?]"
    ).to_numpy(zero_copy_only=False)
    features |= {
        "words_per_line": _normalize_by_size(features["words"], lines),
        "distinct_line_share": _normalize_by_size(lines.distinct().sizes, lines),
        "finished_line_share": _normalize_by_size(
            lines.sums(has_end_punctuation[lines.values]), lines
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _normalize_by_size(counts: np.ndarray, elements: Ragged) -> np.ndarray:
    return counts / np.maximum(elements.sizes, 1)


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = utf8_bytes(texts)
    counts = np.array([np.bincount(row, minlength=256) for row in text_bytes]).reshape(
        -1, 256
    )
    frequencies = counts / np.maximum(text_bytes.sizes, 1)[:, None]
    features = {
        name: _normalize_by_size(counts[:, list(byte_values)].sum(axis=1), text_bytes)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(
            frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))
        ).sum(axis=1)
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    lengths = byte_lengths(vocabulary)
    is_alphabetic = pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    has_previous = ~is_run_start(words.owners())
    previous_words = np.roll(words.values, 1)
    bigrams = Ragged(
        words.values * np.int64(len(vocabulary)) + previous_words, words.offsets
    ).where(has_previous)
    return {
        "words": words.sizes,
        "word_length": _normalize_by_size(words.sums(lengths[words.values]), words),
        "short_word_share": _normalize_by_size(
            words.sums((lengths <= 3)[words.values]), words
        ),
        "alphabetic_word_share": _normalize_by_size(
            words.sums(is_alphabetic[words.values]), words
        ),
        "distinct_word_share": _normalize_by_size(words.distinct().sizes, words),
        "stutter_share": _normalize_by_size(
            words.sums(has_previous & (words.values == previous_words)), bigrams
        ),
        "distinct_word_pair_share": _normalize_by_size(
            bigrams.distinct().sizes, bigrams
        ),
    }
