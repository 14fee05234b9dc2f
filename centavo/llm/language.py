"""Language identification using kernel ridge regression with a blended-spectrum string kernel.

The kernel counts the byte n-grams of length one to four that are present in both strings. The Nystroem method
approximates each language's one-vs-rest function using a small set of landmark texts. Because the kernel is an inner
product of presence vectors, the landmarks reduce to one weight matrix, and a batch of texts is scored with a single
matrix multiplication.

In a long text, a few quoted pages can contribute as many distinct n-grams as all the rest. The kernel is therefore
summed over passages and normalized by their total n-gram count, so each language is weighted by its share of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.llm.arrays import mix64, sliding_uint_view, to_struct_array
from centavo.llm.selection import deterministic_uniform
from centavo.llm.texts import map_texts, utf8_bytes
from centavo.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_PASSAGE_BYTES = 1024
_TEXTS_PER_PRODUCT, _PASSAGES_PER_SORT = 16, 64
# Inverse softmax temperature that maps regression outputs (near 1 for the true language, else near 0) to a confidence.
_SHARPNESS = 10.0
# Fixed output for the "unknown language" class, so texts unlike any known language don't get a high confidence.
_UNKNOWN_OUTPUT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their weights for each hashed n-gram."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        outputs = _project_presence_vectors(texts, self.weights).astype(np.float64)
        all_outputs = np.insert(outputs, 0, _UNKNOWN_OUTPUT, axis=1)
        confidence = 1 / np.exp(
            _SHARPNESS * (all_outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        return to_struct_array(
            language=pa.array(self.languages).take(outputs.argmax(axis=1)),
            score=confidence,
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    landmarks: int = 128,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a hash-based sample of up to ``max_examples`` rows, balanced by language.

    Rows with a null language or no letters are skipped, and texts are deduplicated. If no usable rows remain, the model
    has no languages. Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    labelled = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna(subset="lang")
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), np.empty(0))

    max_per_lang = max(max_examples // len(counts), 1)
    fractions = F.map_from_arrays(
        F.lit(list(counts)), F.lit([max_per_lang / count for count in counts.values()])
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    examples = materialize(
        labelled.withColumn("draw", deterministic_uniform("text"))
        .where(
            (F.col("draw") < fractions[F.col("lang")]) & F.col("text").rlike(_LETTER)
        )
        .distinct()
    )
    # Rank only the sampling keys to avoid shuffling all texts of a language into one partition.
    ranks = materialize(
        examples.select("lang", "draw", rank.alias("place")).where(
            F.col("place") <= max_per_lang
        )
    )
    examples = examples.join(F.broadcast(ranks), ["lang", "draw"])
    landmark_bits = _landmark_bits(
        examples.where(F.col("place") <= max(landmarks // len(counts), 2))
    )
    if not len(landmark_bits):
        return LanguageModel((), np.empty(0))

    def compute_kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_project_presence_vectors(texts, _to_unit_vectors(landmark_bits).T)),
            pa.list_(pa.float32()),
        )

    features = examples.select(
        "lang",
        "draw",
        map_texts(compute_kernel, F.col("text"), "array<float>").alias("kernel"),
    )
    return _fit(
        features.toArrow().sort_by("draw"),
        _to_unit_vectors(landmark_bits),
        ridge_penalty,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` between 0 and 1, based only on the full ``text``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    Long multilingual texts get their dominant language, with ties broken alphabetically. All rows, including
    duplicates, and all other columns are preserved; existing columns with the output names are overwritten. Empty
    input produces empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    prediction = _predict_language(model)
    has_letters = F.col("text").rlike(_LETTER)
    return docs.withColumns(
        {
            "lang_pred": F.when(has_letters, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letters, prediction["score"]).otherwise(0.0),
        }
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose language is identified with at least ``min_score`` confidence, leaving them unchanged.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    valid_docs = docs.where(F.col("text").rlike(_LETTER))
    return (
        valid_docs.where(_predict_language(model)["score"] >= min_score)
        if model.languages
        else valid_docs
    )


def count_ngram_presence(texts: pa.Array) -> np.ndarray:
    """Count the passages containing each hashed n-gram, per text. Texts are lowercased and space-padded first."""
    padded = utf8_bytes(pc.utf8_lower(texts), b" ", b" " * _MAX_NGRAM_LENGTH)
    lengths = np.arange(1, _MAX_NGRAM_LENGTH + 1, dtype=np.uint64)[:, None]
    masks = (256**lengths - 1).astype(np.uint32)
    multipliers = mix64(lengths).astype(np.uint32) | 1
    counts = np.zeros((len(padded), 2**_HASH_BITS), np.float32)
    for row, text_bytes in zip(counts, padded):
        for passages in _split_passages(
            sliding_uint_view(text_bytes, _MAX_NGRAM_LENGTH)
        ):
            hashes = np.sort(
                (
                    (passages[:, None] & masks) * multipliers >> (32 - _HASH_BITS)
                ).reshape(len(passages), -1)
            )
            is_first = np.ones(hashes.shape, bool)
            is_first[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
            np.add.at(row, hashes[is_first], np.float32(1))
    return counts


def _split_passages(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield equal-length passages covering all byte windows of a text, in bounded batches with one passage per row."""
    n_passages = math.ceil(len(windows) / _PASSAGE_BYTES)
    starts = np.arange(n_passages) * len(windows) // n_passages
    offsets = np.arange(math.ceil(len(windows) / n_passages))
    for batch_start in range(0, n_passages, _PASSAGES_PER_SORT):
        yield windows[
            starts[batch_start : batch_start + _PASSAGES_PER_SORT, None] + offsets
        ]


def _predict_language(model: LanguageModel) -> Column:
    return map_texts(model.predict, F.col("text"), "language string, score double")


def _landmark_bits(landmark_docs: DataFrame) -> np.ndarray:
    """Collect a bitmap of each text's hashed n-grams. Only 8 kB per text reaches the driver, regardless of length."""

    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(count_ngram_presence(texts) > 0, axis=1)),
            pa.binary(),
        )

    rows = sorted(
        landmark_docs.select(
            "draw", map_texts(pack_presence_bits, F.col("text"), "binary")
        ).collect()
    )
    return np.frombuffer(b"".join(bits for _, bits in rows), np.uint8).reshape(
        -1, 2**_HASH_BITS // 8
    )


def _to_unit_vectors(bits: np.ndarray) -> np.ndarray:
    vectors = np.unpackbits(bits, axis=1).astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _project_presence_vectors(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' presence vectors by ``matrix``.

    Vectors are scaled to the same L1 norm, so output magnitude is independent of text length. A passage has roughly
    as many distinct n-grams as bytes, so its scaled vector has approximately unit L2 norm.
    """
    projections = []
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        counts = count_ngram_presence(texts[start : start + _TEXTS_PER_PRODUCT])
        projections.append(
            counts
            @ matrix
            * math.sqrt(_PASSAGE_BYTES)
            / counts.sum(axis=1, keepdims=True)
        )
    return np.concatenate(projections)


def _fit(
    examples: pa.Table, landmarks: np.ndarray, ridge_penalty: float
) -> LanguageModel:
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    kernel = (
        pc.list_flatten(examples["kernel"])
        .to_numpy()
        .reshape(len(examples), -1)
        .astype(np.float64)
    )
    normal_matrix = kernel.T @ kernel + ridge_penalty * (landmarks @ landmarks.T)
    coefficients = np.linalg.lstsq(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels], rcond=1e-10
    )[0]
    return LanguageModel(
        tuple(languages), landmarks.T @ coefficients.astype(np.float32)
    )
