"""A smoothed word-level unigram model, used as a baseline for other scores."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.llm.arrays import Ragged, find_sorted, to_struct_array, preaggregate_counts
from centavo.llm.texts import hash_strings, map_texts, split_words, text_chunks
from centavo.operators.skew import lookup_join
from centavo.sources.scratch import materialize

SMOOTHING = 0.5


@dataclass(frozen=True)
class WordCounts:
    """The materialized ``count`` per word hash ``key``, and corpus totals that include one end token per text."""

    rows: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count all words in ``text`` after ASCII lowercasing. A null or empty text contributes only an end token."""

    def count_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in text_chunks(batches):
            words, distinct_words = split_words(pc.ascii_lower(chunk["text"]))
            keys = hash_strings(distinct_words)
            counts = np.bincount(words.values, minlength=len(distinct_words))
            order = np.argsort(keys)
            order = order[counts[order] > 0]
            yield keys[order], counts[order]

    texts = docs.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(
        lambda batches: preaggregate_counts(count_chunks(batches)),
        "key long, count long",
    )
    counts_df = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    (num_words, num_distinct_words), num_docs = (
        counts_df.agg(F.sum("count"), F.count("*")).first(),
        docs.count(),
    )
    return WordCounts(
        counts_df,
        num_docs,
        (num_words or 0) + num_docs,
        num_distinct_words + (num_docs > 0),
    )


def score_words(
    docs: DataFrame, counts: WordCounts, max_common_words: int = 2**20
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability).

    Up to ``max_common_words`` of the most frequent words are shipped to the executors. The rest are looked up with a
    join, so the result is exact for any vocabulary and no frequent word becomes a shuffle key. A null or empty text is
    scored as a single end token. All rows are preserved, including duplicates. Other columns pass through, unless they
    share a name with one of the three output columns, in which case they are overwritten.
    """
    keys, gains = _get_most_common_words(counts.rows, max_common_words)

    def score_common_words(texts: pa.Array) -> pa.Array:
        words, distinct_words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(distinct_words).view(np.int64)
        gain = gains[find_sorted(keys, hashes)][words.values]
        rare_words = words.where(gain == 0)
        rare_hashes = Ragged(hashes[rare_words.values], rare_words.offsets).to_arrow()
        return to_struct_array(
            words=words.sizes, gain=words.sums(gain), others=rare_hashes
        )

    common = map_texts(
        score_common_words, F.col("text"), "words long, gain double, others array<long>"
    ).alias("common")
    passthrough = (
        F.struct("*").withField("n_tokens", F.lit(0)).dropFields("text").alias("row")
    )
    scored = materialize(
        docs.select(
            passthrough, common, F.monotonically_increasing_id().alias("number")
        )
    )
    rare_keys = scored.select("number", F.explode("common.others").alias("key"))
    rare_scores = (
        lookup_join(rare_keys, counts.rows, ["key"], "inner")
        .groupBy("number")
        .agg(
            F.count("*").alias("rare_words"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    # A token's score is the out-of-vocabulary log probability plus a gain that depends on its count.
    oov_log_prob = math.log10(
        SMOOTHING / (counts.tokens + SMOOTHING * (counts.distinct_tokens + 1))
    )
    num_words = F.col("common.words")
    end_gain = math.log10(counts.texts / SMOOTHING + 1)
    row = (
        F.col("row")
        .withField("n_tokens", num_words + 1)
        .withField(
            "n_known",
            num_words
            - F.size("common.others")
            + F.col("rare_words")
            + int(counts.texts > 0),
        )
        .withField(
            "base_score",
            (num_words + 1) * oov_log_prob
            + F.col("common.gain")
            + F.col("rare_gain")
            + end_gain,
        )
    )
    joined = scored.join(rare_scores, "number", "left").fillna(
        0, ["rare_words", "rare_gain"]
    )
    return joined.select(row.alias("row")).select("row.*")


def _get_most_common_words(
    counts: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and gains of up to ``limit`` frequent words. A trailing 0 is the gain for all others."""
    bit_length = F.length(F.bin("count"))
    buckets = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    num_included = int(
        np.searchsorted(np.cumsum([size for _, size in buckets]), limit, "right")
    )
    threshold = buckets[num_included][0] if num_included < len(buckets) else 0
    common = counts.where(bit_length > threshold).toArrow().sort_by("key")
    return common["key"].to_numpy(), np.append(
        np.log10(common["count"].to_numpy() / SMOOTHING + 1), 0
    )
