"""Similarity self-join that finds all pairs of strings within edit distance 2, without a cross join.

Two edits leave at least one of a string's three segments unchanged, shifted by at most two positions (Li et al.,
"Pass-Join", 2011), so strings are compared only if they share such a segment. A segment can be a hot key, though,
like a popular first name. Its strings are matched by symmetric deletion, which is also exact: two strings within two
edits become equal after deleting at most two characters from each (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). Each segment uses the cheaper strategy. For long strings, direct comparison is cheaper even with
thousands of them, so the comparisons for a hot key are spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.operators.skew import grid_join, lookup_join
from centavo.sources.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1

# Positions to probe for the segments of a string up to two characters shorter. At least one unchanged segment has
# no more edits than segments on either side of it, which bounds its shift.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(_SEGMENTS)]


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs of different strings in a block within ``MAX_EDITS``, given distinct rows of ``block`` and ``text``.

    Each pair is returned once, as ``block``, ``text``, ``other_text`` and their edit ``distance``.
    """
    segments = _with_segment_keys(texts, _INDEX_SEGMENTS)
    probes = _with_segment_keys(texts, _PROBES)
    # A segment key is hot if the strings sharing it outnumber the deletion variants of the longest one.
    max_length = F.max(F.length("text")).cast("bigint")
    hot_keys = materialize(
        segments.groupBy("key")
        .agg((F.count("*") > max_length * (max_length + 1) / 2 + 1).alias("is_crowded"))
        .where("is_crowded")
        .select("key")
    )
    if hot_keys.isEmpty():
        return _join_and_verify_candidates(segments, probes).distinct()

    hot_key_texts = materialize(
        lookup_join(probes, hot_keys, ["key"], "left_semi")
        .select("block", "text")
        .distinct()
    )
    variants = materialize(_with_deletion_keys(hot_key_texts))
    rare_segments = lookup_join(segments, hot_keys, ["key"], "left_anti")
    rare_probes = lookup_join(probes, hot_keys, ["key"], "left_anti")
    return (
        _join_and_verify_candidates(rare_segments, rare_probes)
        .unionByName(_join_and_verify_candidates(variants, variants))
        .distinct()
    )


def _with_segment_keys(
    texts: DataFrame, segment_specs: list[tuple[int, int, int]]
) -> DataFrame:
    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = F.length("text") - length_diff
        start, end = (
            (length * index / _SEGMENTS).cast("int") for index in (segment, segment + 1)
        )
        substring = F.substr("text", start + shift + 1, end - start)
        return F.xxhash64("block", length, F.lit(segment), substring)

    return texts.select(
        "block",
        "text",
        F.explode(F.array(*(build_key(*spec) for spec in segment_specs))).alias("key"),
    )


def _with_deletion_keys(texts: DataFrame) -> DataFrame:
    """Generate a join key for each variant with up to two characters deleted. Deleting past the end is a no-op."""
    variant = F.col("variant")
    position = F.col("position")
    after_deletion = F.concat(
        F.left(variant, position - 1), F.substr(variant, position + 1)
    )
    # Each string explodes into many keys, so repartition across all cores first.
    repartitioned = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "text"
    )
    variants = repartitioned.withColumns(
        {"variant": F.col("text"), "position": F.lit(1)}
    )
    for _ in range(MAX_EDITS):
        remaining_positions = F.explode(F.sequence(position, F.length(variant) + 1))
        variants = variants.withColumn("position", remaining_positions).withColumn(
            "variant", after_deletion
        )
    return variants.select(
        "block", "text", F.xxhash64("block", variant).alias("key")
    ).distinct()


def _join_and_verify_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    text = F.col("text")
    other_text = F.col("other_text")
    return (
        grid_join(left, right.withColumnRenamed("text", "other_text"), ["key", "block"])
        .where(
            F.struct(F.length(text), text) < F.struct(F.length(other_text), other_text)
        )
        .select(
            "block",
            text,
            other_text,
            F.levenshtein(text, other_text, MAX_EDITS).alias("distance"),
        )
        .where(F.col("distance") > 0)
    )
