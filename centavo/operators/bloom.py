"""Map-side detection of rows that can't have a join match in another table, before any shuffle.

Uses a blocked Bloom filter stored in a DataFrame: each key sets four bits in one 64-bit word. The number of words is
bounded regardless of the key count. More keys raise the false positive rate but never cause false negatives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast at this many rows of two numbers. With 20 million keys, the false positive rate is about 1%.
WORDS = 2**22
_BITS_PER_KEY = 4


def with_bloom_match(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column that is true for every row whose keys are in ``build_df``, plus a few false positives."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(WORDS)).alias(
        "_word"
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    key_mask = reduce(
        lambda acc, place: acc.bitwiseOR(_bit_mask(place)), bit_positions, F.lit(0)
    )
    bloom = F.broadcast(
        build_df.groupBy(word_index).agg(F.bit_or(key_mask).alias("_bits"))
    )
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return (
        rows.select("*", word_index)
        .join(bloom, "_word", "left")
        .withColumn(name, may_match)
        .drop("_word", "_bits")
    )


def apply_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in ``build_df``. An exact join must follow to remove false positives."""
    return (
        with_bloom_match(rows, build_df, keys, "_possible")
        .where("_possible")
        .drop("_possible")
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
