"""Deterministic random sampling that depends only on row content, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.columns import integer_divide
from centavo.operators.skew import null_safe_lookup_join
from centavo.sources.scratch import materialize

# High enough that few buckets contain a sampled row, and low enough that a task has far fewer counts than input rows.
BUCKETS_PER_STRATUM = 2**13


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum, or all rows of a smaller stratum, and add ``sample_weight``.

    Uses systematic sampling: a stratum's rows are ordered by a hash of their values, and evenly spaced positions are
    drawn from a random start. Every row, including each duplicate, has the same inclusion probability.

    Only a small part of the table is shuffled. Row counts per hash bucket identify the buckets that contain
    a sampled position, and only their rows are fetched and sorted.
    """
    bucket_keys = [*strata, "_bucket"]
    population = F.col("_population")
    count = F.col("_count")
    cumulative_count = F.col("_through")
    stratum_draws = F.least(population, F.lit(sample_size))

    def count_draws_up_to(position: Column) -> Column:
        start = F.pmod(F.xxhash64(F.lit(seed), *strata), population)
        return integer_divide(position * stratum_draws + start, population)

    draw_count = (
        count_draws_up_to(cumulative_count)
        - count_draws_up_to(cumulative_count - count)
    ).cast("int")
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    bucketed = df.withColumn("_bucket", F.pmod(row_hash, F.lit(BUCKETS_PER_STRATUM)))

    stratum_window = Window.partitionBy(*strata)
    sampled_buckets = materialize(
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_count"))
        .withColumn("_population", F.sum(count).over(stratum_window))
        .withColumn("_through", F.sum(count).over(stratum_window.orderBy("_bucket")))
        .where(draw_count > 0)
        .select(*bucket_keys, population, (cumulative_count - count).alias("_before"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(row_hash, *df.columns)
    return (
        null_safe_lookup_join(bucketed, sampled_buckets, bucket_keys, "inner")
        .groupBy(*bucketed.columns, population, "_before")
        .agg(F.count("*").alias("_count"))
        .withColumn("_through", F.col("_before") + F.sum(count).over(bucket_window))
        .select(
            *df.columns,
            F.explode(F.array_repeat(population / stratum_draws, draw_count)).alias(
                "sample_weight"
            )
        )
    )
