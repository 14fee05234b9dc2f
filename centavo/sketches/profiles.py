"""Single-pass data profiling. Each task shuffles only a few sketches, regardless of input cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from centavo.functions.columns import as_column
from centavo.functions.money import sum_counts
from centavo.sketches.active_users import SKETCH_BITS

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000

HEAVY_HITTER_MIN_SHARE = 0.005
# With these top-k limits, a value's count error is under 0.05% of the sketch's input rows.
MAX_TRACKED_VALUES = 10_000
MAX_REPORTED_VALUES = 4000
COUNT_ERROR = 0.0005

# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 512


def amount_percentiles(
    transactions: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles by category and payment method. Results are observed amounts, not interpolated."""
    amounts = F.percentile_approx(
        "product_amount", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        transactions.dropna(subset=["product_amount"])
        .groupBy("product_category", "payment_method")
        .agg(
            F.count("*").alias("transactions"),
            F.map_from_arrays(F.lit(list(percentiles)), amounts).alias("amounts"),
        )
        .select("*", F.explode("amounts").alias("percentile", "amount"))
        .select(
            "product_category", "payment_method", "percentile", "transactions", "amount"
        )
    )


def heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share`` of the rows.

    Counts are approximate, so values just below the threshold may also be returned.
    """

    def build_top_k(name: str) -> Column:
        limits = (F.lit(MAX_REPORTED_VALUES), F.lit(MAX_TRACKED_VALUES))
        top_k = F.call_function("approx_top_k", as_column(name).cast("string"), *limits)
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.groupBy(_merge_group())
        .agg(F.array(*map(build_top_k, columns)).alias("columns"))
        .select(F.inline("columns"))
        .select("column_name", F.inline("top"))
        .dropna()
        .groupBy("column_name", F.col("item").alias("heavy_value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .where(F.col("estimated_rows") >= (min_share - COUNT_ERROR) * df.count())
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: exact null count, empty string count and max length, plus approximate distinct count."""
    partial_aggs = [F.count("*").alias("rows")]
    final_aggs = []
    for index, field in enumerate(df.schema):
        column = as_column(field.name)
        is_string = isinstance(field.dataType, StringType)
        length = F.length(column) if is_string else F.lit(None).cast("int")
        partial_aggs += [
            F.count_if(column.isNull()).alias(f"nulls_{index}"),
            F.count_if(length == 0).alias(f"empty_{index}"),
            F.max(length).alias(f"longest_{index}"),
            # Hash first to support every data type and to count empty strings, which the sketch would otherwise skip.
            F.hll_sketch_agg(
                F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
            ).alias(f"values_{index}"),
        ]
        profile = F.struct(
            F.lit(field.name).alias("column_name"),
            sum_counts("rows").alias("row_count"),
            sum_counts(f"nulls_{index}").alias("null_count"),
            F.when(F.lit(is_string), sum_counts(f"empty_{index}")).alias("empty_count"),
            F.max(f"longest_{index}").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg(f"values_{index}")).alias(
                "distinct_values"
            ),
        )
        final_aggs.append(profile)
    partial_profiles = df.groupBy(_merge_group()).agg(*partial_aggs)
    return partial_profiles.agg(F.array(*final_aggs).alias("columns")).select(
        F.inline("columns")
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
