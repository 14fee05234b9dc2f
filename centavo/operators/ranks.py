"""Exact ranks and quantiles without sorting a whole group in one task.

Both range-partition the rows by sort order, then compute each range's offset from the sizes of the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.columns import integer_divide
from centavo.operators.ranges import GROUP_COLUMN, RANGE_COLUMN, with_range_buckets


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, but for groups of any size."""
    bucketed = with_range_buckets(df, group_cols, order_by)
    local_rank = F.row_number().over(
        Window.partitionBy(GROUP_COLUMN, RANGE_COLUMN).orderBy(*order_by)
    )
    with_offsets = bucketed.join(
        _range_offsets(bucketed, F.count("*")), [GROUP_COLUMN, RANGE_COLUMN]
    )
    return with_offsets.select(
        *df.columns, (F.col("_offset") + local_rank).alias(output_col)
    )


def quantile_boundaries(
    df: DataFrame, group_cols: Sequence[str], value: Column, num_buckets: int
) -> DataFrame:
    """Return, per group, the array ``cuts`` of cut points that split it into ``num_buckets`` equal-sized buckets.

    Among a group's n values in ascending order, cut point k is at the 1-based position ceil(k * n / num_buckets).
    The value may be of any orderable type; use a struct to break ties.

    Duplicate values are pre-aggregated into counts, and only the few ranges that contain a cut point are sorted.
    """

    def count_cuts_up_to(position: Column) -> Column:
        return F.least(
            integer_divide(position * num_buckets, "_group_rows"),
            F.lit(num_buckets - 1),
        )

    offset = F.col("_offset")
    cumulative_count = F.col("_through")
    counts = df.groupBy(*group_cols, value.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    bucketed = with_range_buckets(counts, group_cols, ["_value"])
    ranges_with_cuts = _range_offsets(bucketed, F.sum("_rows")).where(
        count_cuts_up_to(offset + F.col("_range_rows")) > count_cuts_up_to(offset)
    )
    first_cut = count_cuts_up_to(cumulative_count - F.col("_rows")) + 1
    last_cut = count_cuts_up_to(cumulative_count)
    return (
        bucketed.join(ranges_with_cuts, [GROUP_COLUMN, RANGE_COLUMN])
        .withColumn(
            "_through",
            offset
            + F.sum("_rows").over(
                Window.partitionBy(GROUP_COLUMN, RANGE_COLUMN).orderBy("_value")
            ),
        )
        .where(first_cut <= last_cut)
        .select(*group_cols, "_value", F.explode(F.sequence(first_cut, last_cut)))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("_value")).alias("cuts"))
    )


def quantile_bucket(value: Column, cuts: Sequence[Column]) -> Column:
    """Return a value's 1-based quantile bucket. A value equal to a cut point falls in the lower bucket."""
    return sum(((value > cut).cast("int") for cut in cuts), F.lit(1))


def _range_offsets(bucketed: DataFrame, count_expr: Column) -> DataFrame:
    group_window = Window.partitionBy(GROUP_COLUMN)
    return (
        bucketed.groupBy(GROUP_COLUMN, RANGE_COLUMN)
        .agg(count_expr.alias("_range_rows"))
        .withColumn("_group_rows", F.sum("_range_rows").over(group_window))
        .withColumn(
            "_offset",
            F.sum("_range_rows").over(group_window.orderBy(RANGE_COLUMN))
            - F.col("_range_rows"),
        )
    )
