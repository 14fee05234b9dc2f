"""Range partitioning of ordered groups, so that multiple tasks can process one group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName
from centavo.sources.scratch import materialize

GROUP_COLUMN = "_group"
RANGE_COLUMN = "_range"


def with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``GROUP_COLUMN``, the grouping columns as one join key, and ``RANGE_COLUMN``, a partition ID in sort order.

    Ranges are of similar size regardless of skew; rows that tie on ``order_by`` are split by their input partition.
    The result is materialized because Spark would sample different range boundaries if it had to recompute the
    partitioning.
    """
    keyed = df.withColumn(
        GROUP_COLUMN, F.struct(*group_cols) if group_cols else F.lit(True)
    )
    partitioned = keyed.repartitionByRange(
        GROUP_COLUMN, *order_by, F.spark_partition_id()
    )
    return materialize(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id()))
