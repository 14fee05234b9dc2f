"""Size-balanced sharding with a k-d tree. Each shard is a leaf covering a compact region of the metadata space.

All nodes of a level are split together, each along its widest dimension at the weighted median. The exact median is
found by radix selection on histograms. Only the histograms are shuffled, and only DataFrame functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.operators.unions import union_all
from centavo.sources.scratch import materialize

# Each level's splits (fewer than the shard count) are broadcast. This limit keeps the broadcast under 20 MB.
MAX_SHARDS = 2**20

# Bit layout of a row's sort key along one axis, from high to low: coordinate, group hash, row id hash.
_COORDINATE_BITS = 24
_GROUP_BITS = 24
_ROW_BITS = 12
_DIGIT_BITS = 12


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column],
    group_key: Column,
    row_id: Column,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    skew_tolerance: float = 0.02,
) -> DataFrame:
    """Add a zero-based ``shard`` column, given either the number of ``shards`` or the ``target_bytes`` per shard.

    ``dimensions`` must be numeric and are min-max scaled over the whole table; hash categorical values first.
    Rows with the same dimensions and ``group_key`` stay together, unless that would move a split away from its median
    by more than ``skew_tolerance`` times the mean shard size. Such hot groups are split by ``row_id``.

    Null, NaN and infinite dimensions are treated as the minimum, and null or negative sizes as 0. Duplicate rows are
    kept and share a shard. With fewer rows than shards, or a row larger than a shard, some shards stay empty. Empty
    input gives empty output. An existing ``shard`` column is replaced, and all other columns pass through.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("Give either shards or target_bytes")
    numeric_dims = [dimension.cast("double") for dimension in dimensions]
    point_columns = [
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.array(*(F.when(F.abs(dim) < math.inf, dim) for dim in numeric_dims)).alias(
            "values"
        ),
        (
            F.shiftleft(_hash_bits(group_key, _GROUP_BITS), _ROW_BITS)
            + _hash_bits(row_id, _ROW_BITS)
        ).alias("tie"),
    ]
    points = materialize(df.select(*point_columns))
    values = [F.col("values")[axis] for axis in range(len(dimensions))]
    n_bytes, *ranges = points.agg(
        F.sum("size"), *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    n_bytes = n_bytes or 0
    shards = max(math.ceil(n_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {shards}")

    # "node" is the first shard id in the node's subtree, and "leaves" is the number of shards in that subtree.
    root = {
        "point": F.array(*map(_quantize_coordinate, values, ranges)),
        "node": F.lit(0),
        "leaves": F.lit(shards),
    }
    points = points.withColumns(root)
    assigned_df = df.select(F.struct("*").alias("row"), *point_columns).withColumns(
        root
    )
    for _ in range((shards - 1).bit_length()):
        splits = _find_median_splits(
            points.where(F.col("leaves") > 1),
            len(dimensions),
            skew_tolerance * n_bytes / shards,
        )
        points = _assign_child_nodes(points, splits)
        assigned_df = _assign_child_nodes(assigned_df, splits)
    return assigned_df.select(
        F.col("row").withField("shard", F.col("node")).alias("row")
    ).select("row.*")


def _hash_bits(value: Column, n_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - n_bits)


def _quantize_coordinate(value: Column, extent: Sequence[float | None]) -> Column:
    low, high = extent
    normalized = (
        F.coalesce((value - low) / (high - low), F.lit(0.0))
        if low != high
        else F.lit(0.0)
    )
    return F.floor(normalized * (2**_COORDINATE_BITS - 1))


def _axis_sort_key() -> Column:
    return F.shiftleft(
        F.element_at("point", F.col("axis")), _GROUP_BITS + _ROW_BITS
    ) + F.col("tie")


def _find_median_splits(
    points: DataFrame, n_dimensions: int, tolerance_bytes: float
) -> DataFrame:
    """Return each node's widest ``axis`` and its ``cut``, the lowest sort key assigned to the upper child."""
    widths = F.array(
        *(
            F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])
            for axis in range(n_dimensions)
        )
    )
    pending_nodes = points.groupBy("node").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("axis"),
        (F.sum("size") * (F.shiftright(F.max("leaves"), 1) / F.max("leaves"))).alias(
            "wanted"
        ),
        F.lit(0).cast("long").alias("prefix"),
    )
    splits = []
    for shift in reversed(
        range(0, _COORDINATE_BITS + _GROUP_BITS + _ROW_BITS, _DIGIT_BITS)
    ):
        bytes_below = F.col("wanted")
        bytes_above = F.col("bytes") - F.col("wanted")
        resolved = (
            F.col("one_group") & (F.least(bytes_below, bytes_above) <= tolerance_bytes)
            if shift
            else F.lit(True)
        )
        nearest_boundary = F.shiftleft(
            F.col("prefix") + (bytes_above < bytes_below).cast("long"), shift
        )
        buckets = materialize(
            _refine_median_buckets(points, pending_nodes, shift).hint("rebalance")
        )
        splits.append(
            buckets.where(resolved).select(
                "node", "axis", nearest_boundary.alias("cut")
            )
        )
        pending_nodes = buckets.where(~resolved).select(
            "node", "axis", "wanted", "prefix"
        )
        if pending_nodes.isEmpty():
            break
    return union_all(splits)


def _refine_median_buckets(
    points: DataFrame, pending_nodes: DataFrame, shift: int
) -> DataFrame:
    """Extend the ``prefix`` of each node's median by one radix digit.

    In the result, ``bytes`` is the size of the median's bucket and ``wanted`` is the median's byte offset within it.
    """
    bucket = F.shiftright(_axis_sort_key(), shift)
    group_key = F.shiftright(_axis_sort_key(), _ROW_BITS)
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("prefix")
    ) - F.col("bytes")
    return (
        points.join(F.broadcast(pending_nodes), "node")
        .where(F.shiftright(bucket, _DIGIT_BITS) == F.col("prefix"))
        .groupBy("node", "axis", "wanted", bucket.alias("prefix"))
        .agg(
            F.sum("size").alias("bytes"),
            (F.min(group_key) == F.max(group_key)).alias("one_group"),
        )
        .withColumn("wanted", F.col("wanted") - preceding_bytes)
        .where((F.col("wanted") >= 0) & (F.col("wanted") < F.col("bytes")))
    )


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    node, leaves = F.col("node"), F.col("leaves")
    is_upper = _axis_sort_key() >= F.col("cut")
    lower_leaves = F.shiftright(leaves, 1)
    child_columns = {
        "node": F.when(is_upper, node + lower_leaves).otherwise(node),
        "leaves": F.when(is_upper, leaves - lower_leaves).otherwise(
            F.greatest(lower_leaves, F.lit(1))
        ),
    }
    return (
        points.join(F.broadcast(splits), "node", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )
