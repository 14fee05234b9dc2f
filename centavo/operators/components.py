"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases,
and in practice the number of iterations is logarithmic in the graph diameter.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from centavo.operators.skew import HotKeys, lookup_join
from centavo.session import shuffle_partitions
from centavo.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node."""
    edges = materialize(
        input_edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
        .distinct()
    )
    while (stats := _convergence_stats(edges)).unsettled_nodes:
        hot_keys = (HotKeys if stats.has_hub else HotKeys.none)(
            _symmetrize_edges(edges), ["node"]
        )
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    roots = edges.select(F.col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return lookup_join(
        edges,
        edges.groupBy("node").agg(F.min("neighbour").alias("smallest")),
        ["node"],
        "inner",
        hot_keys,
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges), hot_keys)
        .where(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("smallest", "node").alias("neighbour"),
        )
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    src_node = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges, hot_keys)
        .select(src_node.alias("node"), F.col("smallest").alias("neighbour"))
        .distinct()
    )


def _convergence_stats(edges: DataFrame) -> Row:
    """Count unconverged nodes (degree > 1 with a smaller neighbour) and check for hubs that could overload a task."""
    degree = F.col("degree")
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.agg(
        F.count_if((F.col("smallest") < F.col("node")) & (degree > 1)).alias(
            "unsettled_nodes"
        ),
        (
            2 * F.max(degree) > F.sum(degree) / shuffle_partitions(edges.sparkSession)
        ).alias("has_hub"),
    ).first()
