"""Frequent itemset mining up to a maximum size, by growing patterns one item at a time.

MLlib's FP-growth has no limit on itemset size, so it enumerates every subset of a large, frequent basket. Here only
frequent itemsets below the size limit are extended. Identical baskets are deduplicated and weighted by their count.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.operators.skew import lookup_join
from centavo.operators.unions import union_all
from centavo.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that meet ``min_support``, given rows of ``basket`` and ``item``.

    Returns each itemset's sorted ``items``, the exact number of ``baskets`` containing it, its ``support``, and its
    ``lift`` over the support expected if the items were independent.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_count = basket_items.select("basket").distinct().count()
    is_frequent = F.col("baskets") >= math.ceil(basket_count * min_support)
    support = F.col("baskets") / basket_count

    # Each entry pairs an item with its support, which is needed later to compute lift.
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
        .select("item", F.struct("item", support.alias("support")).alias("entry"))
    )
    baskets = (
        lookup_join(basket_items, frequent_items, ["item"], "inner")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("entry")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
    )
    prefixes = _extend_patterns(baskets.withColumn("pattern", F.slice("rest", 1, 0)))
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        candidates = materialize(_extend_patterns(prefixes))
        frequent = (
            candidates.groupBy("pattern")
            .agg(F.sum("baskets").alias("baskets"))
            .where(is_frequent)
        )
        itemsets_by_size.append(frequent)
        prefixes = lookup_join(
            candidates, frequent.select("pattern"), ["pattern"], "left_semi"
        )

    expected_support = F.aggregate(
        "pattern.support", F.lit(1.0), lambda acc, item_support: acc * item_support
    )
    return union_all(itemsets_by_size).select(
        F.col("pattern.item").alias("items"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _extend_patterns(patterns: DataFrame) -> DataFrame:
    """Extend each ``pattern`` with each entry of its suffix (``rest``), summing basket counts over duplicates."""
    return (
        patterns.select("*", F.posexplode("rest").alias("position", "entry"))
        .groupBy(
            F.array_append("pattern", F.col("entry")).alias("pattern"),
            F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
