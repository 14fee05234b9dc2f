"""Estimate active users from daily HyperLogLog sketches, which unlike distinct counts can be merged over any period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, truncate_to_month
from centavo.functions.money import is_purchase
from centavo.sources.warehouse import Warehouse

DAILY_SKETCHES = "gold.active_user_sketches"

# 2^14 registers take at most 16 kB, for a standard error of 0.8%.
SKETCH_BITS = 14


def daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct buyers for each day and category."""
    return (
        transactions.where(is_purchase())
        .dropna(subset=["user_id", "transaction_date"])
        .groupBy("product_category", truncate_to_day("transaction_date").alias("day"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))
    )


def load_daily_sketches(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Overwrite the daily sketches table and return its contents."""
    comment = "A HyperLogLog sketch of the buyers of each day and category; combine them with hll_union_agg."
    return warehouse.replace(DAILY_SKETCHES, daily_sketches(transactions), comment)


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate active users per category at the 'day', 'month' and 'all' grains, using only the sketches."""
    period_starts = {
        "day": F.col("day"),
        "month": truncate_to_month("day"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["product_category", "buyers"],
            list(period_starts),
            "period_kind",
            "period_start",
        )
        .groupBy("product_category", "period_kind", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_users"))
    )
