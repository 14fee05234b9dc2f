"""Incentive reports: the cost and impact of cashback and loyalty points."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, truncate_to_month
from centavo.functions.money import (
    sum_counts,
    subtract_totals,
    is_purchase,
    net_revenue_total,
    safe_divide,
    total,
)
from centavo.operators.itemsets import frequent_itemsets
from centavo.operators.timelines import Sum, Timeline, trailing_sum

# Exclusive lower bound of each cashback rate band. All other rates map to 'none'.
CASHBACK_BANDS = {
    "high": Decimal("0.05"),
    "medium": Decimal("0.02"),
    "low": Decimal("0.00"),
}
REPEAT_WINDOW_DAYS = 30
MONTHLY_CASHBACK_LIMIT = Decimal("20.00")
MIN_BUNDLE_SUPPORT = Fraction(1, 100)
MAX_BUNDLE_SIZE = 4


def repeat_purchases(
    transactions: DataFrame, within_days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Return the repeat purchase rate (same buyer and merchant, later day) and cost by category and cashback band."""
    purchases = (
        transactions.where(is_purchase())
        .dropna(subset=["user_id", "merchant_name", "transaction_date"])
        .withColumns(
            {
                "day": F.unix_date(truncate_to_day("transaction_date")),
                "cashback_band": _cashback_band(),
            }
        )
    )
    repeat_count = sum_counts(
        F.when(F.col("next_day") - F.col("day") <= within_days, F.col("rows"))
    )
    return (
        _visits_with_next_day(purchases)
        .groupBy("product_category", "cashback_band")
        .agg(
            F.sum("rows").alias("purchases"),
            repeat_count.alias("followed_purchases"),
            safe_divide(repeat_count, F.sum("rows")).alias("repeat_rate"),
            total("cashback").alias("cashback"),
            net_revenue_total().alias("net_revenue"),
        )
    )


def cashback_cap_savings(
    transactions: DataFrame, limit: Decimal = MONTHLY_CASHBACK_LIMIT
) -> DataFrame:
    """Simulate the savings from a monthly per-user cashback cap, by month and category.

    In chronological order, each transaction is granted the lesser of its cashback and the remaining allowance.
    """
    cashback_transactions = (
        transactions.where(F.col("cashback") > 0)
        .dropna(subset=["user_id", "transaction_date"])
        .select(
            "user_id",
            "transaction_date",
            "transaction_id",
            "product_category",
            "cashback",
        )
        .withColumn("month_start", truncate_to_month("transaction_date"))
    )
    nulls_last_keys = [
        key
        for name in ("transaction_id", "product_category")
        for key in (F.isnull(name), name)
    ]
    cashback = F.col("cashback")
    capped_cashback = F.least(
        cashback, F.greatest(limit - F.col("claimed_before"), F.lit(0))
    )
    return (
        Timeline(
            ["user_id", "month_start"], ["transaction_date", *nulls_last_keys, cashback]
        )
        .look_back(cashback_transactions, claimed_before=Sum(cashback))
        .groupBy("month_start", "product_category")
        .agg(
            total(cashback).alias("cashback"),
            total(capped_cashback).alias("granted_cashback"),
            subtract_totals(total(cashback), total(capped_cashback)).alias("saving"),
            F.count_if(capped_cashback < cashback).alias("reduced_transactions"),
        )
    )


def loyalty_statements(transactions: DataFrame) -> DataFrame:
    """Return daily points, running balance and trailing 365-day points for each user and day with transactions."""
    return (
        transactions.dropna(subset=["user_id", "transaction_date"])
        .groupBy("user_id", truncate_to_day("transaction_date").alias("statement_date"))
        .agg(sum_counts("loyalty_points").alias("points"))
        .withColumn("day", F.unix_date("statement_date"))
        .withColumns(
            {
                "balance": F.sum("points").over(
                    Window.partitionBy("user_id").orderBy("day")
                ),
                "points_365d": trailing_sum("points", ["user_id"], F.col("day"), 365),
            }
        )
        .drop("day")
    )


def category_bundles(
    transactions: DataFrame,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    max_size: int = MAX_BUNDLE_SIZE,
) -> DataFrame:
    """Find frequent itemsets of categories, where a basket is one user's purchases in one calendar month."""
    basket_items = (
        transactions.where(is_purchase())
        .dropna(subset=["user_id", "transaction_date", "product_category"])
        .select(
            F.struct(
                "user_id", truncate_to_month("transaction_date").alias("month")
            ).alias("basket"),
            F.col("product_category").alias("item"),
        )
    )
    return frequent_itemsets(basket_items, min_support, max_size).select(
        F.array_join("items", " + ").alias("categories"),
        F.size("items").alias("bundle_size"),
        "baskets",
        "support",
        "lift",
    )


def _cashback_band() -> Column:
    cashback = F.col("cashback")
    amount = F.col("product_amount")
    bands = (
        F.when(cashback > amount * rate, band) for band, rate in CASHBACK_BANDS.items()
    )
    return F.coalesce(*bands, F.lit("none"))


def _visits_with_next_day(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by day and add ``next_day``, the buyer's next purchase day at the same merchant."""
    # Pre-aggregate so each buyer-merchant window partition grows with the number of days, not purchases.
    latest_first_window = Window.partitionBy("user_id", "merchant_name").orderBy(
        F.desc("day")
    )
    return (
        purchases.groupBy(
            "user_id", "merchant_name", "day", "product_category", "cashback_band"
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in ("transaction_fee", "cashback"))
        )
        .withColumn(
            "next_day",
            F.min("day").over(
                latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
