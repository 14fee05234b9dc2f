"""Finance reports: sources of net revenue and losses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, month_index, truncate_to_month
from centavo.functions.money import (
    MONEY_TOTAL_TYPE,
    subtract_totals,
    net_revenue_total,
    safe_divide,
    total,
)
from centavo.operators.bloom import with_bloom_match
from centavo.operators.skew import HotKeys
from centavo.operators.timelines import Nearest, Timeline
from centavo.operators.unions import union_all
from centavo.plans.silver import deduplicate_users
from centavo.sources.scratch import materialize

TOP_MERCHANTS_LIMIT = 10


def revenue_to_date(transactions: DataFrame) -> DataFrame:
    """Return daily fees, cashback and net revenue by category, with month-to-date and year-to-date net revenue."""

    def cumulative_net_revenue(period: str) -> Column:
        window = Window.partitionBy(
            "product_category", F.trunc("revenue_date", period)
        ).orderBy("revenue_date")
        return F.sum("net_revenue").over(window).cast(MONEY_TOTAL_TYPE)

    return (
        transactions.dropna(subset=["transaction_date"])
        .groupBy(
            "product_category",
            truncate_to_day("transaction_date").alias("revenue_date"),
        )
        .agg(
            total("transaction_fee").alias("interchange"),
            total("cashback").alias("cashback"),
            net_revenue_total().alias("net_revenue"),
        )
        .withColumns(
            {
                "net_revenue_mtd": cumulative_net_revenue("month"),
                "net_revenue_ytd": cumulative_net_revenue("year"),
            }
        )
    )


def payment_status_breakdown(transactions: DataFrame) -> DataFrame:
    """Return volume per status, take rate on paid volume and unpaid cashback by month and payment method."""
    is_paid, is_failed, is_pending = (
        F.col("status").eqNullSafe(status) for status in ("PAID", "FAILED", "PENDING")
    )

    def sum_if(condition: Column, amount_col: str = "product_amount") -> Column:
        return total(F.when(condition, F.col(amount_col)))

    return transactions.groupBy(
        truncate_to_month("transaction_date").alias("month_start"), "payment_method"
    ).agg(
        F.count("*").alias("transactions"),
        sum_if(is_paid).alias("paid_tpv"),
        sum_if(is_failed).alias("failed_tpv"),
        sum_if(is_pending).alias("pending_tpv"),
        sum_if(~(is_paid | is_failed | is_pending)).alias("other_tpv"),
        safe_divide(F.count_if(is_paid), F.count("*")).alias("paid_share"),
        safe_divide(sum_if(is_paid, "transaction_fee"), sum_if(is_paid)).alias(
            "take_rate"
        ),
        sum_if(~is_paid, "cashback").alias("unpaid_cashback"),
    )


def net_revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Split each category's month-over-month change in net revenue into volume, fee and cashback effects.

    The volume effect is the change in volume times the previous month's margin. The fee and cashback effects apply
    the change in each rate to the current month's volume. Both months must have positive volume.
    """
    metric_sources = {
        "tpv": "product_amount",
        "fees": "transaction_fee",
        "cashback": "cashback",
    }
    prev_month_window = (
        Window.partitionBy("product_category")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    tpv, fees, cashback = map(F.col, metric_sources)
    prev_tpv, prev_fees, prev_cashback = (
        F.col(f"old_{name}") for name in metric_sources
    )
    return (
        transactions.dropna(subset=["transaction_date"])
        .groupBy(
            "product_category",
            truncate_to_month("transaction_date").alias("month_start"),
        )
        .agg(*(total(source).alias(name) for name, source in metric_sources.items()))
        .withColumns(
            {
                f"old_{name}": F.first(name).over(prev_month_window)
                for name in metric_sources
            }
        )
        .where((tpv > 0) & (prev_tpv > 0))
        .select(
            "product_category",
            "month_start",
            subtract_totals(fees, cashback).alias("net_revenue"),
            subtract_totals(fees - cashback, prev_fees - prev_cashback).alias(
                "net_change"
            ),
            # Keep the products as decimals: subtracting nearly equal floating-point values would lose precision.
            safe_divide((tpv - prev_tpv) * (prev_fees - prev_cashback), prev_tpv).alias(
                "volume_effect"
            ),
            safe_divide(fees * prev_tpv - prev_fees * tpv, prev_tpv).alias(
                "fee_effect"
            ),
            safe_divide(prev_cashback * tpv - cashback * prev_tpv, prev_tpv).alias(
                "cashback_effect"
            ),
        )
    )


def top_loss_merchants(
    transactions: DataFrame, limit: int = TOP_MERCHANTS_LIMIT
) -> DataFrame:
    """Return the merchants with the largest net losses per category, with their share of the category's losses."""
    merchant_losses = materialize(
        transactions.dropna(subset=["merchant_name"])
        .groupBy("product_category", "merchant_name")
        .agg(
            F.count("*").alias("transactions"), net_revenue_total().alias("net_revenue")
        )
        .where(F.col("net_revenue") < 0)
    )
    # Compute the total outside the window so Spark can apply the per-category limit before the shuffle.
    category_losses = merchant_losses.groupBy(
        F.col("product_category").alias("category")
    ).agg(F.sum("net_revenue").alias("category_loss"))
    rank = F.row_number().over(
        Window.partitionBy("product_category").orderBy("net_revenue", "merchant_name")
    )
    return (
        merchant_losses.withColumn("loss_rank", rank)
        .where(F.col("loss_rank") <= limit)
        .join(category_losses, F.col("product_category").eqNullSafe(F.col("category")))
        .select(
            "product_category",
            "merchant_name",
            "loss_rank",
            "transactions",
            "net_revenue",
            safe_divide("net_revenue", "category_loss").alias("loss_share"),
        )
    )


def income_at_purchase(
    transactions: DataFrame, users: DataFrame, user_updates: DataFrame
) -> DataFrame:
    """Return monthly metrics by the payer's income range as of the payment time.

    The range comes from the payer's latest update at or before the payment. It is null if that update was a
    deletion, and falls back to the value in ``users`` if there is no such update.

    Transactions are scanned once. For months in which a payer has no updates, they are pre-aggregated into one row
    at the start of the month, so only a small fraction needs sorting.
    """

    def build_profile(income_range: Column) -> Column:
        # Wrap the range in a struct so that an update to null still overrides earlier values.
        return F.struct(income_range.alias("income_range")).alias("profile")

    base_profiles = deduplicate_users(users, "income_range").select(
        "user_id", build_profile(F.col("income_range"))
    )
    changes = user_updates.dropna(subset=["user_id"]).select(
        "user_id",
        F.col("updated_at").alias("moment"),
        "update_id",
        build_profile(F.when(~F.col("is_deleted"), F.col("income_range"))),
    )
    money_cols = ("product_amount", "transaction_fee", "cashback")
    dated_transactions = transactions.dropna(subset=["transaction_date"]).withColumn(
        "month", truncate_to_month("transaction_date")
    )
    event_time = F.when(F.col("may_change"), F.col("transaction_date")).otherwise(
        F.col("month").cast("timestamp_ntz")
    )
    payments = materialize(
        with_bloom_match(
            dated_transactions,
            changes.withColumn("month", truncate_to_month("moment")),
            ["user_id", "month"],
            "may_change",
        )
        .groupBy("user_id", event_time.alias("moment"))
        .agg(
            F.count("*").alias("transactions"),
            *(total(name).alias(name) for name in money_cols),
        )
    )
    events = union_all([changes, payments])
    is_payment = F.col("profile").isNull()
    return (
        Timeline(
            ["user_id"],
            ["moment", is_payment, "update_id"],
            HotKeys(events, ["user_id"]),
        )
        .look_back(
            union_all([events, base_profiles]), profile_then=Nearest(F.col("profile"))
        )
        .where(is_payment)
        .groupBy(
            truncate_to_month("moment").alias("month_start"),
            "profile_then.income_range",
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            total("product_amount").alias("tpv"),
            total("cashback").alias("cashback"),
            net_revenue_total().alias("net_revenue"),
        )
    )
