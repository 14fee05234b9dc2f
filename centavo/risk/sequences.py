"""Rules over payment sequences: duplicate charges, velocity checks and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import SECONDS_PER_DAY, truncate_to_day, seconds_between
from centavo.functions.money import is_purchase, safe_divide, total
from centavo.operators.skew import aggregate_per_key
from centavo.operators.timelines import Nearest, Timeline, with_rolling_sum

# Payments that match on these columns may be the same purchase.
PURCHASE_KEY = ("user_id", "merchant_name", "product_amount")

DOUBLE_CHARGE_SECONDS = 120
BURST_SECONDS = 600
BURST_SIZE = 5
RETRY_SECONDS = SECONDS_PER_DAY


def double_charges(
    transactions: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find paid charges within ``within_seconds`` of the previous one for the same user, merchant and amount.

    The two transaction IDs must differ. A charge with duplicate rows is therefore reported only once, because each
    extra copy is preceded by a row with the same ID.
    """
    charges = (
        transactions.where(is_purchase() & (F.col("status") == "PAID"))
        .select("transaction_id", *PURCHASE_KEY, "transaction_date")
        .dropna()
    )
    order_by = ["transaction_date", "transaction_id"]
    gap_seconds = seconds_between(
        F.col("previous.transaction_date"), "transaction_date"
    )
    return (
        Timeline(PURCHASE_KEY, order_by)
        .look_back(charges, previous=Nearest(F.struct(*order_by)))
        .where(
            (F.col("previous.transaction_id") != F.col("transaction_id"))
            & (gap_seconds <= within_seconds)
        )
        .select(
            *charges.columns,
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            gap_seconds.cast("double").alias("gap_seconds"),
        )
    )


def detect_bursts(
    transactions: DataFrame, seconds: int = BURST_SECONDS, min_count: int = BURST_SIZE
) -> DataFrame:
    """Find timestamps where a user's rolling transaction count over ``seconds`` (``burst``) reaches ``min_count``."""

    def find_bursts(payments: DataFrame) -> DataFrame:
        counts = payments.groupBy("user_id", "transaction_date").agg(
            F.count_distinct("transaction_id").alias("ids")
        )
        rolling_counts = with_rolling_sum(
            counts, ["user_id"], "transaction_date", "ids", seconds, "burst"
        )
        return rolling_counts.where(F.col("burst") >= min_count)

    return aggregate_per_key(
        transactions.select("transaction_id", "user_id", "transaction_date").dropna(),
        ["user_id"],
        find_bursts,
    )


def velocity_alerts(
    transactions: DataFrame, seconds: int = BURST_SECONDS, min_count: int = BURST_SIZE
) -> DataFrame:
    """Find days on which a user reached at least ``min_count`` transactions in a rolling window of ``seconds``."""
    return (
        detect_bursts(transactions, seconds, min_count)
        .groupBy("user_id", truncate_to_day("transaction_date").alias("alert_date"))
        .agg(
            F.sum("ids").alias("flagged_transactions"),
            F.max("burst").alias("peak_burst"),
            F.min("transaction_date").alias("first_flagged_at"),
        )
    )


def failed_payment_recovery(
    transactions: DataFrame, within_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Report failed payments recovered by a successful retry, and the volume lost, by payment method.

    The retry may use any payment method.
    """
    failed = F.col("failed")
    attempts = (
        transactions.where(is_purchase() & F.col("status").isin("FAILED", "PAID"))
        .dropna(subset=["user_id", "merchant_name", "transaction_date"])
        .select(
            *PURCHASE_KEY,
            "transaction_date",
            "payment_method",
            (F.col("status") == "FAILED").alias("failed"),
        )
    )
    wait_seconds = seconds_between("transaction_date", "paid_at")
    recovery_seconds = F.when(wait_seconds <= within_seconds, wait_seconds)
    return (
        # Sort failures last on timestamp ties, so that only a strictly later payment counts as a retry.
        Timeline(PURCHASE_KEY, ["transaction_date", failed])
        .look_ahead(
            attempts, paid_at=Nearest(F.when(~failed, F.col("transaction_date")))
        )
        .where(failed)
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("failed_transactions"),
            F.count(recovery_seconds).alias("recovered_transactions"),
            safe_divide(F.count(recovery_seconds), F.count("*")).alias("recovery_rate"),
            total(F.when(recovery_seconds.isNull(), F.col("product_amount"))).alias(
                "lost_tpv"
            ),
            safe_divide(F.sum(recovery_seconds), F.count(recovery_seconds)).alias(
                "mean_wait_seconds"
            ),
        )
    )
