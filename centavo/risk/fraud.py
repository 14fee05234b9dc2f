"""Analyst review verdicts, review turnaround and fraud losses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import SECONDS_PER_DAY, truncate_to_month, seconds_between
from centavo.functions.money import safe_divide, total
from centavo.operators.bloom import apply_bloom_filter
from centavo.operators.changes import latest_per_key
from centavo.operators.skew import lookup_join

# Sort keys that order a transaction's reviews from earliest to latest.
REVIEW_ORDER = ("reviewed_at", "review_id")
# Period after a payment during which its cashback can still be withheld.
WITHHOLDING_PERIOD = timedelta(hours=168)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each reviewed transaction ID."""
    decided_reviews = reviews.dropna(subset=["is_fraud"])
    latest_reviews = latest_per_key(decided_reviews, ["transaction_id"], REVIEW_ORDER)
    return latest_reviews.select("transaction_id", "is_fraud")


def fraud_losses(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviewed and fraudulent transaction counts and fraud losses by category and payment method."""
    payments = transactions.select(
        "transaction_id",
        "product_category",
        "payment_method",
        "product_amount",
        "cashback",
    )
    is_fraud = F.col("is_fraud")
    return (
        lookup_join(payments, latest_verdicts(reviews), ["transaction_id"])
        .groupBy("product_category", "payment_method")
        .agg(
            F.count("*").alias("transactions"),
            F.count(is_fraud).alias("reviewed_transactions"),
            F.count_if(is_fraud).alias("fraud_transactions"),
            safe_divide(F.count_if(is_fraud), F.count(is_fraud)).alias("fraud_rate"),
            total(F.when(is_fraud, F.col("product_amount"))).alias("fraud_tpv"),
            total(F.when(is_fraud, F.col("cashback"))).alias("fraud_cashback"),
        )
    )


def review_turnaround(
    transactions: DataFrame, reviews: DataFrame, period: timedelta = WITHHOLDING_PERIOD
) -> DataFrame:
    """Return mean time to decision and the number of overturned verdicts for reviewed cases, by payment month.

    A case is a transaction ID, dated by its earliest row. ``share_caught_in_time`` is the share of fraud cases
    first flagged as fraud no later than ``period`` after the payment.
    """
    is_decided = F.col("is_fraud").isNotNull()
    decision_sort_key = F.when(is_decided, F.struct(*REVIEW_ORDER))
    cases = reviews.groupBy("transaction_id").agg(
        F.min(F.when(is_decided, F.col("reviewed_at"))).alias("decided_at"),
        F.min(F.when(F.col("is_fraud"), F.col("reviewed_at"))).alias("flagged_at"),
        F.min_by("is_fraud", decision_sort_key).alias("first_verdict"),
        F.max_by("is_fraud", decision_sort_key).alias("verdict"),
    )
    verdict = F.col("verdict")
    wait_seconds = seconds_between("paid_at", "decided_at")
    caught_in_time = verdict & (F.col("flagged_at") <= F.col("paid_at") + period)
    dated_transactions = transactions.select(
        "transaction_id", "transaction_date"
    ).dropna()
    return (
        apply_bloom_filter(dated_transactions, reviews, ["transaction_id"])
        .groupBy("transaction_id")
        .agg(F.min("transaction_date").alias("paid_at"))
        .join(cases, "transaction_id")
        .groupBy(truncate_to_month("paid_at").alias("month_start"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if(verdict.isNull()).alias("undecided_cases"),
            F.count_if(verdict != F.col("first_verdict")).alias("overturned_cases"),
            safe_divide(
                F.sum(wait_seconds), F.count(wait_seconds) * SECONDS_PER_DAY
            ).alias("mean_days_to_decision"),
            F.count_if(verdict).alias("fraud_cases"),
            safe_divide(F.count_if(caught_in_time), F.count_if(verdict)).alias(
                "share_caught_in_time"
            ),
        )
    )
