"""Rules that flag anomalous transactions, users and merchants that distort metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import age_in_years, truncate_to_day
from centavo.functions.demographics import ADULT_AGE
from centavo.functions.money import subtract_totals, is_loss, is_purchase, total
from centavo.operators.ranks import quantile_boundaries
from centavo.operators.skew import lookup_join, null_safe_lookup_join
from centavo.operators.timelines import trailing_sum
from centavo.plans.silver import deduplicate_users
from centavo.sources.scratch import materialize

OUTLIER_IQR_MULTIPLIER = 3
ABUSE_MIN_TRANSACTIONS = 10
ABUSE_CASHBACK_PER_FEE = 2
SPIKE_BASELINE_DAYS = 28
SPIKE_MIN_TRANSACTIONS = 10
SPIKE_FACTOR = 5


def amount_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact ``lower_quartile`` and ``upper_quartile`` of purchase amounts per category."""
    return quantile_boundaries(
        transactions.where(is_purchase()),
        ["product_category"],
        F.col("product_amount"),
        4,
    ).select(
        "product_category",
        F.col("cuts")[0].alias("lower_quartile"),
        F.col("cuts")[2].alias("upper_quartile"),
    )


def is_outlier(iqr_multiplier: int = OUTLIER_IQR_MULTIPLIER) -> Column:
    """Return whether the amount exceeds Q3 + ``iqr_multiplier`` * IQR, using the ``amount_quartiles`` columns."""
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    return F.col("product_amount") > q3 + iqr_multiplier * (q3 - q1)


def amount_outliers(
    transactions: DataFrame, iqr_multiplier: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Find purchases above Q3 + ``iqr_multiplier`` * IQR, using the exact quartiles of their category."""
    purchases = transactions.where(is_purchase()).select(
        "transaction_id", "user_id", "product_category", "product_amount"
    )
    return (
        null_safe_lookup_join(
            purchases,
            materialize(amount_quartiles(purchases)),
            ["product_category"],
            "inner",
        )
        .where(is_outlier(iqr_multiplier))
        .select(*purchases.columns, "lower_quartile", "upper_quartile")
    )


def cashback_abusers(
    transactions: DataFrame,
    min_transactions: int = ABUSE_MIN_TRANSACTIONS,
    factor: int = ABUSE_CASHBACK_PER_FEE,
) -> DataFrame:
    """Find frequent users whose cashback exceeds ``factor`` times their fees, with their top cashback category."""
    category = F.col("product_category")
    category_cashback = F.col("paid_out")
    return (
        transactions.dropna(subset=["user_id"])
        .groupBy("user_id", category)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_loss()).alias("loss_rows"),
            total("transaction_fee").alias("fees"),
            total("cashback").alias("paid_out"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum("loss_rows").alias("negative_transactions"),
            total("fees").alias("interchange"),
            total(category_cashback).alias("cashback"),
            subtract_totals(total("fees"), total(category_cashback)).alias(
                "net_revenue"
            ),
            F.min_by(
                category, F.struct(-category_cashback, category.isNull(), category)
            ).alias("top_category"),
            F.max(category_cashback).alias("top_category_cashback"),
        )
        .where(F.col("transactions") >= min_transactions)
        .where(F.col("cashback") > F.greatest(factor * F.col("interchange"), F.lit(0)))
    )


def is_before_activation(day: Column) -> Column:
    """Return whether ``day`` is before the user's ``activation_date``; false if either is null."""
    return (day < F.col("activation_date")).eqNullSafe(True)


def is_under_age(day: Column) -> Column:
    """Return whether the user is a minor on ``day``, based on ``birth_date``; false if either is null."""
    return (age_in_years("birth_date", day) < ADULT_AGE).eqNullSafe(True)


def ineligible_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find transactions made before the user's activation date or while the user was a minor."""
    valid = transactions.select(
        "transaction_id", "user_id", "transaction_date", "product_amount", "cashback"
    ).dropna(subset=["user_id", "transaction_date"])
    day = truncate_to_day("transaction_date")
    return (
        lookup_join(
            valid,
            deduplicate_users(users, "activation_date", "birth_date"),
            ["user_id"],
            "inner",
        )
        .select(
            *valid.columns,
            is_before_activation(day).alias("before_activation"),
            is_under_age(day).alias("under_age"),
        )
        .where(F.col("before_activation") | F.col("under_age"))
    )


def merchant_spikes(
    transactions: DataFrame,
    baseline_days: int = SPIKE_BASELINE_DAYS,
    min_transactions: int = SPIKE_MIN_TRANSACTIONS,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Find days on which a merchant's transaction count exceeded ``factor`` times its trailing daily average.

    A merchant needs at least ``baseline_days`` of history to be flagged.
    """
    count, day = F.col("transactions"), F.col("day")
    return (
        transactions.dropna(subset=["merchant_name", "transaction_date"])
        .groupBy(
            "merchant_name", truncate_to_day("transaction_date").alias("spike_date")
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("user_id").alias("users"),
            total("cashback").alias("cashback"),
        )
        .withColumn("day", F.unix_date("spike_date"))
        .withColumns(
            {
                "recent": trailing_sum(count, ["merchant_name"], day, baseline_days + 1)
                - count,
                "first_day": F.first(day).over(
                    Window.partitionBy("merchant_name").orderBy(day)
                ),
            }
        )
        .where(
            (count >= min_transactions)
            & (count * baseline_days > factor * F.col("recent"))
        )
        .where(day - F.col("first_day") >= baseline_days)
        .withColumn("baseline", F.col("recent") / baseline_days)
        .select(
            "merchant_name",
            "spike_date",
            "transactions",
            "baseline",
            "users",
            "cashback",
        )
    )
