"""Business exposure per risk signal, and across all signals without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, truncate_to_month
from centavo.functions.money import is_loss, total
from centavo.operators.skew import (
    HotKeys,
    lookup_join,
    null_safe_lookup_join,
    aggregate_per_key,
)
from centavo.plans.silver import deduplicate_users
from centavo.risk import fraud, rules, sequences
from centavo.sources.scratch import materialize

_CHARGE_KEY = ("transaction_id", *sequences.PURCHASE_KEY, "transaction_date")
_USER_TIME_KEY = ("user_id", "transaction_date")


def risk_exposure(
    transactions: DataFrame, users: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return transaction and user counts, and total and fraudulent volume and cashback, by month and ``risk_signal``.

    The signals match the individual reports: 'fraud', 'double_charge', 'velocity', 'outlier', 'ineligible' and
    'negative_margin'. A row with at least one signal is also counted once under 'any'.
    """
    base_rows = transactions.select(
        *_CHARGE_KEY, "product_category", "transaction_fee", "cashback", "status"
    )
    flag_lookups = {
        ("transaction_id",): fraud.latest_verdicts(reviews).where("is_fraud"),
        _CHARGE_KEY: sequences.double_charges(transactions).select(
            *_CHARGE_KEY, F.lit(True).alias("charged_twice")
        ),
        _USER_TIME_KEY: sequences.detect_bursts(transactions).select(
            *_USER_TIME_KEY, F.lit(True).alias("in_burst")
        ),
    }
    enriched_rows = null_safe_lookup_join(
        base_rows,
        materialize(rules.amount_quartiles(transactions)),
        ["product_category"],
    )
    for join_keys, lookup in flag_lookups.items():
        enriched_rows = lookup_join(
            enriched_rows,
            materialize(lookup),
            join_keys,
            hot=HotKeys(base_rows, join_keys),
        )
    signal_conditions = {
        "fraud": F.col("is_fraud"),
        "double_charge": F.col("charged_twice") & (F.col("status") == "PAID"),
        "velocity": F.col("in_burst") & F.col("transaction_id").isNotNull(),
        "outlier": rules.is_outlier(),
        "negative_margin": is_loss(),
    }
    payment_signals = enriched_rows.select(
        "user_id",
        truncate_to_day("transaction_date").alias("day"),
        F.array(
            *(F.when(condition, name) for name, condition in signal_conditions.items())
        ).alias("signals"),
        "product_amount",
        "cashback",
    )
    profiles = deduplicate_users(users, "activation_date", "birth_date")
    return (
        aggregate_per_key(
            materialize(payment_signals),
            ["user_id"],
            lambda payments: _exposure_by_payer(payments, profiles),
        )
        .groupBy("month_start", "risk_signal")
        .agg(
            F.sum("rows").alias("transactions"),
            F.count("user_id").alias("users"),
            *(
                total(name).alias(name)
                for name in ("tpv", "cashback", "fraud_tpv", "fraud_cashback")
            ),
        )
    )


def _exposure_by_payer(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate to one row per payer, month and signal, so a row count gives the number of distinct payers."""
    # Eligibility depends only on the payer and the day, so pre-aggregate before joining the profiles.
    daily_payer_totals = payments.groupBy("user_id", "day", "signals").agg(
        F.count("*").alias("rows"),
        total("product_amount").alias("amount"),
        total("cashback").alias("paid_out"),
    )
    day = F.col("day")
    ineligible_signal = F.when(
        rules.is_before_activation(day) | rules.is_under_age(day), "ineligible"
    )
    is_fraud = F.array_contains("signals", "fraud")
    return (
        daily_payer_totals.join(profiles.hint("merge"), "user_id", "left")
        .withColumn(
            "signals", F.array_compact(F.array_append("signals", ineligible_signal))
        )
        .where(F.size("signals") > 0)
        .withColumn("risk_signal", F.explode(F.array_append("signals", "any")))
        .groupBy("user_id", truncate_to_month(day).alias("month_start"), "risk_signal")
        .agg(
            F.sum("rows").alias("rows"),
            total("amount").alias("tpv"),
            total("paid_out").alias("cashback"),
            total(F.when(is_fraud, F.col("amount"))).alias("fraud_tpv"),
            total(F.when(is_fraud, F.col("paid_out"))).alias("fraud_cashback"),
        )
    )
