"""Unsupervised anomaly scoring for transactions.

Each transaction is compared with the other transactions of its user and of its merchant. Each feature yields a
surprise in nats: roughly, the negative log-likelihood of such an extreme value. Baselines of users and merchants with
few other transactions are shrunk towards the global baseline.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day
from centavo.functions.money import (
    is_purchase,
    log_magnitude,
    zero_if_null,
    safe_divide,
)
from centavo.operators.skew import HotKeys, lookup_join
from centavo.plans.silver import deduplicate_users
from centavo.sources.scratch import materialize

# Weight of the global prior in each user or merchant baseline, as a pseudo-count of transactions.
PRIOR_ROWS = 5
HOURS_PER_DAY_PART = 6
# Variance floor. Without it, a merchant with a fixed price or rate would give any other value infinite surprise.
MIN_VARIANCE = 0.05
BEFORE_ACTIVATION_SURPRISE = 2.0
# The total surprise that maps to an anomaly score of 0.5.
MIDDLE_SURPRISE = 8.0

SHOWN_COLUMNS = (
    "transaction_id",
    "user_id",
    "merchant_name",
    "transaction_date",
    "product_amount",
    "cashback",
)
_DAY_PARTS = range(24 // HOURS_PER_DAY_PART)
_MERCHANT_REASONS = ["amount_for_merchant", "cashback_for_merchant"]


def score_anomalies(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return every transaction with an ``anomaly_score`` from 0 to 1 and its ``main_reason``, if any."""
    base_df = transactions.select(*SHOWN_COLUMNS)
    features_df = _with_measures(base_df)

    def compute_baselines(key: str, group: str, *features: str) -> DataFrame:
        return features_df.groupBy(key).agg(
            F.struct(
                F.count("*").alias("rows"), *_baseline_aggregates(*features)
            ).alias(group)
        )

    # The global baseline and hot keys are derived from these two aggregates, so transactions are scanned three times.
    activations = deduplicate_users(users, "activation_date")
    by_user = materialize(
        compute_baselines("user_id", "user", "size", "day_parts").join(
            activations, "user_id", "left"
        )
    )
    by_merchant = materialize(
        compute_baselines("merchant_name", "merchant", "size", "rate", "day_parts")
    )
    global_stats = by_merchant.agg(
        _global_baseline("size", 3),
        _global_baseline("rate", 3),
        _global_baseline("day_parts", len(_DAY_PARTS)),
    ).first()

    surprises = {
        "amount_for_user": _surprise("size", "user", global_stats),
        "amount_for_merchant": _surprise("size", "merchant", global_stats),
        "cashback_for_merchant": _surprise("rate", "merchant", global_stats),
        "time_for_user": _time_surprise(global_stats["day_parts"]),
        "before_activation": F.when(
            truncate_to_day("transaction_date") < F.col("activation_date"),
            BEFORE_ACTIVATION_SURPRISE,
        ),
    }

    def add_surprises(
        df: DataFrame, baselines: DataFrame, key: str, group: str, reasons: list[str]
    ) -> DataFrame:
        """Add one group's surprise columns. Drop the wide baseline and feature columns before the next shuffle."""
        hot_keys = HotKeys.counted(baselines, [key], f"{group}.rows")
        joined = _with_measures(
            lookup_join(df, baselines, [key], hot=hot_keys, strategy="shuffle_hash")
        )
        return joined.select(
            *df.columns,
            *(zero_if_null(surprises[reason]).alias(reason) for reason in reasons),
        )

    merchant_scored = add_surprises(
        base_df, by_merchant, "merchant_name", "merchant", _MERCHANT_REASONS
    )
    user_reasons = [reason for reason in surprises if reason not in _MERCHANT_REASONS]
    total_surprise = sum(map(F.col, surprises))
    main_reason = F.coalesce(
        *(
            F.when(F.col(reason) == F.greatest(*surprises), reason)
            for reason in surprises
        )
    )
    return add_surprises(
        merchant_scored, by_user, "user_id", "user", user_reasons
    ).select(
        *SHOWN_COLUMNS,
        (total_surprise / (total_surprise + MIDDLE_SURPRISE)).alias("anomaly_score"),
        F.when(total_surprise > 0, main_reason).alias("main_reason"),
    )


def _with_measures(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "*",
        log_magnitude("product_amount").alias("size"),
        F.when(
            is_purchase(),
            log_magnitude(100 * safe_divide("cashback", "product_amount")),
        ).alias("rate"),
        F.floor(F.hour("transaction_date") / HOURS_PER_DAY_PART)
        .cast("int")
        .alias("day_part"),
    )


def _baseline_aggregates(*features: str) -> list[Column]:
    return [
        (_day_part_counts() if name == "day_parts" else _moments(name)).alias(name)
        for name in features
    ]


def _global_baseline(feature: str, length: int) -> Column:
    """Sum a feature's baseline statistics element-wise across all merchants."""
    return F.array(
        *(
            zero_if_null(F.sum(F.col("merchant")[feature][index]))
            for index in range(length)
        )
    ).alias(feature)


def _moments(feature: str) -> Column:
    """Return the count, sum and sum of squares of a feature."""
    value = F.col(feature)
    return F.array(
        F.count(value), zero_if_null(F.sum(value)), zero_if_null(F.sum(value * value))
    )


def _day_part_counts() -> Column:
    return F.array(*(F.count_if(F.col("day_part") == part) for part in _DAY_PARTS))


def _surprise(feature: str, group: str, global_stats: Row) -> Column:
    """Return half the squared z-score within the group, using leave-one-out so that an outlier can't mask itself."""
    value = F.col(feature)
    moments = F.col(group)[feature]
    global_count, global_sum, global_sum_sq = global_stats[feature]
    effective_count = moments[0] - 1 + PRIOR_ROWS
    mean = (
        moments[1] - value + PRIOR_ROWS * global_sum / max(global_count, 1)
    ) / effective_count
    mean_square = (
        moments[2] - value * value + PRIOR_ROWS * global_sum_sq / max(global_count, 1)
    ) / effective_count
    return F.pow(value - mean, 2) / (
        2 * F.greatest(mean_square - mean * mean, F.lit(MIN_VARIANCE))
    )


def _time_surprise(global_counts: list[int]) -> Column:
    """Score how rare this time of day is for the user, relative to a uniform distribution."""
    user_counts = F.col("user.day_parts")
    part = F.col("day_part")
    prior = F.lit(
        [PRIOR_ROWS * count / max(sum(global_counts), 1) for count in global_counts]
    )
    share = (user_counts[part] - 1 + prior[part]) / (
        sum(user_counts[index] for index in _DAY_PARTS) - 1 + PRIOR_ROWS
    )
    return F.greatest(-F.ln(share * len(_DAY_PARTS)), F.lit(0.0))
