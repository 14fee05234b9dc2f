"""Forecast each user's volume, fees and cashback over the coming weeks.

The forecast is the expected transaction count times the value per transaction. The count extrapolates the user's
recency-weighted transaction rate. It is adjusted for inactivity by the ratio of actual to projected transactions among
similarly inactive users in the previous period of the same length. The value per transaction is the user's mean,
shrunk towards the global mean because small samples of long-tailed amounts are unreliable.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, start_of_day
from centavo.functions.money import total
from centavo.sources.scratch import materialize

HORIZON_DAYS = 84
PACE_HALF_LIFE_DAYS = 90
# Weight of the global mean in each user's mean, as a pseudo-count of transactions.
PRIOR_TRANSACTIONS = 60
# A user's observation period is assumed to start this many days before their first transaction.
LEAD_DAYS = 30
# Index of the last inactivity bucket. Buckets double in width, in units of the user's mean transaction interval.
MAX_OVERDUE = 4

_MEASURES = {
    "expected_tpv": "product_amount",
    "expected_interchange": "transaction_fee",
    "expected_cashback": "cashback",
}


def forecast_customer_value(
    transactions: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return expected totals over ``horizon_days`` from ``cutoff`` for every user with an earlier transaction."""
    age = F.datediff(F.lit(cutoff), truncate_to_day("transaction_date"))
    users = materialize(
        transactions.where(
            F.col("user_id").isNotNull()
            & (F.col("transaction_date") < start_of_day(cutoff))
        )
        .groupBy("user_id")
        .agg(
            _project_activity(age, horizon_days).alias("now"),
            _project_activity(
                F.when(age > horizon_days, age - horizon_days), horizon_days
            ).alias("then"),
            F.count_if(age <= horizon_days).alias("made_since"),
            F.count("*").alias("rows"),
            *(
                total(source).cast("double").alias(name)
                for name, source in _MEASURES.items()
            ),
        )
    )
    means = users.agg(
        *((F.sum(name) / F.sum("rows")).alias(name) for name in _MEASURES)
    ).first()
    adjustment_by_bucket = dict(
        users.where(F.col("then.promised").isNotNull())
        .groupBy("then.overdue")
        .agg((F.sum("made_since") + 1) / (F.sum("then.promised") + 1))
        .collect()
    )
    adjustments = F.lit(
        [adjustment_by_bucket.get(bucket, 1.0) for bucket in range(MAX_OVERDUE + 1)]
    )
    expected_count = F.col("now.promised") * adjustments[F.col("now.overdue")]

    def forecast_total(name: str) -> Column:
        smoothed_mean = (F.col(name) + PRIOR_TRANSACTIONS * (means[name] or 0.0)) / (
            F.col("rows") + PRIOR_TRANSACTIONS
        )
        return (expected_count * smoothed_mean).alias(name)

    return users.select("user_id", *map(forecast_total, _MEASURES)).withColumn(
        "expected_net_revenue",
        F.col("expected_interchange") - F.col("expected_cashback"),
    )


def _project_activity(age: Column, horizon_days: int) -> Column:
    """Aggregate a user's transaction ages into a projected count (``promised``) and inactivity bucket (``overdue``)."""
    decay = math.log(2) / PACE_HALF_LIFE_DAYS
    weighted_days = (1 - F.exp(-decay * (F.max(age) + LEAD_DAYS))) / decay
    mean_interval = F.try_divide(F.max(age) - F.min(age) + LEAD_DAYS, F.count(age))
    return F.struct(
        (horizon_days * F.sum(F.exp(-decay * age)) / weighted_days).alias("promised"),
        F.least(F.floor(F.log2(1 + F.min(age) / mean_interval)), F.lit(MAX_OVERDUE))
        .cast("int")
        .alias("overdue"),
    )
