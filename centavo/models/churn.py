"""Predict user churn from transaction history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, start_of_day
from centavo.functions.money import log_magnitude
from centavo.models.classifier import with_probability
from centavo.sources.scratch import materialize

HORIZON_DAYS = 60
PAST_SNAPSHOTS = 3
RECENT_SPANS = (30, 90, 180)


def churn_probabilities(
    transactions: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """For each user seen before ``cutoff``, predict the probability of no transactions in the next ``horizon_days``.

    The model is trained on user snapshots from one, two and three horizons earlier, whose labels are already known.
    No data on or after the cutoff is used.
    """
    snapshot_dates = [
        cutoff - timedelta(days=horizon_days * lag) for lag in range(PAST_SNAPSHOTS + 1)
    ]
    history = transactions.where(
        F.col("transaction_date") < start_of_day(cutoff)
    ).dropna(subset=["user_id"])
    features = _build_features()
    users = materialize(
        _build_user_snapshots(history, snapshot_dates, horizon_days).withColumns(
            features
        )
    )
    current_df = users.where(F.col("snapshot") == cutoff)
    labelled_df = users.where(F.col("snapshot") < cutoff)
    scored = with_probability(
        current_df, labelled_df, list(features), "churned", "churn_probability"
    )
    return scored.select("user_id", "last_transaction_date", "churn_probability")


def _build_user_snapshots(
    transactions: DataFrame, snapshot_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Return one row per user and snapshot date, for users with activity before that date."""
    return (
        transactions.groupBy(
            "user_id", truncate_to_day("transaction_date").alias("day")
        )
        .agg(F.max("transaction_date").alias("latest"))
        .groupBy("user_id")
        .agg(
            F.array(
                *(_activity_snapshot(day, horizon_days) for day in snapshot_dates)
            ).alias("snapshots")
        )
        .select("user_id", F.inline("snapshots"))
        .where(F.col("active_days") > 0)
    )


def _activity_snapshot(snapshot_date: date, horizon_days: int) -> Column:
    """Aggregate a user's active days into activity metrics as of ``snapshot_date`` and the horizon's churn label."""
    days_ago = F.datediff(F.lit(snapshot_date), "day")
    is_past = days_ago > 0
    return F.struct(
        F.lit(snapshot_date).alias("snapshot"),
        F.max(F.when(is_past, F.col("latest"))).alias("last_transaction_date"),
        F.min(F.when(is_past, days_ago)).alias("silent_days"),
        F.max(days_ago).alias("tenure_days"),
        F.count_if(is_past).alias("active_days"),
        *(
            F.count_if(days_ago.between(1, span)).alias(f"active_days_{span}")
            for span in RECENT_SPANS
        ),
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )


def _build_features() -> dict[str, Column]:
    count_cols = (
        "silent_days",
        "tenure_days",
        "active_days",
        *(f"active_days_{span}" for span in RECENT_SPANS),
    )
    # Pad the active span by 30 days so that a single visit doesn't imply daily activity.
    frequency = F.col("active_days") / (
        F.col("tenure_days") - F.col("silent_days") + 30
    )
    return {f"log_{name}": log_magnitude(name) for name in count_cols} | {
        "log_pace": F.ln(frequency),
        "log_missed_visits": log_magnitude(frequency * F.col("silent_days")),
    }
