"""Backtest the models against outcomes observed after their training cutoff."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, start_of_day
from centavo.functions.money import zero_if_null, safe_divide, total
from centavo.models import churn, forecast, fraud
from centavo.operators.skew import lookup_join
from centavo.operators.unions import union_all
from centavo.risk.fraud import latest_verdicts

SCORE_BANDS = 20


def outcomes_by_score(
    df: DataFrame, score_col: str, label_col: str, bands: int = SCORE_BANDS
) -> DataFrame:
    """Compute metrics per score band, given a score from 0 to 1 and a boolean label.

    A ``mean_score`` near the ``observed_rate`` indicates a well-calibrated score. ``precision`` and ``recall`` treat
    every score at or above ``lowest_score`` as a positive prediction, which helps with choosing a threshold.
    """
    band = F.least(F.floor(F.col(score_col) * bands), F.lit(bands - 1))
    # These unpartitioned windows hold only one row per band.
    all_bands = Window.partitionBy()
    cumulative_window = all_bands.orderBy(F.desc("lowest_score"))
    true_positives = F.sum("positives").over(cumulative_window)
    return (
        df.groupBy((band / bands).alias("lowest_score"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if(label_col).alias("positives"),
            F.avg(score_col).alias("mean_score"),
        )
        .withColumns(
            {
                "observed_rate": safe_divide("positives", "cases"),
                "precision": safe_divide(
                    true_positives, F.sum("cases").over(cumulative_window)
                ),
                "recall": safe_divide(
                    true_positives, F.sum("positives").over(all_bands)
                ),
            }
        )
    )


def fraud_backtest(
    transactions: DataFrame, reviews: DataFrame, since: date
) -> DataFrame:
    """Return ``outcomes_by_score`` for the transactions on or after ``since`` that have an analyst verdict."""
    scores = fraud.score_fraud(transactions, reviews, since).select(
        "transaction_id", "fraud_score"
    )
    return outcomes_by_score(
        lookup_join(scores, latest_verdicts(reviews), ["transaction_id"], "inner"),
        "fraud_score",
        "is_fraud",
    )


def churn_backtest(
    transactions: DataFrame, cutoff: date, horizon_days: int = churn.HORIZON_DAYS
) -> DataFrame:
    """Return ``outcomes_by_score`` for the churn predictions at ``cutoff``. The horizon must have fully elapsed."""
    retained = (
        _filter_date_range(transactions, cutoff, horizon_days)
        .groupBy("user_id")
        .agg(F.count("*").alias("later_rows"))
    )
    users = churn.churn_probabilities(transactions, cutoff, horizon_days).join(
        retained, "user_id", "left"
    )
    return outcomes_by_score(
        users.withColumn("churned", F.isnull("later_rows")),
        "churn_probability",
        "churned",
    )


def forecast_backtest(
    transactions: DataFrame, start: date, horizon_days: int = forecast.HORIZON_DAYS
) -> DataFrame:
    """Sum absolute daily errors per category for the forecast and a baseline that repeats the week before ``start``."""
    last_day = F.lit(start + timedelta(days=horizon_days - 1))
    weekly_dates = F.explode(
        F.sequence("forecast_date", last_day, F.lit(timedelta(weeks=1)))
    )
    volumes = [
        forecast.forecast_volume(transactions, start, horizon_days),
        _daily_volumes(transactions, start, horizon_days, "actual"),
        _daily_volumes(transactions, start - timedelta(weeks=1), 7, "naive").withColumn(
            "forecast_date", weekly_dates
        ),
    ]
    predicted = F.col("predicted")
    actual = zero_if_null("actual")
    naive = zero_if_null("naive")
    return (
        union_all(volumes)
        .groupBy("product_category", "forecast_date")
        .agg(
            F.max("forecast_tpv").alias("predicted"),
            F.max("actual").alias("actual"),
            F.max("naive").alias("naive"),
        )
        .where(predicted.isNotNull())
        .groupBy("product_category")
        .agg(
            total(actual).alias("actual_tpv"),
            F.sum(predicted).alias("forecast_tpv"),
            F.sum(F.abs(predicted - actual)).alias("forecast_error"),
            F.sum(F.abs(naive - actual)).cast("double").alias("naive_error"),
        )
    )


def _filter_date_range(
    transactions: DataFrame, first_day: date, days: int
) -> DataFrame:
    timestamp = F.col("transaction_date")
    return transactions.where(
        (timestamp >= start_of_day(first_day))
        & (timestamp < start_of_day(first_day + timedelta(days=days)))
    )


def _daily_volumes(
    transactions: DataFrame, first_day: date, days: int, output_col: str
) -> DataFrame:
    return (
        _filter_date_range(transactions, first_day, days)
        .groupBy(
            "product_category",
            truncate_to_day("transaction_date").alias("forecast_date"),
        )
        .agg(total("product_amount").alias(output_col))
    )
