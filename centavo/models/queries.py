"""Queries that run the models on a data directory. Each trains on data before a cutoff and holds out later data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from centavo.models import (
    anomalies,
    backtests,
    categories,
    churn,
    forecast,
    fraud,
    offers,
    segments,
    uplift,
)
from centavo.models.customer_value import forecast_customer_value
from centavo.plans.inputs import read_clean_transactions, read_clean_users
from centavo.settings import AS_OF
from centavo.sources.raw import read_raw

FRAUD_CUTOFF = date(2025, 5, 1)
TRAINING_CUTOFF = date(2025, 6, 1)
FORECAST_START = AS_OF - timedelta(days=forecast.HORIZON_DAYS - 1)


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction since the cutoff for fraud, using a model trained on earlier verdicts."""
    reviews = read_raw(spark, data_dir, "fraud_reviews")
    return fraud.score_fraud(
        read_clean_transactions(spark, data_dir), reviews, FRAUD_CUTOFF
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of making no transaction in the 60 days from the cutoff."""
    return churn.churn_probabilities(
        read_clean_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency, spend and cashback."""
    return segments.segment_customers(read_clean_transactions(spark, data_dir), AS_OF)


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's volume, fees, cashback and net revenue over the twelve weeks from the cutoff."""
    return forecast_customer_value(
        read_clean_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def tpv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily volume per category over four weeks."""
    return forecast.forecast_volume(
        read_clean_transactions(spark, data_dir), FORECAST_START
    )


def merchant_offer_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new merchants to each user, based on their community's purchases."""
    return offers.merchant_offers(
        read_clean_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each pair of product and merchant name outside the training rows."""
    return categories.impute_categories(
        read_clean_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def cashback_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental volume from cashback per category and income range, and recommend where to cut cashback."""
    return uplift.estimate_cashback_uplift(
        read_clean_transactions(spark, data_dir),
        read_clean_users(spark, data_dir),
        AS_OF,
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its user and merchant, and report the reason."""
    return anomalies.score_anomalies(
        read_clean_transactions(spark, data_dir), read_clean_users(spark, data_dir)
    )


def fraud_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fraud scores against later verdicts, reporting precision and recall at each threshold."""
    reviews = read_raw(spark, data_dir, "fraud_reviews")
    return backtests.fraud_backtest(
        read_clean_transactions(spark, data_dir), reviews, FRAUD_CUTOFF
    )


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate churn probabilities against actual churn, reporting precision and recall at each threshold."""
    return backtests.churn_backtest(
        read_clean_transactions(spark, data_dir), TRAINING_CUTOFF
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's forecast error with a seasonal naive baseline that repeats the previous week."""
    return backtests.forecast_backtest(
        read_clean_transactions(spark, data_dir), FORECAST_START
    )
