"""Entry points that run each streaming job in a temporary warehouse until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from centavo.plans.inputs import read_clean_users
from centavo.sources.raw import stream_raw
from centavo.sources.warehouse import Warehouse
from centavo.streaming.aggregates import (
    ActiveUsersByIncome,
    FailureRates,
    HourlyFigures,
    UserMetrics,
)
from centavo.streaming.feeds import LateUpdates, TransactionUpserts
from centavo.streaming.fraud import FraudMatches
from centavo.streaming.monitor import QualityMonitor
from centavo.streaming.sessions import UserSessions


def stream_transaction_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each updated transaction, handling late and redelivered rows."""
    job = TransactionUpserts(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "transaction_updates"))


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates for each payment day, and how many arrived after that day was closed."""
    job = LateUpdates(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "transaction_updates"))


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, net revenue and loss-making transactions by hour and category."""
    job = HourlyFigures(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics for each payer from the transaction stream."""
    job = UserMetrics(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_income_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily active users and volume by the payer's income range."""
    job = ActiveUsersByIncome(
        Warehouse.temporary(spark), read_clean_users(spark, data_dir)
    )
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver data quality checks, including uniqueness, on the transaction stream."""
    job = QualityMonitor(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates per payment method over sliding windows, with outage alerts."""
    job = FailureRates(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions, splitting on inactivity gaps of more than 30 minutes."""
    job = UserSessions(Warehouse.temporary(spark))
    return job.catch_up(stream_raw(spark, data_dir, "raw_transactions"))


def stream_fraud_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the fraud verdicts issued within a week after it."""
    streams = (
        stream_raw(spark, data_dir, table)
        for table in ("raw_transactions", "fraud_reviews")
    )
    return FraudMatches(Warehouse.temporary(spark)).catch_up(*streams)
