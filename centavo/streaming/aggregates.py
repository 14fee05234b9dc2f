"""Streaming aggregations over incoming transactions."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day
from centavo.functions.money import (
    is_loss,
    is_purchase,
    net_revenue_total,
    safe_divide,
    total,
)
from centavo.operators.bloom import apply_bloom_filter
from centavo.operators.changes import latest_per_key_sql
from centavo.plans.gold import user_metrics
from centavo.plans.silver import clean_transactions, deduplicate_users
from centavo.sources.scratch import cached, materialize
from centavo.sources.tables import Layout
from centavo.sources.warehouse import Warehouse
from centavo.streaming.arrivals import deduplicate_stream
from centavo.streaming.job import StreamingJob, build_sum_sql

OUTAGE_MIN_FAILURES = 3


class StreamingAggregate(StreamingJob):
    """Base class for jobs whose ``changes`` aggregates a stream by ``keys``. Readers see the latest row per key."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        latest_sql = latest_per_key_sql(self.keys, ["batch_id"])
        self.layout = Layout(
            combined=latest_sql, shown="SELECT * EXCEPT (batch_id) FROM {rows}"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )


class HourlyFigures(StreamingAggregate):
    """Volume, net revenue and loss-making transactions per category in one-hour tumbling windows."""

    table = "gold.live_hourly_kpis"
    comment = "Volume, net revenue and loss-making transactions by hour and category, as payments arrive."
    keys = ("hour_start", "product_category")

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        return (
            clean_transactions(raw_transactions)
            .groupBy(
                F.window("transaction_date", "1 hour").start.alias("hour_start"),
                "product_category",
            )
            .agg(
                F.count("*").alias("transactions"),
                total("product_amount").alias("tpv"),
                total("transaction_fee").alias("interchange"),
                total("cashback").alias("cashback"),
                net_revenue_total().alias("net_revenue"),
                F.count_if(is_loss()).alias("negative_transactions"),
            )
        )


class UserMetrics(StreamingAggregate):
    """Lifetime metrics per user, as in the user dimension. Transactions with a null user are grouped into one row."""

    table = "gold.live_user_metrics"
    comment = "Lifetime metrics of every payer, as payments arrive."
    keys = ("user_id",)

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        return user_metrics(raw_transactions)


class FailureRates(StreamingAggregate):
    """Failure rate per payment method in three-hour windows sliding hourly, with an ``alert`` if most payments fail."""

    table = "gold.live_failure_rates"
    comment = "Failure rate of each payment method over three hours, with an alert on outages."
    keys = ("window_start", "payment_method")

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        total_count = F.count("*")
        failed_count = F.count_if(F.col("status") == "FAILED")
        return (
            clean_transactions(raw_transactions)
            .groupBy(
                F.window("transaction_date", "3 hours", "1 hour").start.alias(
                    "window_start"
                ),
                "payment_method",
            )
            .agg(
                total_count.alias("transactions"),
                failed_count.alias("failed_transactions"),
                safe_divide(failed_count, total_count).alias("failure_rate"),
                (
                    (failed_count >= OUTAGE_MIN_FAILURES)
                    & (2 * failed_count > total_count)
                ).alias("alert"),
            )
        )


class ActiveUsersByIncome(StreamingJob):
    """Daily transactions, volume and exact active user counts by income range, looked up in silver ``users``.

    Streaming state only tracks the (day, user) pairs already counted. Each micro-batch appends its own increments.
    """

    table = "gold.live_income_active_users"
    comment = "Daily transactions, volume and active users by the payer's income range, as payments arrive."
    layout = Layout(
        combined=build_sum_sql(
            ["activity_date", "income_range"], ["transactions", "active_users"], ["tpv"]
        ),
        shown="SELECT activity_date, income_range, transactions, tpv, active_users FROM {rows}",
    )

    def __init__(self, warehouse: Warehouse, users: DataFrame):
        super().__init__(warehouse)
        self._incomes = materialize(deduplicate_users(users, "income_range"))

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        payments = raw_transactions.dropna(subset=["transaction_date"]).select(
            truncate_to_day("transaction_date").alias("activity_date"),
            "user_id",
            "product_amount",
        )
        new_active_users = deduplicate_stream(
            payments.where(is_purchase()).select("activity_date", "user_id").dropna()
        )
        return (
            payments.withColumnRenamed("product_amount", "tpv")
            .withColumn("transactions", F.lit(1))
            .unionByName(
                new_active_users.withColumn("active_users", F.lit(1)),
                allowMissingColumns=True,
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("transactions", "tpv", "active_users")
        ]
        with cached(
            batch_df.groupBy("activity_date", "user_id").agg(*sum_exprs)
        ) as daily_user_totals:
            incomes = apply_bloom_filter(self._incomes, daily_user_totals, ["user_id"])
            self._append(
                self.layout.combine(daily_user_totals.join(incomes, "user_id", "left")),
                batch_id,
            )
