"""Streaming join of fraud verdicts to recent transactions, so that their cashback can be withheld.

Either side can arrive arbitrarily late, so every transaction must remain available to the join. A stream-stream join
without a watermark would hold them all in the state store. Instead, they are stored in Parquet, partitioned by day,
and each micro-batch reads only the partitions that its rows can match.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day
from centavo.operators.skew import lookup_join
from centavo.risk.fraud import WITHHOLDING_PERIOD
from centavo.sources.scratch import cached
from centavo.sources.tables import Layout, StoredTable
from centavo.sources.warehouse import Warehouse
from centavo.streaming.job import StreamingJob

PAYMENT_COLUMNS = (
    "transaction_id",
    "user_id",
    "transaction_date",
    "product_amount",
    "cashback",
)
VERDICT_COLUMNS = ("review_id", "transaction_id", "reviewed_at")
_DAILY_LAYOUT = Layout("day")


class FraudMatches(StreamingJob):
    """Joins transactions to fraud verdicts issued within ``period`` after them, appending each match exactly once."""

    table = "gold.live_fraud_matches"
    comment = "Transactions with a fraud verdict given while their cashback could still be withheld."

    def __init__(self, warehouse: Warehouse, period: timedelta = WITHHOLDING_PERIOD):
        super().__init__(warehouse)
        self._period = period
        self._payments = warehouse.table("bronze.watched_payments")
        self._verdicts = warehouse.table("bronze.watched_verdicts")

    def changes(
        self, raw_transactions: DataFrame, fraud_reviews: DataFrame
    ) -> DataFrame:
        payments = raw_transactions.dropna(
            subset=["transaction_id", "transaction_date"]
        ).select(*PAYMENT_COLUMNS)
        return payments.unionByName(
            fraud_reviews.where("is_fraud").select(*VERDICT_COLUMNS),
            allowMissingColumns=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            day = truncate_to_day(F.coalesce("transaction_date", "reviewed_at")).alias(
                "day"
            )
            payments = batch_df.where(F.col("review_id").isNull()).select(
                *PAYMENT_COLUMNS, day
            )
            verdicts = batch_df.where(F.col("review_id").isNotNull()).select(
                *VERDICT_COLUMNS, day
            )
            # Commit matches first, so the history tables hold only earlier batches whenever matches are computed.
            if self.warehouse.table(self.table).has_reached(batch_id):
                self.warehouse.register(self.table)
            else:
                self._append(self._new_matches(payments, verdicts), batch_id)
            self._payments.append(
                payments,
                "Transactions that a verdict may yet match.",
                _DAILY_LAYOUT,
                batch_id,
            )
            self._verdicts.append(
                verdicts,
                "Fraud verdicts that a transaction may yet match.",
                _DAILY_LAYOUT,
                batch_id,
            )

    def _new_matches(self, payments: DataFrame, verdicts: DataFrame) -> DataFrame:
        if not self._verdicts.exists():
            return self._pairs(payments, verdicts)
        earlier_payments = self._within_reach(self._payments, verdicts, direction=-1)
        earlier_verdicts = self._within_reach(self._verdicts, payments, direction=1)
        return self._pairs(
            payments, verdicts.unionByName(earlier_verdicts)
        ).unionByName(self._pairs(earlier_payments, verdicts))

    def _within_reach(
        self, history_table: StoredTable, batch_df: DataFrame, direction: int
    ) -> DataFrame:
        """Read the partitions up to one period before (``direction=-1``) or after (``1``) each day in ``batch_df``."""
        offsets = [
            direction * timedelta(days)
            for days in range(math.ceil(self._period / timedelta(days=1)) + 1)
        ]
        batch_days = [row.day for row in batch_df.select("day").distinct().collect()]
        return history_table.read_divisions(
            day + offset for day in batch_days for offset in offsets
        )

    def _pairs(self, payments: DataFrame, verdicts: DataFrame) -> DataFrame:
        paid_at = F.col("transaction_date")
        return (
            lookup_join(
                payments.drop("day"), verdicts.drop("day"), ["transaction_id"], "inner"
            )
            .where(F.col("reviewed_at").between(paid_at, paid_at + self._period))
            .select(
                "review_id",
                "transaction_id",
                "user_id",
                paid_at,
                "reviewed_at",
                "product_amount",
                "cashback",
            )
        )
