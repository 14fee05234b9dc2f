"""Sessionization of user transactions. A session ends after more than 30 minutes of inactivity.

Spark's session windows require a watermark or a full rewrite on every batch, and shuffle all of a user's rows to one
task. Instead, each batch is pre-aggregated into 30-minute buckets, which are too short to contain a session gap, and
adjacent buckets are merged into partial sessions. Stored partial sessions are merged by the same logic, so a
late-arriving row can bridge two sessions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import period_index
from centavo.functions.money import MONEY_TOTAL_TYPE, total
from centavo.operators.skew import aggregate_per_key
from centavo.sources.tables import SELECT_ALL_SQL, Layout
from centavo.sources.warehouse import Warehouse
from centavo.streaming.job import StreamingJob

SESSION_GAP_SECONDS = 30 * 60

# Merge each user's partial sessions when they overlap or are at most the session gap apart.
_MERGE_SESSIONS_SQL = """
SELECT user_id, min(session_start) AS session_start, max(session_end) AS session_end, sum(transactions) AS transactions,
    CAST(sum(tpv) AS {money}) AS tpv, CAST(sum(cashback) AS {money}) AS cashback
FROM (
    SELECT *, count_if(silence > INTERVAL {gap} SECONDS) OVER (PARTITION BY user_id ORDER BY session_start) AS session
    FROM (
        SELECT *, session_start - max(session_end) OVER (
            PARTITION BY user_id ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS silence
        FROM {{rows}}
    )
)
GROUP BY user_id, session
"""


class UserSessions(StreamingJob):
    """Streaming job that tracks each session's start, end, transaction count, volume and cashback."""

    table = "gold.live_user_sessions"
    comment = "Every user's shopping sessions, as payments arrive."

    def __init__(self, warehouse: Warehouse, gap_seconds: int = SESSION_GAP_SECONDS):
        super().__init__(warehouse)
        self._gap_seconds = gap_seconds
        self.layout = Layout(
            combined=_MERGE_SESSIONS_SQL.format(money=MONEY_TOTAL_TYPE, gap=gap_seconds)
        )

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        return raw_transactions.dropna(subset=["user_id", "transaction_date"]).select(
            "user_id",
            F.col("transaction_date").alias("session_start"),
            F.col("transaction_date").alias("session_end"),
            F.lit(1).alias("transactions"),
            F.col("product_amount").alias("tpv"),
            "cashback",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append(aggregate_per_key(batch_df, ["user_id"], self._pieces), batch_id)

    def result(self) -> DataFrame:
        """Return sessions as of the last stored batch, merging partial sessions across batches in bounded-size tasks."""
        sessions_df = super().result()
        table = self.warehouse.table(self.table)
        version = table.current()
        if version.view() == SELECT_ALL_SQL:
            return sessions_df
        return aggregate_per_key(
            table.read(version), ["user_id"], version.layout.combine
        )

    def _pieces(self, df: DataFrame) -> DataFrame:
        buckets_df = df.groupBy(
            "user_id", period_index("session_start", self._gap_seconds).alias("slot")
        ).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
            total("tpv").alias("tpv"),
            total("cashback").alias("cashback"),
        )
        return self.layout.combine(buckets_df)
