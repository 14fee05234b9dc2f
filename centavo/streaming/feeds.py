"""Streaming jobs for the transaction change feed, whose events can be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day
from centavo.operators.changes import CHANGE_ORDER, latest_per_key_sql
from centavo.plans.silver import clean_transactions
from centavo.sources.schemas import TRANSACTION_COLUMNS
from centavo.sources.scratch import cached
from centavo.sources.tables import Layout
from centavo.sources.warehouse import Warehouse
from centavo.streaming.arrivals import deduplicate_stream
from centavo.streaming.job import StreamingJob, build_sum_sql

DAYS_UNTIL_CLOSED = 3
LATE_UPDATES = "silver.late_transaction_updates"


class TransactionUpserts(StreamingJob):
    """Maintains the latest state of each changed transaction, excluding deleted ones.

    Deletes are stored as tombstones hidden from readers, so a late-arriving older update cannot restore the record.
    """

    table = "silver.live_transactions"
    comment = "The latest state of every changed transaction, as changes arrive."
    layout = Layout(
        combined=latest_per_key_sql(["transaction_id"], CHANGE_ORDER),
        shown=f"SELECT {', '.join(TRANSACTION_COLUMNS)}, update_id, updated_at FROM {{rows}} WHERE NOT is_deleted",
    )

    def changes(self, transaction_updates: DataFrame) -> DataFrame:
        return clean_transactions(transaction_updates.dropna(subset=["transaction_id"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append(self.layout.combine(batch_df), batch_id)


class LateUpdates(StreamingJob):
    """Counts distinct updates per transaction day and copies those made after the day closed to ``LATE_UPDATES``."""

    table = "gold.live_updates_by_day"
    comment = "The changes to each payment day, and how many of them came after the day was closed."
    layout = Layout(
        combined=build_sum_sql(
            ["transaction_day"],
            ["updates", "late_updates"],
            ["late_amount"],
            ["max(max_delay_days) AS max_delay_days"],
        )
    )

    def __init__(
        self, warehouse: Warehouse, days_until_closed: int = DAYS_UNTIL_CLOSED
    ):
        super().__init__(warehouse)
        self._days_until_closed = days_until_closed

    def changes(self, transaction_updates: DataFrame) -> DataFrame:
        updates = transaction_updates.where(~F.col("is_deleted")).dropna(
            subset=["transaction_date"]
        )
        # Only the ids go through the state store. Full records bypass it and are joined to the new ids per batch.
        new_ids = deduplicate_stream(updates.select(F.col("update_id").alias("new_id")))
        return updates.unionByName(new_ids, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_days = F.datediff(
            truncate_to_day("updated_at"), truncate_to_day("transaction_date")
        )
        is_late = delay_days > self._days_until_closed
        with cached(batch_df):
            new_ids = batch_df.select(F.col("new_id").alias("update_id"))
            updates = (
                batch_df.drop("new_id")
                .dropDuplicates(["update_id"])
                .join(new_ids, "update_id")
            )
            late_df = updates.where(is_late).withColumn("delay_days", delay_days)
            self.warehouse.append(
                LATE_UPDATES,
                late_df,
                "Changes made after their day was closed.",
                batch_id=batch_id,
            )
            update_metrics = updates.select(
                truncate_to_day("transaction_date").alias("transaction_day"),
                F.lit(1).alias("updates"),
                is_late.cast("int").alias("late_updates"),
                F.when(is_late, F.col("product_amount")).alias("late_amount"),
                delay_days.alias("max_delay_days"),
            )
            self._append(self.layout.combine(update_metrics), batch_id)
