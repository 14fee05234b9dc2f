"""Incremental data quality checks on silver transactions. A failed check never stops the stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import sum_counts
from centavo.operators.unions import union_all
from centavo.plans import silver
from centavo.quality.checks import Check, RowCheck, Unique
from centavo.quality.suites import SILVER_CHECKS
from centavo.sources.tables import Layout
from centavo.sources.warehouse import Warehouse
from centavo.streaming.arrivals import singleton_changes
from centavo.streaming.job import StreamingJob, build_sum_sql


class QualityMonitor(StreamingJob):
    """Maintains a cumulative count of unexpected rows for each check, updated after every micro-batch.

    Each batch only appends deltas, so its cost does not grow with the history. Uniqueness checks count every non-null
    value on arrival, then use streaming state to subtract the values seen exactly once.
    """

    table = "gold.live_quality_checks"
    comment = "The silver transaction checks over all rows that have arrived."
    layout = Layout(
        combined=build_sum_sql(
            ["check_name", "column_name"], ["rows_seen", "unexpected_count"]
        ),
        shown="SELECT *, unexpected_count = 0 AS success FROM {rows}",
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._checks = {
            f"{check.name}_{check.column}": check
            for check in SILVER_CHECKS[silver.TRANSACTIONS]
        }

    def changes(self, raw_transactions: DataFrame) -> DataFrame:
        transactions = silver.clean_transactions(raw_transactions)
        count_exprs = [
            _is_counted(check).cast("int").alias(counter)
            for counter, check in self._checks.items()
        ]
        uniqueness_adjustments = [
            singleton_changes(transactions.select(check.column).dropna()).select(
                (-F.col("change")).alias(counter)
            )
            for counter, check in self._checks.items()
            if isinstance(check, Unique)
        ]
        return union_all(
            [
                transactions.select(F.lit(1).alias("rows"), *count_exprs),
                *uniqueness_adjustments,
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rows_seen = sum_counts("rows").alias("rows_seen")
        deltas = [
            F.struct(
                *check.labels(),
                rows_seen,
                sum_counts(counter).alias("unexpected_count"),
            )
            for counter, check in self._checks.items()
        ]
        self._append(
            batch_df.agg(F.array(*deltas).alias("additions")).select(
                F.inline("additions")
            ),
            batch_id,
        )


def _is_counted(check: Check) -> Column:
    return (
        check.is_broken()
        if isinstance(check, RowCheck)
        else F.col(check.column).isNotNull()
    )
