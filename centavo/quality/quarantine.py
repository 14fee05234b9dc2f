"""Quarantine transactions that fail the silver checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import as_column
from centavo.operators.skew import HotKeys, lookup_join
from centavo.plans import silver
from centavo.quality.checks import Check, RowCheck, Unique, applicable_checks
from centavo.quality.suites import SILVER_CHECKS
from centavo.session import fits_broadcast
from centavo.sources.scratch import materialize
from centavo.sources.tables import Layout
from centavo.sources.warehouse import Warehouse

VALIDATED = "silver.transactions_judged"
ACCEPTED = "silver.transactions_accepted"
QUARANTINE = "silver.transactions_quarantine"

# Reason codes keyed by (check name, column). Unlisted checks default to "<column>_<check name>".
REASON_CODES = {
    ("not_null", "transaction_id"): "id_null",
    ("unique", "transaction_id"): "id_repeated",
    ("not_null", "user_id"): "user_null",
    ("not_null", "product_amount"): "amount_null",
    ("not_null", "transaction_date"): "date_null",
    ("in_set", "status"): "status_unknown",
}


def with_failure_reasons(transactions: DataFrame) -> DataFrame:
    """Add ``reasons``: comma-separated codes for the silver checks a transaction fails, or an empty string if none."""
    duplicates = materialize(Unique("transaction_id").repeated_values(transactions))
    # Null ids never match in the join, so use a row hash as their join key to avoid skew.
    join_key = F.coalesce(
        "transaction_id",
        F.xxhash64(F.spark_partition_id(), *map(as_column, transactions.columns)),
    )
    duplicate_counts = duplicates.select(
        F.col("transaction_id").alias("_key"), F.col("row_count").alias("_repeats")
    )
    hot_keys = HotKeys.counted(duplicate_counts, ["_key"], "_repeats")
    reasons = map(
        _failure_reason,
        applicable_checks(SILVER_CHECKS[silver.TRANSACTIONS], transactions),
    )
    # A shuffle hash join holds two numbers per duplicate id; a sort-merge join would buffer and sort full rows.
    strategy = None if fits_broadcast(duplicate_counts) else "shuffle_hash"
    return (
        lookup_join(
            transactions.withColumn("_key", join_key),
            duplicate_counts,
            ["_key"],
            hot=hot_keys,
            strategy=strategy,
        )
        .withColumn("reasons", F.concat_ws(",", *reasons))
        .drop("_key", "_repeats")
    )


def quarantine_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Write each silver transaction as either accepted or quarantined, and return the quarantined rows.

    Both sets are written in one pass as the two partitions of ``VALIDATED`` and exposed as views. They therefore
    update atomically, and an interrupted run cannot leave a row in both.
    """
    validated = with_failure_reasons(transactions).withColumn(
        "accepted", F.col("reasons") == ""
    )
    warehouse.replace(
        VALIDATED,
        validated,
        "Transactions with the checks they break.",
        Layout("accepted", clustered=False),
    )
    source_table = warehouse.catalog_name(VALIDATED)
    accepted_sql = (
        f"SELECT * EXCEPT (reasons, accepted) FROM {source_table} WHERE accepted"
    )
    quarantine_sql = (
        f"SELECT * EXCEPT (accepted) FROM {source_table} WHERE NOT accepted"
    )
    warehouse.register_view(
        ACCEPTED, accepted_sql, "Transactions that pass the silver checks."
    )
    return warehouse.register_view(
        QUARANTINE, quarantine_sql, "Transactions that break a silver check, and why."
    )


def _failure_reason(check: Check) -> Column:
    is_duplicate = F.col("_repeats").isNotNull() & F.col(check.column).isNotNull()
    is_invalid = check.is_broken() if isinstance(check, RowCheck) else is_duplicate
    return F.when(
        is_invalid,
        REASON_CODES.get((check.name, check.column), f"{check.column}_{check.name}"),
    )
