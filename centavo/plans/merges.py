"""Incremental merges of change data capture (CDC) feeds into stored tables.

Each merge records its batch in a change log, then applies the change that the log resolves for each key. Both
steps are idempotent, so out-of-order, duplicate and retried batches produce the same table. Each new version is
committed atomically, so the previous version stays readable after a failure.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import total
from centavo.operators.changes import ChangeLog
from centavo.operators.skew import HotKeys, lookup_join
from centavo.plans import gold, silver
from centavo.plans.lineage import with_lineage
from centavo.sources.schemas import CHANGE_COLUMNS
from centavo.sources.tables import MONTH_COLUMN
from centavo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

USER_CHANGES = "bronze.user_changes"
TRANSACTION_CHANGES = "bronze.transaction_changes"


@dataclass(frozen=True)
class Restatement:
    """The result of a merge into the fact table."""

    before: DataFrame
    after: DataFrame
    # An updated transaction appears in both: old values in removed, new values in added.
    removed: DataFrame
    added: DataFrame
    # The rewritten month partitions. None is the partition for rows with a null date.
    months: frozenset[date | None]
    # The table version committed by the merge.
    version: int

    def report(self) -> DataFrame:
        """Return each month's row count and total payment volume (TPV) before and after the merge."""
        is_after = F.col("is_after")
        amount = F.col("product_amount")
        return (
            self.before.withColumn("is_after", F.lit(False))
            .unionByName(self.after.withColumn("is_after", F.lit(True)))
            .groupBy(MONTH_COLUMN)
            .agg(
                F.count_if(~is_after).alias("rows_before"),
                F.count_if(is_after).alias("rows_after"),
                total(F.when(~is_after, amount)).alias("tpv_before"),
                total(F.when(is_after, amount)).alias("tpv_after"),
            )
            .withColumn("rewritten", F.coalesce(_in_months(self.months), F.lit(False)))
        )


def merge_users(
    warehouse: Warehouse, user_updates: DataFrame, as_of: date
) -> DataFrame:
    """Apply upserts and deletes to ``silver.users`` and return the stored rows.

    Upserted records are cleaned the same way as in the full load. Rows with no matching change are left unchanged.
    """
    latest_changes = ChangeLog(
        warehouse.folder(USER_CHANGES), "id_usuario"
    ).record_and_resolve(user_updates)
    changed_ids = latest_changes.select(F.col("id_usuario").alias("user_id"))
    unchanged = lookup_join(
        warehouse.read(silver.USERS), changed_ids, ["user_id"], "left_anti"
    )
    upserts = with_lineage(
        silver.clean_users(_upsert_records(latest_changes), as_of), "silver"
    )
    return warehouse.replace(
        silver.USERS, unchanged.unionByName(upserts, allowMissingColumns=True)
    )


def load_monthly_fact(
    warehouse: Warehouse, transactions: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``gold.fact_transactions`` from cleaned transactions, which need not come from a stored table.

    Any ``updates`` are applied before the write, to avoid writing the affected month partitions twice.
    """
    fact = _monthly_fact_rows(transactions)
    if updates is not None:
        latest_changes = _transaction_change_log(warehouse).record_and_resolve(updates)
        unchanged = lookup_join(
            fact,
            latest_changes.select("transaction_id"),
            ["transaction_id"],
            "left_anti",
        )
        fact = unchanged.unionByName(_new_fact_rows(latest_changes))
    return warehouse.replace(
        gold.FACT_TRANSACTIONS, fact, gold.FACT_COMMENT, gold.FACT_LAYOUT
    )


def merge_transactions(
    warehouse: Warehouse, transaction_updates: DataFrame
) -> Restatement:
    """Merge late-arriving, corrected and deleted transactions into ``gold.fact_transactions``.

    Only the affected month partitions are rewritten. The other partitions are scanned for IDs only.
    """
    table = warehouse.table(gold.FACT_TRANSACTIONS)
    before = table.read()
    latest_changes = _transaction_change_log(warehouse).record_and_resolve(
        transaction_updates
    )
    added = _new_fact_rows(latest_changes)
    hot_keys = HotKeys(before, ["transaction_id"])

    def join_changed_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df,
            latest_changes.select("transaction_id"),
            ["transaction_id"],
            how,
            hot_keys,
        )

    matched_rows = join_changed_ids(
        before.select("transaction_id", MONTH_COLUMN), "left_semi"
    )
    affected_months = (
        matched_rows.select(MONTH_COLUMN).union(added.select(MONTH_COLUMN)).distinct()
    )
    months = frozenset(month for (month,) in affected_months.collect())

    rows_to_rewrite = before.where(_in_months(months))
    table.replace_divisions(
        join_changed_ids(rows_to_rewrite, "left_anti").unionByName(added), months
    )
    warehouse.register(gold.FACT_TRANSACTIONS)
    log.info(
        "Rewrote %d months of the fact: %s",
        len(months),
        ", ".join(sorted(map(str, months))),
    )

    version = table.current()
    removed = join_changed_ids(rows_to_rewrite, "left_semi")
    return Restatement(
        before, table.read(version), removed, added, months, version.number
    )


def _transaction_change_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(warehouse.folder(TRANSACTION_CHANGES), "transaction_id")


def _new_fact_rows(changes: DataFrame) -> DataFrame:
    return _monthly_fact_rows(silver.clean_transactions(_upsert_records(changes)))


def _upsert_records(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated records in the raw table's schema."""
    return changes.where(~F.col("is_deleted")).drop(*CHANGE_COLUMNS)


def _monthly_fact_rows(transactions: DataFrame) -> DataFrame:
    return gold.with_month(with_lineage(gold.fact_transactions(transactions), "gold"))


def _in_months(months: frozenset[date | None]) -> Column:
    month = F.col(MONTH_COLUMN)
    return month.isin(sorted(months - {None})) | (
        month.isNull() & F.lit(None in months)
    )
