"""Erasure of deleted accounts from the stored layers, keeping their payments in all totals."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import MONEY_TOTAL_TYPE, sum_counts, total
from centavo.operators.bloom import with_bloom_match
from centavo.operators.changes import CHANGE_ORDER, latest_per_key
from centavo.operators.skew import HotKeys, lookup_join
from centavo.operators.unions import union_with_table_name
from centavo.plans import bronze, gold
from centavo.plans.metrics import USER_METRICS
from centavo.plans.refresh import CONTROL_TOTAL_COLUMNS, TABLES
from centavo.session import fits_broadcast
from centavo.sources.scratch import materialize
from centavo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ErasureError(RuntimeError):
    """Raised when a table still contains an erased user after being rewritten."""


def deleted_accounts(user_updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account whose latest change is a deletion."""
    changes = user_updates.select(
        F.col("id_usuario").alias("user_id"), "is_deleted", *CHANGE_ORDER
    )
    return (
        latest_per_key(changes.dropna(), ["user_id"], CHANGE_ORDER)
        .where("is_deleted")
        .select("user_id")
    )


def erase_users(warehouse: Warehouse, user_ids: DataFrame) -> DataFrame:
    """Delete the users from the user tables, null their IDs in the transaction tables, and return a per-table report.

    The six refresh tables and the stored metrics keep their names, columns and comments. Each table is replaced
    atomically and then verified. Tables with no matching users are not rewritten, so rerunning completes an
    interrupted erasure. Downstream tables, such as dashboards and extracts, must be republished afterwards.

    Superseded files written by this run are deleted. The library never deletes files from earlier runs;
    ``list_superseded_folders`` lists them, and the erasure is complete only once they are removed.
    """
    erased_ids = materialize(
        user_ids.select("user_id", F.lit(True).alias("_erased")).distinct()
    )
    fact = warehouse.table(gold.FACT_TRANSACTIONS)
    metrics = warehouse.table(USER_METRICS)
    metrics_in_sync = metrics.has_reached(fact.current().number)
    reports = {
        name: _erase_from_table(warehouse, name, erased_ids)
        for name in _tables_to_erase(warehouse)
    }
    if metrics_in_sync and not metrics.has_reached(fact.current().number):
        metrics.note_progress(fact.current().number)
    if superseded_folders := list_superseded_folders(warehouse):
        log.warning(
            "%d folders of earlier runs may still hold erased data, and must be removed",
            len(superseded_folders),
        )
    return union_with_table_name({name: reports[name] for name in TABLES})


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the superseded folders of all tables subject to erasure."""
    return [
        path
        for name in _tables_to_erase(warehouse)
        for path in warehouse.table(name).unused_folders()
    ]


def _tables_to_erase(warehouse: Warehouse) -> list[str]:
    return (
        [*TABLES, USER_METRICS]
        if warehouse.table(USER_METRICS).exists()
        else list(TABLES)
    )


def _erase_from_table(
    warehouse: Warehouse, name: str, erased_ids: DataFrame
) -> DataFrame:
    table = warehouse.table(name)
    key = "id_usuario" if name == bronze.USERS else "user_id"
    erased_ids, is_erased = (
        erased_ids.withColumnRenamed("user_id", key),
        F.col("_erased").isNotNull(),
    )
    amount = (
        total(CONTROL_TOTAL_COLUMNS[name])
        if name in CONTROL_TOTAL_COLUMNS
        else F.lit(None).cast(MONEY_TOTAL_TYPE)
    )

    def compute_user_totals() -> DataFrame:
        totals = (
            table.read()
            .groupBy(key)
            .agg(F.count("*").alias("rows"), amount.alias("amount"))
        )
        return materialize(totals.join(erased_ids, key, "left"))

    before_df = after_df = compute_user_totals()
    if not before_df.where(is_erased).isEmpty():
        df = table.read()
        hot = HotKeys.counted(before_df, [key], "rows")
        flagged_df = _with_erased_flag(
            df, erased_ids, key, hot, table.current().layout.divided_by
        )
        if "transaction_id" in df.columns:
            scrubbed_df = flagged_df.withColumn(key, F.when(~is_erased, F.col(key)))
        else:
            scrubbed_df = flagged_df.where(~is_erased)
        table.rewrite(scrubbed_df.select(*df.columns))
        after_df = compute_user_totals()
    warehouse.register(name)
    if not after_df.where(is_erased).isEmpty():
        raise ErasureError(f"{name} still holds an erased user")
    table.remove_own_unused_folders()
    return _build_erasure_report(
        before_df, after_df, key, is_erased, has_amount=name in CONTROL_TOTAL_COLUMNS
    )


def _with_erased_flag(
    df: DataFrame,
    erased_ids: DataFrame,
    key: str,
    hot: HotKeys,
    partition_col: str | None,
) -> DataFrame:
    """Add ``_erased``. If the IDs are too many to broadcast, a Bloom filter limits the shuffle to candidate rows."""
    if fits_broadcast(erased_ids):
        return lookup_join(df, erased_ids, [key], hot=hot)
    probed_df = with_bloom_match(df, erased_ids, [key], "_possible")
    is_candidate = F.col("_possible")
    joined_df = lookup_join(probed_df.where(is_candidate), erased_ids, [key], hot=hot)
    rebalanced_df = (
        joined_df.hint("rebalance", partition_col) if partition_col else joined_df
    )
    return probed_df.where(~is_candidate).unionByName(
        rebalanced_df, allowMissingColumns=True
    )


def _build_erasure_report(
    before_df: DataFrame,
    after_df: DataFrame,
    key: str,
    is_erased: Column,
    has_amount: bool,
) -> DataFrame:
    row_count = F.col("rows")
    is_after = F.col("is_after")
    return (
        before_df.withColumn("is_after", F.lit(False))
        .unionByName(after_df.withColumn("is_after", F.lit(True)))
        .agg(
            sum_counts(F.when(~is_after, row_count)).alias("rows_before"),
            sum_counts(F.when(is_after, row_count)).alias("rows_after"),
            sum_counts(F.when(is_erased, row_count)).alias("erased_rows"),
            F.count_if(is_erased).alias("erased_users"),
            F.count(F.when(is_after, F.col(key))).alias("remaining_users"),
            F.when(F.lit(has_amount), total(F.when(is_after, F.col("amount")))).alias(
                "amount_after"
            ),
        )
    )
