"""Incremental maintenance of lifetime metrics per payer, without re-aggregating the full fact table.

After a merge, removed rows are subtracted from each user's totals and new rows are added. The metrics table
tracks the fact version it reflects, so each merge is applied exactly once.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import MONEY_TOTAL_TYPE, zero_if_null, safe_divide
from centavo.operators.bloom import apply_bloom_filter
from centavo.operators.skew import HotKeys, lookup_join
from centavo.plans import gold
from centavo.plans.lineage import with_lineage
from centavo.plans.merges import Restatement
from centavo.sources.scratch import materialize
from centavo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

USER_METRICS = "gold.user_metrics"

_FIRST = "first_transaction_date"
_LAST = "last_transaction_date"


def load_user_metrics(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``gold.user_metrics`` from the full fact table and return the stored rows."""
    fact = warehouse.table(gold.FACT_TRANSACTIONS)
    version = fact.current()
    return _write_metrics(
        warehouse,
        with_lineage(_payer_metrics(fact.read(version)), "gold"),
        version.number,
    )


def stage_user_metrics(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Overwrite the metrics from transactions about to be loaded into the fact table, and return the stored rows."""
    return _write_metrics(
        warehouse, with_lineage(_payer_metrics(transactions), "gold"), None
    )


def confirm_staged_metrics(warehouse: Warehouse) -> None:
    """Tag staged metrics with the current fact version. Call once their transactions are in the fact table."""
    metrics_table = warehouse.table(USER_METRICS)
    if metrics_table.exists() and metrics_table.current().progress is None:
        metrics_table.note_progress(
            warehouse.table(gold.FACT_TRANSACTIONS).current().number
        )


def refresh_user_metrics(warehouse: Warehouse, restatement: Restatement) -> DataFrame:
    """Update the metrics for both the old and new user IDs of merged transactions, and return all rows.

    Falls back to a full rebuild if the metrics don't reflect the pre-merge fact version, for example after a
    failure between an earlier merge and its refresh.
    """
    metrics_table = warehouse.table(USER_METRICS)
    if metrics_table.has_reached(restatement.version):
        return warehouse.read(USER_METRICS)
    if not metrics_table.has_reached(restatement.version - 1):
        log.info("%s is missing or behind the fact, and is rebuilt", USER_METRICS)
        return load_user_metrics(warehouse)

    stored = metrics_table.read()
    affected = materialize(_affected_users(stored, restatement))
    unchanged = stored.join(affected, "user_id", "left_anti")
    updated = with_lineage(_apply_metric_deltas(affected, restatement.after), "gold")
    return _write_metrics(
        warehouse, unchanged.unionByName(updated), restatement.version
    )


def first_and_last_dates(fact: DataFrame, payers: DataFrame) -> DataFrame:
    """The two dates of some payers, given with their ``total_transactions``. Without any, the fact is not read."""
    payers = materialize(payers)
    df = fact.select("user_id", "transaction_date")
    if payers.isEmpty():
        df = df.limit(0)
    else:
        hot_keys = HotKeys.counted(payers, ["user_id"], "total_transactions")
        df = lookup_join(
            apply_bloom_filter(df, payers, ["user_id"]),
            payers,
            ["user_id"],
            "left_semi",
            hot_keys,
        )
    return df.groupBy("user_id").agg(
        F.min("transaction_date").alias(_FIRST), F.max("transaction_date").alias(_LAST)
    )


def _affected_users(stored: DataFrame, restatement: Restatement) -> DataFrame:
    """Return the users whose metrics change, with ``stored``, ``removed`` and ``added`` metric structs."""

    def to_struct(metrics: DataFrame, name: str) -> DataFrame:
        return metrics.select("user_id", F.struct(*gold.METRIC_COLUMNS).alias(name))

    return (
        to_struct(_payer_metrics(restatement.removed), "removed")
        .join(to_struct(_payer_metrics(restatement.added), "added"), "user_id", "full")
        .where(~F.col("removed").eqNullSafe(F.col("added")))
        .join(to_struct(stored, "stored"), "user_id", "left")
    )


def _apply_metric_deltas(affected: DataFrame, fact: DataFrame) -> DataFrame:
    """Return updated metrics for the affected users who still have at least one transaction."""
    stored = F.col("stored")
    removed = F.col("removed")
    added = F.col("added")

    # Min and max can't be updated by subtraction. Rescan the fact only for users whose first or last date was removed.
    first_is_stale = (removed[_FIRST] == stored[_FIRST]) & ~(
        added[_FIRST] <= stored[_FIRST]
    ).eqNullSafe(True)
    last_is_stale = (removed[_LAST] == stored[_LAST]) & ~(
        added[_LAST] >= stored[_LAST]
    ).eqNullSafe(True)
    needs_rescan = first_is_stale | last_is_stale
    new_dates = first_and_last_dates(
        fact,
        affected.where(needs_rescan).select("user_id", "stored.total_transactions"),
    )

    def updated_sum(name: str) -> Column:
        return (
            zero_if_null(stored[name])
            - zero_if_null(removed[name])
            + zero_if_null(added[name])
        )

    return (
        affected.where(updated_sum("total_transactions") > 0)
        .join(new_dates, "user_id", "left")
        .select(
            "user_id",
            updated_sum("tpv_lifetime").cast(MONEY_TOTAL_TYPE).alias("tpv_lifetime"),
            updated_sum("total_cashback")
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_cashback"),
            updated_sum("total_loyalty_points").alias("total_loyalty_points"),
            safe_divide(
                updated_sum("tpv_lifetime"), updated_sum("total_transactions")
            ).alias("ticket_medio"),
            updated_sum("total_transactions").alias("total_transactions"),
            F.when(needs_rescan, F.col(_FIRST))
            .otherwise(F.least(stored[_FIRST], added[_FIRST]))
            .alias(_FIRST),
            F.when(needs_rescan, F.col(_LAST))
            .otherwise(F.greatest(stored[_LAST], added[_LAST]))
            .alias(_LAST),
        )
    )


def _payer_metrics(fact: DataFrame) -> DataFrame:
    return gold.user_metrics(fact.where(F.col("user_id").isNotNull()))


def _write_metrics(
    warehouse: Warehouse, metrics: DataFrame, fact_version: int | None
) -> DataFrame:
    comment = "Lifetime metrics of every payer in the fact."
    warehouse.table(USER_METRICS).replace(metrics, comment, progress=fact_version)
    return warehouse.register(USER_METRICS)
