"""Warehouse refreshes: a full rebuild of all six tables from raw data, or an incremental merge of the change feeds."""

import logging
import time
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import MONEY_TOTAL_TYPE, zero_if_null, total
from centavo.operators.unions import union_all
from centavo.plans import bronze, gold, silver
from centavo.plans.load_reports import row_counts
from centavo.plans.merges import merge_transactions, merge_users
from centavo.plans.metrics import (
    confirm_staged_metrics,
    refresh_user_metrics,
    stage_user_metrics,
)
from centavo.quality.gate import QualityRun, run_gate
from centavo.session import run_concurrently
from centavo.sources.schemas import validate_schema
from centavo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES_BY_LAYER = (
    (bronze.USERS, bronze.TRANSACTIONS),
    (silver.USERS, silver.TRANSACTIONS),
    (gold.DIM_USERS, gold.FACT_TRANSACTIONS),
)
TABLES = tuple(table for layer in TABLES_BY_LAYER for table in layer)

# Maps each table with monetary amounts to the column summed for its control total.
CONTROL_TOTAL_COLUMNS = {
    bronze.TRANSACTIONS: "product_amount",
    silver.TRANSACTIONS: "product_amount",
    gold.DIM_USERS: "tpv_lifetime",
    gold.FACT_TRANSACTIONS: "product_amount",
}


class RunRecord:
    """Persistent state of a refresh run: its attempts, and which attempt completed each table."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._warehouse = warehouse
        self._folder = warehouse.root / "_runs" / run_id

    def start_attempt(self, as_of: date) -> int:
        """Record a new attempt and return its number. All attempts of a run must use the same ``as_of`` date."""
        attempt = 1 + sum(name.startswith("attempt-") for name in self._folder.names())
        parameters = {"as_of": as_of.isoformat()}
        if attempt > 1 and self._folder.read_json("attempt-1.json") != parameters:
            raise ValueError(
                f"The run in {self._folder.path} was started for another day than {as_of}"
            )
        self._folder.write_json(f"attempt-{attempt}.json", parameters)
        return attempt

    def finish(self, table: str, attempt: int) -> None:
        """Record that an attempt has committed the table."""
        self._folder.write_json(f"{table}.json", {"attempt": attempt})

    def finished_in(self, table: str) -> int | None:
        """Return the number of the attempt that completed the table, or None if it is incomplete."""
        filename = f"{table}.json"
        return (
            self._folder.read_json(filename)["attempt"]
            if self._folder.contains(filename)
            else None
        )

    def control_totals(self) -> DataFrame:
        """Return each table's completing attempt, row count and total amount, for reconciliation after a restart."""
        return union_all(map(self._control_total, TABLES))

    def _control_total(self, table: str) -> DataFrame:
        stored = self._warehouse.read(table)
        amount_column = CONTROL_TOTAL_COLUMNS.get(table)
        return stored.select(
            F.lit(table).alias("table_name"),
            F.lit(self.finished_in(table)).alias("finished_in_attempt"),
            F.count("*").alias("row_count"),
            (
                total(amount_column)
                if amount_column
                else F.lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("amount_total"),
        )


def load_layers(
    warehouse: Warehouse,
    raw_users: DataFrame,
    raw_transactions: DataFrame,
    as_of: date,
    run_id: str | None = None,
    *,
    by_layer: bool = False,
) -> RunRecord:
    """Load the six tables in order, each from the stored tables of the upstream layer.

    With ``by_layer``, the two tables of a layer are written concurrently, and the next layer waits for both.

    Calling this again with the same ``run_id`` resumes an interrupted run and skips completed tables. A table is
    complete only once it is committed; until then, readers see its previous version.

    The dimension's lifetime metrics are also stored, so that the next merge can update them incrementally.
    """
    # Validate both inputs before the first write, so that a schema error leaves every table unchanged.
    validate_schema(raw_users, "raw_users")
    validate_schema(raw_transactions, "raw_transactions")
    loaders = {
        bronze.USERS: partial(bronze.load_users, raw_users=raw_users),
        bronze.TRANSACTIONS: partial(
            bronze.load_transactions, raw_transactions=raw_transactions
        ),
        silver.USERS: partial(silver.load_users, as_of=as_of),
        silver.TRANSACTIONS: silver.load_transactions,
        gold.DIM_USERS: _load_metrics_and_dimension,
        gold.FACT_TRANSACTIONS: gold.load_fact_transactions,
    }
    run_id = run_id or uuid.uuid4().hex
    run_record = RunRecord(warehouse, run_id)
    attempt = run_record.start_attempt(as_of)
    log.info("Attempt %d of run %s", attempt, run_id)

    def load_table(table: str) -> None:
        if earlier_attempt := run_record.finished_in(table):
            log.info(
                "%s was finished in attempt %d, and is left as it is",
                table,
                earlier_attempt,
            )
            return
        start_time = time.monotonic()
        loaders[table](warehouse)
        run_record.finish(table, attempt)
        log.info("Loaded %s in %.1f s", table, time.monotonic() - start_time)

    for tables in TABLES_BY_LAYER if by_layer else [(table,) for table in TABLES]:
        run_concurrently(
            warehouse.spark, (partial(load_table, table) for table in tables)
        )
    # A fact table from an earlier attempt may have received merges since, which the staged metrics wouldn't reflect.
    if run_record.finished_in(gold.FACT_TRANSACTIONS) == attempt:
        confirm_staged_metrics(warehouse)
    return run_record


def _load_metrics_and_dimension(warehouse: Warehouse) -> None:
    gold.load_dim_users(
        warehouse, stage_user_metrics(warehouse, warehouse.read(silver.TRANSACTIONS))
    )


@dataclass(frozen=True)
class RefreshResult:
    """The result of a full refresh. ``quality.enforce()`` raises if the gate failed, so a scheduler can alert."""

    tables: dict[str, DataFrame]
    quality: QualityRun

    def report(self) -> DataFrame:
        """Return each table's row and column counts, checks run and failed, and the quality gate status."""
        column_counts = (
            F.when(F.col("table_name") == name, len(df.columns))
            for name, df in self.tables.items()
        )
        return (
            row_counts(self.tables)
            .join(self.quality.table_outcomes(), "table_name", "left")
            .select(
                "table_name",
                "row_count",
                F.coalesce(*column_counts).alias("column_count"),
                zero_if_null("checks_run").alias("checks_run"),
                zero_if_null("checks_failed").alias("checks_failed"),
                F.lit(self.quality.passed()).alias("gate_passed"),
            )
        )


def full_refresh(
    warehouse: Warehouse,
    raw_users: DataFrame,
    raw_transactions: DataFrame,
    as_of: date,
    run_id: str | None = None,
) -> RefreshResult:
    """Rebuild every layer, then run the quality gate. Checks run last, so a failed check never blocks a write."""
    load_layers(warehouse, raw_users, raw_transactions, as_of, run_id, by_layer=True)
    return RefreshResult(
        {name: warehouse.read(name) for name in TABLES}, run_gate(warehouse)
    )


def incremental_refresh(
    warehouse: Warehouse,
    user_updates: DataFrame,
    transaction_updates: DataFrame,
    as_of: date,
) -> DataFrame:
    """Update the silver users and both gold tables from the change feeds, and return the user dimension.

    The bronze tables and silver transactions still reflect the last full load.
    """
    merge_users(warehouse, user_updates, as_of)
    restatement = merge_transactions(warehouse, transaction_updates)
    return gold.load_dim_users(warehouse, refresh_user_metrics(warehouse, restatement))
