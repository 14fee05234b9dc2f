"""Tests for the full refresh and the data quality gate, using a small synthetic dataset."""

import logging
import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from centavo.plans import bronze, gold, load_reports, silver
from centavo.plans.lineage import LINEAGE_COLUMNS
from centavo.plans.metrics import USER_METRICS
from centavo.plans.refresh import TABLES, full_refresh, load_layers
from centavo.quality.gate import DataQualityError, run_checks, run_gate
from centavo.quality.quarantine import ACCEPTED, QUARANTINE, quarantine_transactions
from centavo.quality.suites import BRONZE_CHECKS
from centavo.sources.schemas import SchemaError
from tests.support import (
    CLEAN_PAYMENT,
    CLEAN_USER,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

AS_OF = date(2025, 8, 24)


@pytest.fixture
def users(spark):
    return create_df(spark, "raw_users", [CLEAN_USER])


@pytest.fixture
def transactions(spark):
    return create_df(
        spark,
        "raw_transactions",
        [CLEAN_PAYMENT, CLEAN_PAYMENT | {"transaction_id": 2}],
    )


def test_valid_input_passes_quality_gate(spark, warehouse, users, transactions):
    refresh = full_refresh(warehouse, users, transactions, AS_OF)
    refresh.quality.enforce()
    assert collect_sorted_rows(refresh.quality.summary()) == [
        (50, 50, 0, 0, 100.0, True, 0)
    ]
    for name, df in refresh.tables.items():
        lineage_col = LINEAGE_COLUMNS[name.partition(".")[0]]
        assert [column for column in df.columns if column.startswith("_")] == [
            lineage_col
        ]
        assert df.agg(
            F.count_distinct(lineage_col), F.count_if(F.isnull(lineage_col))
        ).first() == (1, 0)
        assert spark.catalog.getTable(warehouse.catalog_name(name)).description


def test_quality_gate_raises_only_after_all_tables_are_replaced(
    warehouse, users, transactions
):
    load_layers(warehouse, users, transactions, AS_OF)
    refresh = full_refresh(warehouse, users.union(users), transactions.limit(1), AS_OF)
    with pytest.raises(DataQualityError, match="2 of 50 checks failed"):
        refresh.quality.enforce()
    assert [warehouse.read(name).count() for name in TABLES] == [2, 1, 2, 1, 2, 1]


def test_resumed_run_skips_completed_tables(
    warehouse, users, transactions, monkeypatch
):
    def failing_transform(df):
        return df.where(F.assert_true(F.col("transaction_id") == 1).isNull())

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(silver, "clean_transactions", failing_transform)
        load_layers(warehouse, users, transactions, AS_OF, run_id="night")
    with pytest.raises(FileNotFoundError):
        warehouse.read(silver.TRANSACTIONS)
    with pytest.raises(ValueError, match="another day"):
        load_layers(warehouse, users, transactions, date(2025, 8, 25), run_id="night")

    run_record = load_layers(warehouse, users, transactions, AS_OF, run_id="night")
    assert [run_record.finished_in(name) for name in TABLES] == [1, 1, 1, 2, 2, 2]
    assert [warehouse.table(name).current().number for name in TABLES] == [1] * 6


@pytest.mark.parametrize(
    "module, failing, attempts, metrics_reflect",
    [
        (silver, "clean_users", [1, 1, 2, 1, 2, 2], 1),
        (gold, "dim_users", [1, 1, 1, 1, 2, 1], None),
        (gold, "fact_transactions", [1, 1, 1, 1, 1, 2], 1),
    ],
)
def test_table_failure_blocks_next_layer_but_not_same_layer(
    warehouse,
    users,
    transactions,
    monkeypatch,
    module,
    failing,
    attempts,
    metrics_reflect,
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(module, failing, Mock(side_effect=OSError))
        load_layers(
            warehouse, users, transactions, AS_OF, run_id="night", by_layer=True
        )
    run_record = load_layers(
        warehouse, users, transactions, AS_OF, run_id="night", by_layer=True
    )
    assert [run_record.finished_in(name) for name in TABLES] == attempts
    assert [warehouse.table(name).current().number for name in TABLES] == [1] * 6
    assert warehouse.table(USER_METRICS).current().progress == metrics_reflect


def test_previews_and_counts_print_without_logging_config(
    warehouse, users, transactions, capsys, caplog
):
    caplog.set_level(logging.NOTSET, "centavo")
    load_layers(
        warehouse,
        users,
        transactions.withColumn("product_name", F.lit("long name " * 20)),
        AS_OF,
    )
    stderr = capsys.readouterr().err
    assert re.findall("Preview of (.*):", stderr) == [
        name for name in TABLES if name != silver.USERS
    ]
    assert (
        "gold.dim_users holds 1 rows" in stderr
        and "gold.fact_transactions holds 2 rows" in stderr
    )
    assert (
        "Largest categories:\n{'product_category': None, 'transactions': 2}" in stderr
    )
    assert "LONG NAME " * 20 in stderr


@pytest.mark.parametrize("level, logged", [(logging.INFO, 6), (logging.WARNING, 0)])
def test_five_row_preview_respects_log_level(spark, capsys, caplog, level, logged):
    caplog.set_level(level, load_reports.__name__)
    load_reports.log_rows("Numbers", spark.range(9))
    assert (
        len("".join(caplog.messages).splitlines()) == logged
        and "Numbers" not in capsys.readouterr().err
    )


def test_refresh_overwrites_schema_when_input_columns_change(
    warehouse, users, transactions
):
    load_layers(warehouse, users, transactions, AS_OF)
    refresh = full_refresh(
        warehouse,
        users,
        transactions.drop("status").withColumn("channel", F.lit("app")),
        AS_OF,
    )
    silver_df = warehouse.read(silver.TRANSACTIONS)
    assert (
        "status" not in silver_df.columns
        and collect_sorted_rows(silver_df.select("channel")) == [("APP",)] * 2
    )
    assert collect_sorted_rows(refresh.quality.summary()) == [
        (49, 49, 0, 0, 100.0, True, 0)
    ]
    assert run_checks(warehouse, BRONZE_CHECKS).checks().count() == 9


def test_invalid_schema_is_rejected_before_any_write(warehouse, users, transactions):
    invalid_df = transactions.drop("cashback").withColumn("user_id", F.lit("1"))
    with pytest.raises(
        SchemaError,
        match="user_id should be bigint but is string; cashback .* is missing",
    ):
        load_layers(warehouse, users, invalid_df, AS_OF)
    assert not warehouse.table(bronze.USERS).exists()


def test_table_errors_fail_gate_without_blocking_other_checks(
    warehouse, users, transactions
):
    load_layers(warehouse, users, transactions, AS_OF)
    warehouse.replace(silver.USERS, warehouse.read(silver.USERS).drop("email"))
    for file_uri in warehouse.read(gold.DIM_USERS).inputFiles():
        Path(unquote(urlparse(file_uri).path)).write_text(
            "damaged on purpose by the test"
        )

    run = run_gate(warehouse)
    assert [
        (*row[:4], bool(row[4])) for row in collect_sorted_rows(run.table_outcomes())
    ] == [
        (gold.DIM_USERS, "error", 0, 0, True),
        (gold.FACT_TRANSACTIONS, "passed", 9, 0, False),
        (silver.TRANSACTIONS, "passed", 6, 0, False),
        (silver.USERS, "error", 0, 0, True),
    ]
    with pytest.raises(DataQualityError, match="0 of 15 checks failed, and 2 tables"):
        run.enforce()


def test_success_rate_is_null_for_empty_warehouse(warehouse):
    assert collect_sorted_rows(run_gate(warehouse).summary()) == [
        (0, 0, 0, 4, None, False, 1)
    ]


def test_every_transaction_is_either_accepted_or_quarantined(spark, warehouse, messy):
    transactions_df = silver.clean_transactions(
        create_df(spark, "raw_transactions", messy["raw_transactions"])
    )
    quarantined_df = quarantine_transactions(warehouse, transactions_df)
    accepted_df = spark.table(warehouse.catalog_name(ACCEPTED))
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("reasons")), transactions_df
    )


def test_interrupted_quarantine_rerun_keeps_tables_disjoint(
    spark, warehouse, transactions, monkeypatch
):
    quarantine_transactions(warehouse, silver.clean_transactions(transactions))
    monkeypatch.setattr(warehouse, "register_view", Mock(side_effect=KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        quarantine_transactions(
            warehouse,
            silver.clean_transactions(transactions.union(transactions).drop("status")),
        )
    assert [
        spark.table(warehouse.catalog_name(name)).count()
        for name in (ACCEPTED, QUARANTINE)
    ] == [0, 4]
