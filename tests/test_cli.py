"""End-to-end tests for the CLI commands, from raw input files to exit codes."""

import pytest
from pyspark.sql import functions as F

from centavo.cli import main
from centavo.definitions import discover_queries
from centavo.plans import extract, gold, history, merchants, silver
from centavo.quality.gate import QUALITY_HISTORY
from centavo.quality.quarantine import QUARANTINE
from centavo.sketches.active_users import DAILY_SKETCHES
from centavo.sources.warehouse import LAYERS, Warehouse
from tests.messy_data import append_input_file, write_tables
from tests.support import CLEAN_PAYMENT, CLEAN_USER, create_df, collect_sorted_rows

CHANGE_METADATA = {"update_id": 1, "updated_at": "2025-01-01", "is_deleted": False}


def test_warehouse_commands_end_to_end(spark, tmp_path, caplog):
    tables = {
        "raw_users": [CLEAN_USER],
        "raw_transactions": [CLEAN_PAYMENT],
        "user_updates": [CLEAN_USER | CHANGE_METADATA | {"faixa_renda": "unknown"}],
        "transaction_updates": [
            CLEAN_PAYMENT
            | CHANGE_METADATA
            | {"transaction_id": 2, "merchant_name": "Loja"}
        ],
    }
    data_args = ["--data", write_tables(tmp_path / "data", tables, files=1)]
    warehouse = Warehouse(
        spark, str(tmp_path / "lake"), {layer: f"cli_{layer}" for layer in LAYERS}
    )
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "lake"),
        *(f"--schema={layer}=cli_{layer}" for layer in LAYERS),
    ]

    assert main(["refresh", *data_args, *warehouse_args, "--as-of", "2025-08-24"]) == 0
    assert main(["merge", *data_args, *warehouse_args, "--after-user-update", "1"]) == 0
    assert collect_sorted_rows(
        warehouse.read(gold.DIM_USERS).select("income_range", "total_transactions")
    ) == [("MÉDIA", 2)]
    assert "--after-transaction-update 1" in caplog.text
    assert (
        main(["merge", *data_args, *warehouse_args, "--after-transaction-update", "1"])
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read(gold.DIM_USERS).select("income_range", "total_transactions")
    ) == [("UNKNOWN", 2)]
    assert main(["gate", *warehouse_args, "--with-bronze"]) == 1
    runs_df = (
        warehouse.read(QUALITY_HISTORY)
        .groupBy("checked_at")
        .agg(F.count("*"), F.count_if(~F.col("success")))
    )
    assert [row[1:] for row in collect_sorted_rows(runs_df)] == [
        (50, 0),
        (50, 0),
        (50, 1),
        (60, 1),
    ]
    assert main(["compact", *warehouse_args, "--min-appends", "2"]) == 0
    assert (
        len(warehouse.table(QUALITY_HISTORY).current().folders) == 1
        and warehouse.read(QUALITY_HISTORY).count() == 210
    )
    assert main(["export", *warehouse_args]) == 0
    assert (
        collect_sorted_rows(
            warehouse.read(extract.DASHBOARD_EXTRACT).select("income_range")
        )
        == [("UNKNOWN",)] * 2
    )
    assert main(["stream", "active_users_by_income", *data_args, *warehouse_args]) == 0

    for command in (
        ["dashboards", "--only", "executive"],
        ["history", *data_args],
        ["merchants"],
        ["sketches"],
    ):
        assert main([*command, *warehouse_args]) == 0
    assert collect_sorted_rows(warehouse.read("gold.kpi_overall").select("tpv")) == [
        (200,)
    ]
    history_df = warehouse.read(history.USER_HISTORY).select(
        "income_range", "is_current"
    )
    assert collect_sorted_rows(history_df) == [("MÉDIA", False), ("UNKNOWN", True)]
    assert collect_sorted_rows(
        warehouse.read(merchants.DIM_MERCHANTS).select("merchant_name", "customers")
    ) == [("LOJA", 1)]
    assert warehouse.read(DAILY_SKETCHES).count() == 1

    append_input_file(tmp_path / "data", "raw_transactions", [CLEAN_PAYMENT])
    assert main(["refresh", *data_args, *warehouse_args]) == 1
    assert warehouse.read(silver.TRANSACTIONS).count() == 2
    assert main(["erase", *data_args, *warehouse_args]) == 0
    assert main(["quarantine", *warehouse_args]) == 0
    assert (
        collect_sorted_rows(
            spark.table(warehouse.catalog_name(QUARANTINE)).select("reasons")
        )
        == [("id_repeated",)] * 2
    )


def test_refresh_reads_raw_tables_from_catalog(spark, tmp_path):
    spark.sql("CREATE SCHEMA landing")
    create_df(spark, "raw_users", [CLEAN_USER]).write.saveAsTable("landing.raw_users")
    create_df(spark, "raw_transactions", [CLEAN_PAYMENT]).write.saveAsTable(
        "landing.raw_transactions"
    )
    assert (
        main(["refresh", "--data-schema", "landing", "--warehouse", str(tmp_path)]) == 0
    )
    assert spark.sql(
        "SELECT state, total_transactions FROM gold.dim_users"
    ).first() == ("BA", 1)


def test_load_files_is_idempotent_and_feeds_next_refresh(spark, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "lake")]
    (tmp_path / "users.json").write_text('{"id_usuario": 2}\n{"id_usuario": "three"}\n')
    for _ in range(2):
        assert (
            main(["load-files", "users", str(tmp_path / "*.json"), *warehouse_args])
            == 0
        )
    main(
        [
            "refresh",
            "--data",
            write_tables(tmp_path / "data", {"raw_users": [CLEAN_USER]}, files=1),
            *warehouse_args,
        ]
    )
    users_df = Warehouse(spark, str(tmp_path / "lake")).read(silver.USERS)
    assert (
        collect_sorted_rows(users_df.select("user_id")) == [(1,), (2,)]
        and len(users_df.columns) == 14
    )


def test_superseded_folders_are_listed(spark, warehouse, capsys):
    superseded_folders = []
    for table in (warehouse.table("silver.things"), warehouse.table("gold.things")):
        table.replace(spark.range(1))
        superseded_folders += [
            (table.folder / name).path for name in table.current().folders
        ]
        table.replace(spark.range(2))
    assert main(["unused-folders", "--warehouse", warehouse.root.path]) == 0
    assert capsys.readouterr().out.splitlines() == superseded_folders


def test_malformed_schema_option_reports_expected_format(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["gate", "--warehouse", str(tmp_path), "--schema", "gold"])
    assert "expected LAYER=NAME" in capsys.readouterr().err


def test_queries_are_listed_and_run(spark, tmp_path, sample_dir, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert (
        main(
            [
                "query",
                "kpi_overall",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
