"""Tests for erasing deleted accounts, using a small synthetic dataset."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from centavo.plans import erasure, gold, silver
from centavo.plans.metrics import USER_METRICS
from centavo.plans.refresh import TABLES, load_layers
from centavo.settings import AS_OF
from centavo.sources.tables import StoredTable
from centavo.sources.warehouse import Warehouse
from tests.support import (
    CLEAN_PAYMENT,
    CLEAN_USER,
    create_df,
    recorded_writes,
    collect_sorted_rows,
)


@pytest.fixture
def loaded(spark, warehouse):
    users_df = create_df(
        spark,
        "raw_users",
        [CLEAN_USER | {"id_usuario": user_id} for user_id in (1, 1, 2, None)],
    )
    payments_df = create_df(
        spark,
        "raw_transactions",
        [CLEAN_PAYMENT | {"user_id": user_id} for user_id in (1, 2, 2)],
    )
    load_layers(warehouse, users_df, payments_df, AS_OF)
    return warehouse


def erase_user_1(warehouse):
    report_df = erasure.erase_users(
        warehouse, warehouse.spark.range(1, 2).toDF("user_id")
    )
    return {row[0]: row[1:] for row in collect_sorted_rows(report_df)}


def find_files_with_user_1(warehouse):
    def read_user_ids(path):
        columns = pq.ParquetFile(path).read().to_pydict()
        return columns.get("user_id", columns.get("id_usuario"))

    return [
        str(path)
        for path in Path(urlparse(warehouse.root.path).path).rglob("*.parquet")
        if 1 in read_user_ids(path)
    ]


def test_erasure_removes_user_from_all_files_and_is_idempotent(spark, loaded):
    def get_catalog_metadata():
        names = map(loaded.catalog_name, TABLES)
        return [
            (spark.table(name).columns, spark.catalog.getTable(name).description)
            for name in names
        ]

    metadata_before = get_catalog_metadata()
    report = erase_user_1(loaded)
    assert report[silver.USERS] == (4, 2, 2, 1, 1, None)
    assert report[gold.DIM_USERS] == (4, 2, 2, 1, 1, 200)
    assert report[gold.FACT_TRANSACTIONS] == (3, 3, 1, 1, 1, 300)
    assert get_catalog_metadata() == metadata_before and not find_files_with_user_1(
        loaded
    )
    assert loaded.table(USER_METRICS).has_reached(
        loaded.table(gold.FACT_TRANSACTIONS).current().number
    )

    versions = [loaded.table(name).current() for name in TABLES]
    assert erase_user_1(loaded)[gold.FACT_TRANSACTIONS] == (3, 3, 0, 0, 1, 300)
    assert [loaded.table(name).current() for name in TABLES] == versions


def test_rerun_completes_interrupted_erasure_and_lists_folders_it_cannot_delete(
    spark, loaded, monkeypatch
):
    original_publish = StoredTable.publish

    def interrupt_at_silver(table, version):
        if "silver" in table.folder.path:
            raise KeyboardInterrupt
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "publish", interrupt_at_silver)
        erase_user_1(loaded)
    assert [spark.table(loaded.catalog_name(name)).count() for name in TABLES] == [
        2,
        3,
        4,
        3,
        4,
        3,
    ]

    rerun_warehouse = Warehouse(spark, loaded.root.path, loaded.schemas)
    assert [
        erase_user_1(rerun_warehouse)[silver.USERS][1],
        rerun_warehouse.read(gold.DIM_USERS).count(),
    ] == [2, 2]
    superseded_folders = tuple(
        urlparse(path).path for path in erasure.list_superseded_folders(rerun_warehouse)
    )
    assert (remaining_files := find_files_with_user_1(rerun_warehouse)) and all(
        path.startswith(superseded_folders) for path in remaining_files
    )


def test_payments_are_rewritten_with_zstd_without_shuffle_or_sort(spark, loaded):
    with recorded_writes() as write_plans:
        erase_user_1(loaded)
    rewrite_plans = [plan for plan in write_plans[spark] if "product_name" in plan]
    assert len(rewrite_plans) == 3 and not re.search(
        r"\) (Exchange|Sort)\b", "".join(rewrite_plans)
    )
    fact_table = loaded.table(gold.FACT_TRANSACTIONS)
    assert fact_table.current().layout == gold.FACT_LAYOUT
    file_metadata = [
        pq.read_metadata(urlparse(path).path) for path in fact_table.read().inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_erasure_gives_same_result_without_broadcast_join(loaded, no_broadcast):
    report = erase_user_1(loaded)
    assert report[silver.USERS] == (4, 2, 2, 1, 1, None)
    assert report[gold.FACT_TRANSACTIONS] == (3, 3, 1, 1, 1, 300)
    assert not find_files_with_user_1(loaded)
