"""Tests for stored tables, their catalog entries, and scratch storage."""

import atexit
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig

from centavo.sources.folders import Folder
from centavo.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from centavo.sources.tables import MONTH_COLUMN, Layout, StoredTable
from centavo.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MONTHLY_LAYOUT = Layout(MONTH_COLUMN)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(Folder(spark, str(tmp_path / "table")))


def months(spark, *rows):
    return spark.createDataFrame(list(rows), "amount int, month_start date")


def test_read_returns_latest_version(spark, table):
    assert not table.exists()
    for version in range(1, 10):
        table.replace(spark.range(version, version + 1, numPartitions=1))
        assert (table.current().number, collect_sorted_rows(table.read())) == (
            version,
            [(version,)],
        )
    assert len(table.unused_folders()) == 8


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).withColumn(
                "check", F.assert_true(F.col("id") < 99).cast("int")
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_append_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_partitioned_write_avoids_small_files(spark, table):
    month = F.add_months(F.lit(JANUARY), (F.col("id") % 3).cast("int"))
    table.replace(
        spark.range(480, numPartitions=16).withColumn(MONTH_COLUMN, month),
        layout=MONTHLY_LAYOUT,
    )
    assert len(table.read().inputFiles()) == 3
    assert table.read_divisions([MARCH, None]).count() == 160


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.replace(
        months(spark, (1, JANUARY), (2, FEBRUARY), (3, None)), layout=MONTHLY_LAYOUT
    )
    january_files = {uri for uri in table.read().inputFiles() if str(JANUARY) in uri}
    table.replace_divisions(
        months(spark, (4, None), (5, MARCH)), [FEBRUARY, MARCH, None]
    )
    assert collect_sorted_rows(table.read()) == [(1, JANUARY), (4, None), (5, MARCH)]
    assert january_files and january_files <= set(table.read().inputFiles())


def test_view_aggregates_appends_before_and_after_compaction(spark, warehouse):
    sum_layout = Layout(
        combined="SELECT id, sum(n) AS n FROM {rows} GROUP BY id",
        shown="SELECT n FROM {rows}",
    )
    batch_df = spark.range(2).withColumn("n", F.lit(1).cast("bigint"))
    for batch_id, should_compact in (
        (0, False),
        (1, False),
        (2, True),
        (2, False),
        (3, False),
    ):
        warehouse.append("gold.counts", batch_df, "Counts.", sum_layout, batch_id)
        if should_compact:
            warehouse.compact("gold.counts")
        assert (
            collect_sorted_rows(spark.table(warehouse.catalog_name("gold.counts")))
            == [(batch_id + 1,)] * 2
        )
    assert warehouse.table("gold.counts").read().count() == 4


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("a.json", {"writer": "ação"})
    with pytest.raises(FileExistsError):
        folder.write_json("a.json", {"writer": "other"})
    assert (folder.names(), folder.read_json("a.json")) == (
        ["a.json"],
        {"writer": "ação"},
    )


def test_catalog_reflects_latest_rows_schema_and_comment(spark, warehouse):
    warehouse.replace("gold.things", spark.range(3), "First.")
    warehouse.replace(
        "gold.things",
        months(spark, (1, JANUARY), (2, None)),
        "It's \\ divided.",
        MONTHLY_LAYOUT,
    )
    name = warehouse.catalog_name("gold.things")
    assert collect_sorted_rows(spark.sql(f"SELECT * FROM {name}")) == [
        (1, JANUARY),
        (2, None),
    ]
    assert collect_sorted_rows(
        spark.sql(f"SELECT amount FROM {name} WHERE month_start IS NULL")
    ) == [(2,)]
    assert spark.catalog.getTable(name).description == "It's \\ divided."
    assert [
        entry.name for entry in spark.catalog.listTables(warehouse.schemas["gold"])
    ] == ["things"]


def test_reads_and_writes_support_three_part_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"gold": "spark_catalog.three_parts"})
    for row_count in (1, 2, 3):
        warehouse.replace("gold.things", spark.range(row_count))
    assert (
        warehouse.catalog_name("gold.things")
        == "`spark_catalog`.`three_parts`.`things`"
    )
    assert (
        spark.table("spark_catalog.three_parts.things").count()
        == warehouse.read("gold.things").count()
        == 3
    )
    assert len(spark.catalog.listTables("three_parts_files")) == 2


def test_read_returns_unregistered_version_without_modifying_catalog(
    spark, warehouse, monkeypatch
):
    warehouse.replace("gold.things", spark.range(1))
    warehouse.table("gold.things").replace(spark.range(2))
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda session, sql: statements.append(sql) or original_sql(session, sql),
    )
    assert warehouse.read("gold.things").count() == 2
    assert statements and all(sql.startswith("SHOW") for sql in statements)


def test_dropped_catalog_entries_are_restored_from_files(spark, tmp_path):
    root = str(tmp_path / "my lake")
    schemas = {"silver": "restored_silver"}
    Warehouse(spark, root, schemas).replace("silver.things", spark.range(2), "Kept.")
    spark.sql("DROP SCHEMA restored_silver CASCADE")
    assert collect_sorted_rows(
        Warehouse(spark, root, schemas).read("silver.things")
    ) == [(0,), (1,)]
    assert spark.catalog.getTable("restored_silver.things").description == "Kept."


def test_managed_table_created_outside_library_is_not_dropped(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.schemas['gold']}")
    spark.range(1).write.saveAsTable(warehouse.catalog_name("gold.things"))
    with pytest.raises(ValueError, match="not listed by this library"):
        warehouse.replace("gold.things", spark.range(5))
    assert spark.table(warehouse.catalog_name("gold.things")).count() == 1


def test_appended_rows_are_visible_through_catalog(spark, warehouse):
    for row_id in range(2):
        warehouse.append("gold.things", spark.range(row_id, row_id + 1), "Growing.")
    name = warehouse.catalog_name("gold.things")
    assert collect_sorted_rows(spark.sql(f"SELECT id FROM {name}")) == [(0,), (1,)]
    assert spark.catalog.getTable(name).description == "Growing."


def test_unknown_layer_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown layer sliver"):
        Warehouse(spark, str(tmp_path), {"sliver": "clean"})


def test_temporary_warehouse_drops_schemas_from_shared_metastore_on_exit(
    spark, monkeypatch
):
    exit_handlers = []
    original_get = RuntimeConfig.get

    def get_conf_with_hive_catalog(conf, key, *default):
        return (
            "hive"
            if key == "spark.sql.catalogImplementation"
            else original_get(conf, key, *default)
        )

    monkeypatch.setattr(RuntimeConfig, "get", get_conf_with_hive_catalog)
    monkeypatch.setattr(
        atexit, "register", lambda *args: exit_handlers.append(partial(*args))
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("gold.things", spark.range(1))
    assert spark.catalog.databaseExists(warehouse.schemas["gold"])
    exit_handlers.pop()()
    assert not spark.catalog.databaseExists(warehouse.schemas["gold"])


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Path(urlparse(uri).path).is_relative_to(urlparse(checkpoint_dir).path)
        for uri in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
