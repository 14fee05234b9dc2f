"""Test that merge results are independent of change feed batching, ordering, replays and interruptions."""

import logging
import shutil
from datetime import date
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from centavo.definitions import get_sql_definition
from centavo.plans import gold, merges, queries, silver
from centavo.plans.inputs import load_silver_users, read_clean_transactions
from centavo.plans.lineage import LINEAGE_COLUMNS, without_lineage
from centavo.plans.metrics import (
    first_and_last_dates,
    load_user_metrics,
    refresh_user_metrics,
)
from centavo.plans.refresh import incremental_refresh, load_layers
from centavo.settings import AS_OF
from centavo.sources.tables import StoredTable
from tests.support import (
    CLEAN_PAYMENT,
    CLEAN_USER,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def make_out_of_order_batches_with_replay(changes):
    """Split the changes into two batches, newest first, followed by a replay of the first batch."""
    sorted_changes = sorted(
        changes, key=lambda record: record["updated_at"], reverse=True
    )
    midpoint = len(sorted_changes) // 2
    return [
        sorted_changes[:midpoint],
        sorted_changes[midpoint:],
        sorted_changes[:midpoint],
    ]


def change(update_id, **overrides):
    return (
        CLEAN_PAYMENT
        | {
            "update_id": update_id,
            "updated_at": f"2025-01-{update_id:02d}",
            "is_deleted": False,
        }
        | overrides
    )


def merge(warehouse, *changes):
    return merges.merge_transactions(
        warehouse, create_df(warehouse.spark, "transaction_updates", list(changes))
    )


def write_fact_with_metrics(warehouse, user_ids):
    """Write the fact table and its user metrics, assigning transaction n in month n to the n-th user ID."""
    rows = [
        CLEAN_PAYMENT
        | {"transaction_id": n, "user_id": user_id, "transaction_date": f"2024-0{n}-10"}
        for n, user_id in enumerate(user_ids, 1)
    ]
    merges.load_monthly_fact(
        warehouse,
        silver.clean_transactions(create_df(warehouse.spark, "raw_transactions", rows)),
    )
    return load_user_metrics(warehouse)


def assert_refreshed_metrics_match_the_fact(warehouse, restatement):
    expected = gold.user_metrics(warehouse.read(gold.FACT_TRANSACTIONS))
    assert_same_rows(
        without_lineage(refresh_user_metrics(warehouse, restatement)), expected
    )


def test_user_merge_handles_out_of_order_and_replayed_batches(
    spark, warehouse, messy, messy_dir
):
    load_silver_users(warehouse, messy_dir)
    expected = run_sql(get_sql_definition(queries.silver_users_merge), messy_dir)
    for batch_index, batch in enumerate(
        make_out_of_order_batches_with_replay(messy["user_updates"])
    ):
        merged = merges.merge_users(
            warehouse, create_df(spark, "user_updates", batch), AS_OF
        )
        if batch_index:
            assert_same_rows(without_lineage(merged), expected)


def test_date_change_rewrites_only_old_and_new_month_partitions(warehouse):
    write_fact_with_metrics(warehouse, [1, 2, 3])
    restatement = merge(warehouse, change(1, transaction_date="2024-02-20"))
    assert restatement.months == {date(2024, 1, 1), date(2024, 2, 1)}
    unchanged_files = set(restatement.before.inputFiles()) & set(
        restatement.after.inputFiles()
    )
    assert unchanged_files and all("2024-03-01" in path for path in unchanged_files)
    assert [row[1:3] for row in collect_sorted_rows(restatement.report())] == [
        (1, 0),
        (1, 2),
        (1, 1),
    ]


def test_interrupted_merge_leaves_fact_readable_and_can_be_retried(
    warehouse, monkeypatch
):
    original_publish = StoredTable.publish

    def interrupt_fact_publish(table, version):
        if "fact_transactions" in table.folder.path:
            raise KeyboardInterrupt
        original_publish(table, version)

    write_fact_with_metrics(warehouse, [1, 2, 3])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "publish", interrupt_fact_publish)
        merge(warehouse, change(1, user_id=8))
    assert collect_sorted_rows(
        warehouse.read(gold.FACT_TRANSACTIONS).select("user_id")
    ) == [(1,), (2,), (3,)]

    merge(warehouse, change(2, user_id=9))
    retry_restatement = merge(warehouse, change(1, user_id=8))
    assert collect_sorted_rows(
        warehouse.read(gold.FACT_TRANSACTIONS).select("user_id")
    ) == [(2,), (3,), (9,)]
    assert_refreshed_metrics_match_the_fact(warehouse, retry_restatement)


def test_removed_first_or_last_date_is_recomputed_from_unchanged_partitions(warehouse):
    load_timestamp = F.col(LINEAGE_COLUMNS["gold"])
    initial_metrics = write_fact_with_metrics(warehouse, [1, 1, 1, 1, 2, 3, 2, 4])
    restatement = merge(
        warehouse,
        change(1, transaction_id=1, is_deleted=True),
        change(2, transaction_id=4, transaction_date=None),
        change(
            3,
            transaction_id=7,
            user_id=2,
            transaction_date="2024-07-10",
            product_amount="5.00",
        ),
        change(4, transaction_id=8, is_deleted=True),
    )
    assert_refreshed_metrics_match_the_fact(warehouse, restatement)
    unchanged = refresh_user_metrics(warehouse, restatement).where(
        load_timestamp == initial_metrics.select(F.max(load_timestamp)).scalar()
    )
    assert collect_sorted_rows(unchanged.select("user_id")) == [(3,)]


def test_metrics_refresh_is_idempotent_for_reassigned_transactions(warehouse):
    write_fact_with_metrics(warehouse, [1, 1, 2])
    restatement = merge(
        warehouse, change(1, user_id=2), change(2, transaction_id=3, user_id=7)
    )
    for _ in range(2):
        assert_refreshed_metrics_match_the_fact(warehouse, restatement)


def test_metrics_are_rebuilt_after_missed_merge_without_superseded_files(warehouse):
    write_fact_with_metrics(warehouse, [1, 1, 2])
    merge(warehouse, change(1, user_id=2))
    (superseded_partition,) = warehouse.table(gold.FACT_TRANSACTIONS).unused_folders()
    shutil.rmtree(urlparse(superseded_partition).path)
    assert_refreshed_metrics_match_the_fact(
        warehouse, merge(warehouse, change(2, transaction_id=9, user_id=5))
    )


def refresh(warehouse, payments):
    rows = [
        CLEAN_PAYMENT | {"transaction_id": n, "transaction_date": f"2024-0{n}-10"}
        for n in range(1, payments + 1)
    ]
    spark = warehouse.spark
    load_layers(
        warehouse,
        create_df(spark, "raw_users", [CLEAN_USER]),
        create_df(spark, "raw_transactions", rows),
        AS_OF,
    )


def merge_both_feeds(warehouse):
    new_user = create_df(
        warehouse.spark, "user_updates", [CLEAN_USER | change(1, id_usuario=2)]
    )
    deletion = create_df(
        warehouse.spark, "transaction_updates", [change(1, is_deleted=True)]
    )
    return incremental_refresh(warehouse, new_user, deletion, AS_OF)


def test_merge_after_full_refresh_is_incremental_and_preserves_columns(
    warehouse, caplog
):
    caplog.set_level(logging.INFO, "centavo")
    refresh(warehouse, payments=3)
    old_files = set(warehouse.read(gold.FACT_TRANSACTIONS).inputFiles())
    dimension = merge_both_feeds(warehouse)
    fact = warehouse.read(gold.FACT_TRANSACTIONS)
    assert (
        set(fact.inputFiles())
        == {path for path in old_files if "2024-01-01" not in path}
        and len(old_files) == 3
    )
    assert len(fact.columns) == 15
    assert collect_sorted_rows(dimension.select("user_id", "total_transactions")) == [
        (1, 2),
        (2, None),
    ]
    assert "Rewrote 1 months" in caplog.text and "rebuilt" not in caplog.text


def test_catalog_updates_are_atomic_per_table(spark, warehouse, monkeypatch):
    refresh(warehouse, payments=2)
    row_counts, original_sql = [], SparkSession.sql

    def run_sql_and_record_counts(session, statement, **kwargs):
        result = original_sql(session, statement, **kwargs)
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            table_names = map(
                warehouse.catalog_name, (silver.USERS, gold.FACT_TRANSACTIONS)
            )
            row_counts.append(
                tuple(
                    len(spark.table(name).select("user_id").collect())
                    for name in table_names
                )
            )
        return result

    monkeypatch.setattr(SparkSession, "sql", run_sql_and_record_counts)
    merge_both_feeds(warehouse)
    refresh(warehouse, payments=3)
    assert list(dict.fromkeys(row_counts)) == [(1, 2), (2, 2), (2, 1), (1, 1), (1, 3)]


@pytest.mark.parametrize(
    "query", [queries.user_metrics_incremental, queries.dim_users_incremental]
)
def test_incremental_queries_do_not_rebuild_metrics(spark, messy_dir, caplog, query):
    caplog.set_level(logging.INFO, "centavo")
    query(spark, messy_dir)
    assert "Rewrote" in caplog.text and "rebuilt" not in caplog.text


def test_first_and_last_dates_are_aggregated_only_for_affected_users(
    spark, messy_dir, no_broadcast
):
    fact = read_clean_transactions(spark, messy_dir)
    users = spark.range(2).selectExpr("id user_id", "1 total_transactions")
    above_join, below_join = get_physical_plan(first_and_last_dates(fact, users)).split(
        "LeftSemi", 1
    )
    assert (
        "Aggregate" in above_join
        and "Aggregate" not in below_join.partition("Scan parquet")[0]
    )
    assert "Scan parquet" not in get_physical_plan(
        first_and_last_dates(fact, users.limit(0))
    )
