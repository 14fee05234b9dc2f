"""Tests that streaming jobs produce exact results regardless of input batching, ordering or failure point."""

import re
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from centavo.definitions import get_sql_definition
from centavo.operators import skew
from centavo.plans.inputs import read_clean_users
from centavo.plans.queries import gold_fact_transactions
from centavo.sources.raw import stream_raw
from centavo.sources.tables import StoredTable
from centavo.sources.warehouse import LAYERS, Warehouse
from centavo.streaming import queries
from centavo.streaming.aggregates import (
    ActiveUsersByIncome,
    FailureRates,
    HourlyFigures,
    UserMetrics,
)
from centavo.streaming.feeds import LATE_UPDATES, LateUpdates, TransactionUpserts
from centavo.streaming.fraud import FraudMatches
from centavo.streaming.layers import TransactionLayers
from centavo.streaming.monitor import QualityMonitor
from centavo.streaming.sessions import UserSessions
from tests.messy_data import append_input_file
from tests.support import (
    CLEAN_PAYMENT,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

JOBS = [
    (HourlyFigures, queries.stream_hourly_kpis, ["raw_transactions"]),
    (UserMetrics, queries.stream_user_metrics, ["raw_transactions"]),
    (FailureRates, queries.stream_failure_rates, ["raw_transactions"]),
    (ActiveUsersByIncome, queries.stream_income_active_users, ["raw_transactions"]),
    (QualityMonitor, queries.stream_quality_monitor, ["raw_transactions"]),
    (UserSessions, queries.stream_user_sessions, ["raw_transactions"]),
    (TransactionUpserts, queries.stream_transaction_upserts, ["transaction_updates"]),
    (LateUpdates, queries.stream_late_updates, ["transaction_updates"]),
    (FraudMatches, queries.stream_fraud_matches, ["raw_transactions", "fraud_reviews"]),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "lake"),
        {layer: f"{layer}_{uuid.uuid4().hex}" for layer in LAYERS},
    )


def crash_after(method):
    """Wrap a method so that it raises after completing, to simulate a process crash."""

    def wrapper(*args, **kwargs):
        method(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    return wrapper


@pytest.mark.parametrize(
    "job_class, query, tables", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_matches_batch_sql_with_empty_input_and_replayed_batches(
    spark,
    warehouse,
    tmp_path,
    monkeypatch,
    messy,
    messy_dir,
    empty_dir,
    job_class,
    query,
    tables,
):
    def run_job():
        static_dfs = (
            [read_clean_users(spark, messy_dir)]
            if job_class is ActiveUsersByIncome
            else []
        )
        job = job_class(warehouse, *static_dfs)
        return job.catch_up(
            *(stream_raw(spark, str(tmp_path), table) for table in tables)
        )

    assert_same_rows(run_job(), run_sql(get_sql_definition(query), empty_dir))
    # Crash the second batch twice: after its first table write, then after all writes but before the checkpoint commit.
    crash_points_by_batch = [[], [(StoredTable, "publish"), (job_class, "store")], []]
    for batch_index, crash_points in enumerate(crash_points_by_batch):
        for table in tables:
            append_input_file(
                tmp_path, table, messy[table][batch_index :: len(crash_points_by_batch)]
            )
        for target_class, name in crash_points:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                patch.setattr(
                    target_class, name, crash_after(getattr(target_class, name))
                )
                run_job()
        result_df = run_job()
    expected_df = run_sql(get_sql_definition(query), messy_dir)
    name = warehouse.catalog_name(job_class.table)
    assert_same_rows(result_df, expected_df)
    assert_same_rows(spark.table(name), expected_df)
    assert spark.catalog.getTable(name).description == job_class.comment
    warehouse.compact(job_class.table)
    assert_same_rows(spark.table(name), expected_df)


def test_layers_run_concurrently(spark, warehouse, tmp_path):
    append_input_file(tmp_path, "raw_transactions", [CLEAN_PAYMENT])
    layers = TransactionLayers(warehouse)
    active_queries = layers.start(
        stream_raw(spark, str(tmp_path), "raw_transactions"),
        processingTime="200 milliseconds",
    )
    try:
        append_input_file(tmp_path, "raw_transactions", [CLEAN_PAYMENT])
        for query in active_queries:
            query.processAllAvailable()
        assert layers.read("gold").count() == 2
    finally:
        for query in active_queries:
            query.stop()


def test_monitor_counts_duplicate_ids_across_batches(spark, warehouse, tmp_path):
    job = QualityMonitor(warehouse)
    for ids, duplicate_count in (([1, 2, 2, 3], 2), ([1, 1, 2, 4], 6), ([1, 3], 9)):
        append_input_file(
            tmp_path,
            "raw_transactions",
            [CLEAN_PAYMENT | {"transaction_id": txn_id} for txn_id in ids],
        )
        results_df = job.catch_up(stream_raw(spark, str(tmp_path), "raw_transactions"))
        failed_df = results_df.where(~F.col("success")).select(
            "check_name", "unexpected_count"
        )
        assert collect_sorted_rows(failed_df) == [("unique", duplicate_count)]


def test_monitor_is_correct_when_clock_moves_backward(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_job():
        return QualityMonitor(warehouse).catch_up(
            stream_raw(spark, str(tmp_path), "raw_transactions")
        )

    append_input_file(
        tmp_path,
        "raw_transactions",
        [CLEAN_PAYMENT | {"transaction_id": txn_id} for txn_id in (1, 2, 2, 3, 3)],
    )
    run_job()
    append_input_file(
        tmp_path,
        "raw_transactions",
        [CLEAN_PAYMENT | {"transaction_id": txn_id} for txn_id in (1, 1, 2, 3)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(QualityMonitor, "store", crash_after(lambda *_: None))
        run_job()
    # Spark records the failed batch's timestamp in the offset log and reuses it on replay.
    (offset_log,) = tmp_path.glob("lake/_checkpoints/*/offsets/1")
    offset_log.write_text(
        re.sub(
            r'"batchTimestampMs":\d+', '"batchTimestampMs":1000', offset_log.read_text()
        )
    )
    for checksum in offset_log.parent.glob("*1.crc"):
        checksum.unlink()
    assert collect_sorted_rows(
        run_job().where(~F.col("success")).select("unexpected_count")
    ) == [(9,)]


def test_fraud_review_join_prunes_partitions_outside_match_window(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_job():
        streams = (
            stream_raw(spark, str(tmp_path), table)
            for table in ("raw_transactions", "fraud_reviews")
        )
        return FraudMatches(warehouse).catch_up(*streams)

    days = ["2024-01-02", "2024-01-03", "2024-01-20", "2024-02-20", "2024-02-21"]
    append_input_file(
        tmp_path,
        "raw_transactions",
        [CLEAN_PAYMENT | {"transaction_date": day} for day in days],
    )
    run_job()
    review = {"transaction_id": 1, "is_fraud": True}
    original_read = StoredTable.read_divisions
    scans = []
    reviews = [
        review | {"review_id": n, "reviewed_at": day}
        for n, day in enumerate(["2024-01-10", "2024-02-20"])
    ]
    append_input_file(tmp_path, "fraud_reviews", reviews)
    monkeypatch.setattr(
        StoredTable,
        "read_divisions",
        lambda *args: scans.append(original_read(*args)) or scans[-1],
    )
    assert collect_sorted_rows(
        run_job().select("review_id", F.day("transaction_date"))
    ) == [(0, 3), (1, 20)]
    scanned_files = " ".join(
        file_uri for scan in scans for file_uri in scan.inputFiles()
    )
    assert sorted(re.findall(r"day=([\d-]+)", scanned_files)) == [
        "2024-01-03",
        "2024-02-20",
    ]


def test_late_event_merges_two_sessions(spark, warehouse, tmp_path):
    job = UserSessions(warehouse)
    for times, expected_sizes in (
        (["10:00", "11:00", "11:30:00.000001"], [1, 1, 1]),
        (["10:30"], [3, 1]),
    ):
        append_input_file(
            tmp_path,
            "raw_transactions",
            [CLEAN_PAYMENT | {"transaction_date": f"2024-05-05 {t}"} for t in times],
        )
        sessions_df = job.catch_up(stream_raw(spark, str(tmp_path), "raw_transactions"))
        assert [row[3] for row in collect_sorted_rows(sessions_df)] == expected_sizes


def test_session_merge_across_batches_limits_rows_per_task(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    job = UserSessions(warehouse)
    for time in ("10:00", "10:30"):
        payment = CLEAN_PAYMENT | {"transaction_date": f"2024-05-05 {time}"}
        append_input_file(
            tmp_path,
            "raw_transactions",
            [payment | {"user_id": user_id} for user_id in range(24)],
        )
        sessions_df = job.catch_up(stream_raw(spark, str(tmp_path), "raw_transactions"))
    assert re.search(
        r"hashpartitioning\(user_id#\w+, 12\), REPARTITION_BY_NUM",
        get_physical_plan(sessions_df),
    )
    assert [row[3] for row in collect_sorted_rows(sessions_df)] == [2] * 24


def test_duplicate_late_updates_are_recorded_once(spark, warehouse, tmp_path):
    job = LateUpdates(warehouse)
    base_update = CLEAN_PAYMENT | {"is_deleted": False}
    updates = [
        base_update | {"update_id": day, "updated_at": f"2024-01-{day}"}
        for day in (13, 14)
    ]
    for _ in range(2):
        append_input_file(tmp_path, "transaction_updates", updates * 2)
        job.catch_up(stream_raw(spark, str(tmp_path), "transaction_updates"))
    assert collect_sorted_rows(
        warehouse.read(LATE_UPDATES).select("update_id", "delay_days")
    ) == [(14, 4)]
