"""Check the scans and shuffles in the main jobs' physical plans, since they determine cost at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from centavo.definitions import discover_queries, get_sql_definition
from centavo.operators import skew
from centavo.plans import gold, silver
from centavo.plans.inputs import read_clean_transactions, read_clean_users
from centavo.quality.checks import evaluate_checks
from centavo.quality.suites import SILVER_CHECKS
from centavo.reports import customers, queries
from centavo.settings import AS_OF
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    run_sql,
    session_settings,
)


def get_scanned_columns(df):
    """Return the set of columns read by each scan in the physical plan, smallest first."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return sorted((set(re.findall(r"(\w+):", schema)) for schema in schemas), key=len)


def test_silver_and_fact_tables_need_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(read_clean_users(spark, sample_dir))
    assert "Exchange" not in get_physical_plan(
        gold.fact_transactions(read_clean_transactions(spark, sample_dir))
    )


def test_dim_users_shuffles_each_join_side_once(spark, sample_dir, no_broadcast):
    metrics = gold.user_metrics(read_clean_transactions(spark, sample_dir))
    assert (
        get_physical_plan(
            gold.dim_users(read_clean_users(spark, sample_dir), metrics)
        ).count("hashpartitioning")
        == 2
    )


def test_report_prunes_unused_columns_and_cleaning_expressions(spark, sample_dir):
    report = queries.kpi_by_income_range(spark, sample_dir)
    assert get_scanned_columns(report) == [
        {"id_usuario", "faixa_renda"},
        {
            "transaction_id",
            "user_id",
            "product_amount",
            "transaction_fee",
            "cashback",
            "loyalty_points",
        },
    ]
    assert "regexp_replace" not in get_physical_plan(report)


def test_cutoff_filter_is_pushed_down(spark, sample_dir):
    activity = customers.buyer_activity(
        read_clean_transactions(spark, sample_dir), AS_OF
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", get_physical_plan(activity))
    assert (
        "LessThan(transaction_date," in pushed_filters
        and "GreaterThan(product_amount," in pushed_filters
    )


def test_row_checks_share_one_scan_and_uniqueness_check_reads_only_key(
    spark, sample_dir
):
    key_scan, row_scan = get_scanned_columns(
        evaluate_checks(
            read_clean_users(spark, sample_dir), SILVER_CHECKS[silver.USERS]
        )
    )
    assert key_scan == {"id_usuario"} and len(row_scan) == 9


def capture_query_plans(spark, query_name, data_dir, monkeypatch):
    """Run a query and return the concatenated physical plans of all DataFrames it writes, collects or returns."""
    df_class, collect_plans = type(spark.range(0)), []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collect_plans.append(get_physical_plan(df)) or original_collect(df),
    )
    with recorded_writes() as write_plans:
        result = discover_queries()[query_name](spark, data_dir)
    return "".join([*write_plans[spark], *collect_plans, get_physical_plan(result)])


@pytest.mark.parametrize(
    "name, scans",
    [
        ("kpi_income_at_purchase", 1),
        ("dq_quarantine_transactions", 2),
        ("transaction_anomaly_scores", 3),
        ("review_turnaround", 1),
    ],
)
def test_transaction_scan_and_wide_shuffle_counts(
    spark, sample_dir, no_broadcast, monkeypatch, name, scans
):
    plans = capture_query_plans(spark, name, sample_dir, monkeypatch)
    assert len(re.findall(r"Location: .*raw_transactions", plans)) == scans
    wide_shuffles = re.findall(r"\) Exchange\nInput .*product_name", plans)
    assert len(wide_shuffles) == (name == "dq_quarantine_transactions")


def test_offers_do_not_broadcast_user_or_merchant_tables(spark, messy_dir, monkeypatch):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        monkeypatch.setattr(
            skew, "fits_broadcast", lambda df: "purchases" not in df.columns
        )
        plans = capture_query_plans(
            spark, "merchant_offer_targeting", messy_dir, monkeypatch
        )
    assert not re.search(
        r"\) BroadcastExchange\nInput .*(user_id|merchant_name)", plans
    )


def test_repeated_lookups_on_large_input_do_not_broadcast(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 50)
    lookup = spark.range(40).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        with skew.repeated_lookups(df, ["key"]) as join_lookup:
            assert "Broadcast" not in get_physical_plan(join_lookup(lookup))
            assert_same_rows(join_lookup(lookup), df.join(lookup, "key"))


def assert_partitions_scale_with_rows(spark, query_name, data_dir, monkeypatch):
    """Assert that a low ROWS_PER_TASK gives correct results with more user_id partitions than the session default.

    Return the input columns of each repartition by user_id.
    """
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", read_clean_transactions(spark, data_dir).count() // 30
    )
    query = discover_queries()[query_name]
    with recorded_writes() as write_plans:
        result = query(spark, data_dir)
    plans = "".join(
        [
            *(plan for session_plans in write_plans.values() for plan in session_plans),
            get_physical_plan(result),
        ]
    )
    assert_same_rows(result, run_sql(get_sql_definition(query), data_dir))
    shuffles = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(user_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        plans,
    )
    assert shuffles and all(
        20 <= int(num_partitions) <= 32 for _, num_partitions in shuffles
    )
    return [columns for columns, _ in shuffles]


def test_velocity_alerts_partitions_scale_with_row_count(spark, messy_dir, monkeypatch):
    assert_partitions_scale_with_rows(spark, "velocity_alerts", messy_dir, monkeypatch)


def test_risk_dashboard_partitions_scale_with_row_count(spark, messy_dir, monkeypatch):
    shuffle_inputs = assert_partitions_scale_with_rows(
        spark, "risk_dashboard", messy_dir, monkeypatch
    )
    assert ["signals" in columns for columns in shuffle_inputs] == [False, True]


def test_segment_cube_partitions_scale_with_row_count(spark, messy_dir, monkeypatch):
    (shuffle_input,) = assert_partitions_scale_with_rows(
        spark, "kpi_segment_cube", messy_dir, monkeypatch
    )
    assert "merchant_name" not in shuffle_input


def test_anomaly_scoring_shuffles_transactions_without_baselines_or_features(
    spark, messy_dir, no_broadcast
):
    plan = get_physical_plan(
        discover_queries()["transaction_anomaly_scores"](spark, messy_dir)
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*transaction_id.*)", plan)
    assert len(shuffle_inputs) == 2 and not re.search(
        r"\b(user|merchant|size|rate|day_part)#", "".join(shuffle_inputs)
    )


def test_quarantine_joins_and_writes_without_sorting(
    spark, messy_dir, no_broadcast, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    max_writers = {}

    def record_max_writers(writer, path, **options):
        max_writers[options.get("partitionBy")] = int(spark.conf.get(conf_key))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_max_writers)
    assert not re.search(
        r"\) Sort\b",
        capture_query_plans(
            spark, "dq_quarantine_transactions", messy_dir, monkeypatch
        ),
    )
    assert max_writers["accepted"] > 2 and spark.conf.get(conf_key, None) is None


def test_sessionization_partitions_scale_with_row_count(spark, messy_dir, monkeypatch):
    assert_partitions_scale_with_rows(
        spark, "stream_user_sessions", messy_dir, monkeypatch
    )
