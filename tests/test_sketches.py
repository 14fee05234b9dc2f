"""Tests that approximate results stay within their error bounds relative to the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from centavo.operators.sampling import stratified_sample
from centavo.plans.inputs import read_clean_transactions
from centavo.sketches import profiles, queries
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def transactions(spark, data_dir):
    return read_clean_transactions(spark, data_dir).toArrow().to_pylist()


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_users(spark, data_dir, transactions):
    active_users = defaultdict(set)
    for row in transactions:
        if (
            row["user_id"] is not None
            and row["transaction_date"]
            and (row["product_amount"] or 0) > 0
        ):
            day = row["transaction_date"].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                active_users[row["product_category"], *period].add(row["user_id"])
    estimates = collect_sorted_rows(queries.approx_active_users(spark, data_dir))
    assert len(estimates) == len(active_users)
    assert all(
        row[3] >= 1 and is_close_count(row[3], len(active_users.pop(row[:3])))
        for row in estimates
    )


def test_amount_percentiles(spark, data_dir, transactions):
    amounts = defaultdict(list)
    for row in transactions:
        if row["product_amount"] is not None:
            amounts[row["product_category"], row["payment_method"]].append(
                row["product_amount"]
            )
    estimates = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(amounts)
    for category, method, percentile, count, amount in estimates:
        values = sorted(amounts[category, method])
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters(spark, data_dir, transactions):
    columns = ("user_id", "merchant_name", "product_name")
    row_count = len(transactions)
    exact_counts = Counter(
        (name, str(row[name]))
        for row in transactions
        for name in columns
        if row[name] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimates.keys()
    for value, count in estimates.items():
        assert (
            exact_counts[value] >= 0.004 * row_count
            and abs(count - exact_counts[value]) <= row_count / 1000
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    slot = F.col("id") % 1000
    value = (
        F.when(slot < 5, -1)
        .when(F.col("id") % 4000 == 5, F.col("id"))
        .when(slot < 9, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000, numPartitions=3).select(value.alias("value"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(profiles.heavy_hitters(df, ["value"])) == [
            ("value", "-1", pytest.approx(2000, abs=200))
        ]


def test_column_profile(spark, data_dir):
    profile_rows = collect_sorted_rows(queries.approx_column_profile(spark, data_dir))
    assert len(profile_rows) == 24
    for table, column, *exact_stats, approx_distinct in profile_rows:
        values = pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()
        lengths = [len(value) for value in values if isinstance(value, str)]
        string_stats = [lengths.count(0), max(lengths)] if lengths else [None, None]
        assert exact_stats == [len(values), values.count(None), *string_stats]
        assert is_close_count(approx_distinct, len(set(values) - {None}))


def test_audit_sample_is_deterministic_and_representative(spark, data_dir):
    population_df = read_clean_transactions(spark, data_dir).select(
        *queries.AUDIT_COLUMNS
    )
    sample_df = queries.audit_sample(spark, data_dir)
    assert_same_rows(
        sample_df,
        stratified_sample(population_df.repartition(5), ["product_category"], 200),
    )

    population_rows = collect_sorted_rows(population_df)
    sample_rows = collect_sorted_rows(sample_df)
    assert not Counter(row[:-1] for row in sample_rows) - Counter(population_rows)
    for category, size in Counter(row[0] for row in population_rows).items():
        stratum, sample = (
            [row for row in rows if row[0] == category]
            for rows in (population_rows, sample_rows)
        )
        assert [row[-1] for row in sample] == [size / min(size, 200)] * min(size, 200)
        for column_index in (3, 4):
            values = sorted(
                row[column_index] for row in stratum if row[column_index] is not None
            )
            sampled = sorted(
                row[column_index] for row in sample if row[column_index] is not None
            )
            assert all(
                abs(
                    bisect_left(values, x) / size
                    - bisect_left(sampled, x) / len(sample)
                )
                <= 0.2
                for x in values
            )
