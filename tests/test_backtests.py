"""Tests for model backtests against hand-calculated values and row-level reference results."""

from datetime import date, timedelta

import pandas as pd
import pytest

from centavo.models import backtests, queries
from centavo.plans.inputs import read_clean_transactions
from centavo.risk.fraud import latest_verdicts
from centavo.sources.raw import read_raw
from tests.support import create_df, to_pandas, collect_sorted_rows


def assert_counts_by_band(report_df, scores, labels):
    bands = (
        (scores * backtests.SCORE_BANDS)
        .astype(int)
        .clip(upper=backtests.SCORE_BANDS - 1)
    )
    expected_counts = (
        labels.astype(bool).groupby(bands / backtests.SCORE_BANDS).agg(["size", "sum"])
    )
    assert [row[:3] for row in sorted(collect_sorted_rows(report_df))] == list(
        expected_counts.itertuples(name=None)
    )


def test_precision_and_recall_use_each_score_band_as_threshold(spark):
    cases = [
        (1.0, True),
        (0.75, True),
        (0.5, False),
        (0.6, True),
        (0.0, True),
        (0.2, False),
        (0.1, False),
    ]
    report_df = backtests.outcomes_by_score(
        spark.createDataFrame(cases, ["score", "hit"]), "score", "hit", bands=4
    )
    assert sorted(collect_sorted_rows(report_df)) == [
        pytest.approx((0.0, 3, 1, 0.1, 1 / 3, 4 / 7, 1.0)),
        pytest.approx((0.5, 2, 1, 0.55, 0.5, 0.75, 0.75)),
        pytest.approx((0.75, 2, 2, 0.875, 1.0, 1.0, 0.5)),
    ]


def test_fraud_backtest_counts_each_labeled_row_once(spark, messy_dir):
    final_verdicts = to_pandas(
        latest_verdicts(read_raw(spark, messy_dir, "fraud_reviews"))
    )
    labeled_scores = to_pandas(queries.fraud_scoring(spark, messy_dir)).merge(
        final_verdicts
    )
    assert_counts_by_band(
        queries.fraud_backtest(spark, messy_dir),
        labeled_scores.fraud_score,
        labeled_scores.is_fraud,
    )


def test_churn_backtest_counts_each_user_once(spark, messy_dir):
    cutoff = pd.Timestamp(queries.TRAINING_CUTOFF)
    transactions = to_pandas(read_clean_transactions(spark, messy_dir))
    retained_user_ids = transactions[
        transactions.transaction_date.between(
            cutoff, cutoff + timedelta(days=60), "left"
        )
    ].user_id
    users = to_pandas(queries.churn_prediction(spark, messy_dir))
    churned = ~users.user_id.isin(retained_user_ids)
    assert_counts_by_band(
        queries.churn_backtest(spark, messy_dir), users.churn_probability, churned
    )


def test_forecast_backtest_treats_missing_days_as_zero(spark):
    rows = [
        {"transaction_date": day, "product_amount": "100"}
        for day in pd.date_range("2024-01-01", "2024-07-08")
    ]
    rows += [{"transaction_date": "2024-07-02", "product_amount": "30"}]
    rows += [
        {
            "transaction_date": "2024-07-02",
            "product_amount": "5",
            "product_category": "NEVER SEEN BEFORE",
        }
    ]
    (row,) = backtests.forecast_backtest(
        create_df(spark, "raw_transactions", rows), date(2024, 7, 1), 10
    ).collect()
    assert row == (None, 830, pytest.approx(1000), pytest.approx(230), 230)
