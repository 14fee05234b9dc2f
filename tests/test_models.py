"""Test the models on holdout data and edge cases."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day
from centavo.models import (
    anomalies,
    categories,
    churn,
    forecast,
    fraud,
    offers,
    queries,
    segments,
    uplift,
)
from centavo.models.customer_value import forecast_customer_value
from centavo.plans import silver
from centavo.plans.inputs import read_clean_transactions, read_clean_users
from centavo.risk.fraud import latest_verdicts
from centavo.settings import AS_OF
from centavo.sources.raw import read_raw
from tests.support import (
    CLEAN_PAYMENT,
    CLEAN_USER,
    assert_same_rows,
    create_df,
    to_pandas,
)

CUTOFF = pd.Timestamp(queries.TRAINING_CUTOFF)
NULL_PLACEHOLDER = "(null)"


def compute_auc(scores, labels):
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    labels = np.asarray(labels, dtype=bool)
    return (
        pd.Series(scores).rank().to_numpy()[labels].mean() - (labels.sum() + 1) / 2
    ) / (~labels).sum()


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return to_pandas(read_clean_transactions(spark, sample_dir)).astype(
        {"product_amount": float}
    )


@pytest.fixture(scope="module")
def final_verdicts(spark, sample_dir):
    return to_pandas(latest_verdicts(read_raw(spark, sample_dir, "fraud_reviews")))


def before(transactions, cutoff):
    return transactions.where(F.col("transaction_date") < start_of_day(cutoff))


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, sample_dir, final_verdicts):
    labeled = to_pandas(queries.fraud_scoring(spark, sample_dir)).merge(final_verdicts)
    assert (
        len(labeled) >= 200
        and compute_auc(labeled.fraud_score, labeled.is_fraud) >= 0.8
    )


def test_fraud_scores_cover_all_holdout_rows_without_label_leakage(
    spark, messy_dir, no_broadcast
):
    transactions = read_clean_transactions(spark, messy_dir)
    reviews = read_raw(spark, messy_dir, "fraud_reviews")
    cutoff = start_of_day(queries.FRAUD_CUTOFF)
    scored = fraud.score_fraud(transactions, reviews, queries.FRAUD_CUTOFF)
    passthrough = scored.drop("fraud_score")
    assert_same_rows(
        passthrough,
        transactions.where(F.col("transaction_date") >= cutoff).select(
            *passthrough.columns
        ),
    )
    assert to_pandas(scored).fraud_score.between(0, 1).all()
    training_reviews = reviews.where(F.col("reviewed_at") < cutoff)
    assert_same_rows(
        scored, fraud.score_fraud(transactions, training_reviews, queries.FRAUD_CUTOFF)
    )


def test_fraud_scores_default_to_half_without_labels(spark):
    transactions = create_df(
        spark, "raw_transactions", [CLEAN_PAYMENT, {"transaction_date": "2024-02-02"}]
    )
    scored = fraud.score_fraud(
        transactions, create_df(spark, "fraud_reviews", []), date(2024, 1, 1)
    )
    assert [row.fraud_score for row in scored.collect()] == [0.5, 0.5]


def test_churn_probabilities_meet_auc_threshold_and_match_churn_rate(
    spark, sample_dir, sample
):
    predicted = to_pandas(queries.churn_prediction(spark, sample_dir))
    retained_ids = sample[
        sample.transaction_date.between(CUTOFF, CUTOFF + pd.Timedelta(days=60), "left")
    ].user_id
    churned = ~predicted.user_id.isin(retained_ids)
    assert compute_auc(predicted.churn_probability, churned) >= 0.8
    assert predicted.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.05)
    last_seen = (
        sample[sample.transaction_date < CUTOFF]
        .groupby("user_id")
        .transaction_date.max()
    )
    assert (
        predicted.set_index("user_id").last_transaction_date.to_dict()
        == last_seen.to_dict()
    )


@pytest.mark.parametrize(
    "model",
    [
        churn.churn_probabilities,
        forecast.forecast_volume,
        offers.merchant_offers,
        forecast_customer_value,
    ],
)
def test_models_ignore_rows_on_or_after_cutoff(spark, messy_dir, model):
    transactions = read_clean_transactions(spark, messy_dir)
    cutoff = queries.TRAINING_CUTOFF
    assert_same_rows(
        model(transactions, cutoff), model(before(transactions, cutoff), cutoff)
    )


def test_segments_are_compact_and_ordered_by_spend(spark, sample_dir):
    buyers = to_pandas(queries.customer_segments(spark, sample_dir))
    features = np.log1p(
        buyers[["recency_days", "transactions", "tpv", "cashback"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.tpv.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


def test_identical_buyers_share_a_segment(spark):
    transactions = create_df(
        spark,
        "raw_transactions",
        [CLEAN_PAYMENT | {"user_id": user_id} for user_id in range(3)],
    )
    assert [
        row.segment for row in segments.segment_customers(transactions, AS_OF).collect()
    ] == [0, 0, 0]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, sample):
    predicted = to_pandas(queries.tpv_forecast(spark, sample_dir)).fillna(
        {"product_category": NULL_PLACEHOLDER}
    )
    predicted = predicted.pivot(
        index="forecast_date", columns="product_category", values="forecast_tpv"
    )
    group_keys = [
        sample.transaction_date.dt.normalize(),
        sample.product_category.fillna(NULL_PLACEHOLDER),
    ]
    actual = (
        sample.groupby(group_keys)
        .product_amount.sum()
        .unstack()
        .asfreq("D")
        .fillna(0)[predicted.columns]
        .to_numpy()
    )
    baseline = np.tile(actual[-35:-28], (4, 1))
    assert (
        np.abs(actual[-28:] - predicted.to_numpy()).sum()
        <= 0.9 * np.abs(actual[-28:] - baseline).sum()
    )


def test_forecast_captures_weekly_seasonality_and_is_non_negative(spark):
    days = pd.date_range("2024-01-01", "2024-06-30")
    rows = [
        {
            "transaction_date": day,
            "product_amount": "300" if day.weekday() == 4 else "100",
        }
        for day in days
    ]
    rows += [
        {
            "transaction_date": day,
            "product_amount": "-0.01",
            "product_category": "REFUNDS",
        }
        for day in days
    ]
    predicted = forecast.forecast_volume(
        create_df(spark, "raw_transactions", rows), date(2024, 7, 1)
    ).collect()
    assert len(predicted) == 2 * 28
    for category, day, volume in predicted:
        assert volume == pytest.approx(
            0 if category else 300 if day.weekday() == 4 else 100, rel=0.01
        )


def test_forecast_uses_history_older_than_six_months(spark, sample_dir):
    transactions = read_clean_transactions(spark, sample_dir)
    amount = F.col("product_amount")
    is_old = F.col("transaction_date") < start_of_day(date(2024, 12, 1))
    scaled_history = transactions.withColumn(
        "product_amount", F.when(is_old, 3 * amount).otherwise(amount)
    )
    baseline_tpv, scaled_tpv = (
        forecast.forecast_volume(df, queries.FORECAST_START)
        .agg(F.sum("forecast_tpv"))
        .first()[0]
        for df in (transactions, scaled_history)
    )
    assert scaled_tpv != pytest.approx(baseline_tpv, rel=0.02)


def test_customer_value_forecast_beats_previous_twelve_weeks_baseline(
    spark, sample_dir, sample
):
    predicted = to_pandas(queries.customer_value_forecast(spark, sample_dir)).set_index(
        "user_id"
    )
    horizon = pd.Timedelta(weeks=12)

    def sum_by_user(start):
        period = sample[sample.transaction_date.between(start, start + horizon, "left")]
        amounts = period[["product_amount", "transaction_fee", "cashback"]].astype(
            float
        )
        return (
            amounts.groupby(period.user_id)
            .sum()
            .reindex(predicted.index)
            .fillna(0)
            .to_numpy()
        )

    estimates = predicted.iloc[:, :3].to_numpy()
    actual = sum_by_user(CUTOFF)
    baseline = sum_by_user(CUTOFF - horizon)
    assert set(predicted.index) == set(
        sample[sample.transaction_date < CUTOFF].user_id.dropna()
    )
    assert (
        np.abs(estimates - actual).sum(axis=0)
        <= 0.9 * np.abs(baseline - actual).sum(axis=0)
    ).all()
    assert estimates.sum(axis=0) == pytest.approx(actual.sum(axis=0), rel=0.25)
    assert predicted.expected_net_revenue.to_numpy() == pytest.approx(
        estimates[:, 1] - estimates[:, 2]
    )


def test_customer_value_is_zero_for_single_transaction_with_null_amounts(spark):
    transactions = create_df(
        spark,
        "raw_transactions",
        [{"user_id": 1, "transaction_date": "2025-05-31 23:59"}],
    )
    assert forecast_customer_value(transactions, queries.TRAINING_CUTOFF).collect() == [
        (1, 0, 0, 0, 0)
    ]


def test_offers_rank_top_unvisited_merchants_for_each_user(spark, data_dir):
    purchases = before(
        read_clean_transactions(spark, data_dir), queries.TRAINING_CUTOFF
    ).where("product_amount > 0")
    visits = (
        to_pandas(purchases)[["user_id", "merchant_name"]].dropna().drop_duplicates()
    )
    offered = to_pandas(queries.merchant_offer_targeting(spark, data_dir)).sort_values(
        ["user_id", "offer_rank"]
    )
    expected_counts = (
        visits.merchant_name.nunique() - visits.groupby("user_id").size()
    ).clip(upper=5)
    assert (
        offered.groupby("user_id").merchant_name.nunique().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    assert (
        offered.merge(visits).empty
        and offered.merchant_name.isin(visits.merchant_name).all()
    )
    assert (offered.offer_rank == offered.groupby("user_id").cumcount() + 1).all()
    assert (
        np.isfinite(offered.score).all()
        and not (offered.groupby("user_id").score.diff() > 0).any()
    )


def test_offers_beat_popularity_baseline(spark, sample_dir, sample):
    purchases = sample[sample.product_amount > 0].dropna(
        subset=["user_id", "merchant_name", "transaction_date"]
    )
    is_holdout = purchases.transaction_date >= CUTOFF
    train, holdout = (
        purchases[mask][["user_id", "merchant_name"]].drop_duplicates()
        for mask in (~is_holdout, is_holdout)
    )
    popular = (
        train.merchant_name.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = train.groupby("user_id").merchant_name.apply(
        lambda visited: list(popular[~popular.isin(visited)][:5])
    )
    hits = to_pandas(queries.merchant_offer_targeting(spark, sample_dir)).merge(holdout)
    assert len(hits) > 1.2 * len(baseline.explode().reset_index().merge(holdout))


def test_category_imputation_is_accurate_on_holdout(spark, sample_dir, sample):
    predicted = to_pandas(queries.category_imputation(spark, sample_dir))
    imputed = sample[
        ~((sample.transaction_date < CUTOFF) & sample.product_category.notna())
    ].merge(predicted)
    holdout = imputed[
        (imputed.transaction_date >= CUTOFF) & imputed.product_category.notna()
    ]
    assert (
        len(imputed) == predicted.transactions.sum()
        and predicted.confidence.between(0, 1).all()
    )
    assert (holdout.predicted_category == holdout.product_category).mean() >= 0.95


def test_unseen_and_null_names_fall_back_to_most_common_category(spark):
    labeled_names = [("PÃO DOCE", "MERCADO")] * 5 + [("BOLA AZUL", "JOGOS")] * 3
    rows = [
        CLEAN_PAYMENT | {"product_name": name, "product_category": category}
        for name, category in labeled_names
    ]
    rows += [
        {"product_name": name, "product_category": "NEVER LEARNED"}
        for name in ("BOLA VERDE", "XÍCARA", None)
    ]
    transactions = create_df(spark, "raw_transactions", rows)

    def predict_categories(cutoff):
        predicted = categories.impute_categories(transactions, cutoff)
        return dict(predicted.select("product_name", "predicted_category").collect())

    assert predict_categories(AS_OF) == {
        "BOLA VERDE": "JOGOS",
        "XÍCARA": "MERCADO",
        None: "MERCADO",
    }
    assert set(predict_categories(date(2020, 1, 1)).values()) == {None}


def test_uplift_distinguishes_causal_effect_from_confounding(spark):
    """High spenders get higher rates in both categories, but cashback adds volume (60 per unit) only in CAUSAL."""
    rng, rows = np.random.default_rng(0), []
    for user_id in range(150):
        baseline_spend = rng.uniform(50, 500)
        for category, effect in (("CAUSAL", 60), ("SPURIOUS", 0)):
            incremental_spend = 0
            for month in range(1, 13):
                rate = baseline_spend / 100_000 + rng.choice([0, 0.004])
                amount = baseline_spend * rng.uniform(0.9, 1.1) + incremental_spend
                incremental_spend = effect * rate * amount
                amounts = {
                    "product_amount": amount,
                    "transaction_fee": amount * 0.03,
                    "cashback": amount * rate,
                }
                row = {
                    "user_id": user_id,
                    "product_category": category,
                    "transaction_date": datetime(2024, month, 5),
                }
                rows.append(
                    row | {name: f"{value:.2f}" for name, value in amounts.items()}
                )
    users = silver.clean_users(create_df(spark, "raw_users", []), AS_OF)
    estimates = uplift.estimate_cashback_uplift(
        create_df(spark, "raw_transactions", rows), users, date(2024, 12, 31)
    )
    causal, spurious = estimates.orderBy("product_category").collect()
    assert (causal.volume_per_cashback, causal.recommendation) == (
        pytest.approx(60, rel=0.25),
        "keep",
    )
    assert (
        abs(spurious.volume_per_cashback) < 3 * spurious.standard_error
        and spurious.recommendation == "cut"
    )


def test_uplift_recommendation_is_unclear_with_insufficient_data(spark, data_dir):
    estimates = to_pandas(queries.cashback_uplift(spark, data_dir))
    sparse_segments = estimates[
        (estimates.users < uplift.MIN_USERS) | estimates.standard_error.isna()
    ]
    assert not estimates.duplicated(list(uplift.SEGMENT)).any()
    assert len(sparse_segments) and (sparse_segments.recommendation == "unclear").all()
    assert estimates[estimates.users == 0].volume_per_cashback.isna().all()


def test_uplift_returns_every_segment_with_a_purchase(spark, sample_dir):
    incomes = silver.deduplicate_users(
        read_clean_users(spark, sample_dir), "income_range"
    )
    purchases = (
        read_clean_transactions(spark, sample_dir)
        .where("product_amount > 0")
        .join(incomes, "user_id", "left")
    )
    actual = queries.cashback_uplift(spark, sample_dir).select(*uplift.SEGMENT)
    assert_same_rows(actual, purchases.select(*uplift.SEGMENT).distinct())


def test_anomaly_scores_cover_every_row(spark, messy_dir, no_broadcast):
    scored = queries.transaction_anomaly_scores(spark, messy_dir)
    columns = anomalies.SHOWN_COLUMNS
    assert_same_rows(
        scored.select(*columns),
        read_clean_transactions(spark, messy_dir).select(*columns),
    )
    assert to_pandas(scored).anomaly_score.between(0, 1).all()


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir, final_verdicts):
    labeled = to_pandas(queries.transaction_anomaly_scores(spark, sample_dir)).merge(
        final_verdicts
    )
    assert compute_auc(labeled.anomaly_score, labeled.is_fraud) >= 0.7


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    normal = CLEAN_PAYMENT | {"merchant_name": "LOJA"}
    injected = {
        "amount_for_user": {
            "product_amount": "9000",
            "cashback": "90",
            "merchant_name": None,
        },
        "cashback_for_merchant": {"cashback": "80"},
        "time_for_user": {"transaction_date": "2024-01-10 03:00"},
        "before_activation": {"transaction_date": "2023-12-10 12:00"},
    }
    transactions = create_df(
        spark,
        "raw_transactions",
        [normal] * 200 + [normal | overrides for overrides in injected.values()],
    )
    scored = anomalies.score_anomalies(
        transactions,
        silver.clean_users(create_df(spark, "raw_users", [CLEAN_USER]), AS_OF),
    )
    assert {
        row.main_reason for row in scored.orderBy(F.desc("anomaly_score")).take(4)
    } == injected.keys()
