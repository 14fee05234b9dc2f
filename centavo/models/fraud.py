"""Fraud scoring for new transactions, trained on earlier analyst verdicts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day, seconds_between
from centavo.functions.money import log_magnitude
from centavo.models.classifier import with_probability
from centavo.operators.skew import lookup_join
from centavo.operators.timelines import Nearest, Sum, Timeline
from centavo.operators.unions import union_all
from centavo.risk.fraud import latest_verdicts
from centavo.sources.scratch import materialize

SHOWN_COLUMNS = ("transaction_id", "user_id", "transaction_date", "product_amount")
_TEXT_COLUMNS = ("product_category", "payment_method", "status")


def score_fraud(transactions: DataFrame, reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``fraud_score`` from 0 to 1 for each transaction on or after ``cutoff``, trained on earlier verdicts.

    Features are point-in-time correct: they use only the transaction and its payer's strictly earlier transactions.
    Analysts review suspicious payments more often, so the score ranks well but overstates the true probability.
    """
    is_new = F.col("transaction_date") >= start_of_day(cutoff)
    payments = transactions.select(*SHOWN_COLUMNS, *_TEXT_COLUMNS)
    verdicts_at_cutoff = latest_verdicts(
        reviews.where(F.col("reviewed_at") < start_of_day(cutoff))
    )
    labelled = lookup_join(
        payments.where(~is_new), verdicts_at_cutoff, ["transaction_id"], "inner"
    )
    examples = union_all([payments.where(is_new), materialize(labelled)])

    features = _build_features()
    features_df = materialize(
        _with_payer_history(examples, transactions)
        .withColumns(features)
        .drop(*_TEXT_COLUMNS)
    )
    scoring_df = features_df.where(is_new)
    training_df = features_df.where(~is_new)
    scored = with_probability(
        scoring_df, training_df, list(features), "is_fraud", "fraud_score"
    )
    return scored.select(*SHOWN_COLUMNS, "fraud_score")


def _with_payer_history(examples: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the count, total absolute amount and latest date of the payer's earlier transactions to each example."""
    history = transactions.dropna(subset=["user_id", "transaction_date"]).select(
        "user_id",
        "transaction_date",
        F.lit(1).alias("past_row"),
        F.abs("product_amount").alias("past_amount"),
    )
    # On timestamp ties, sort the example first so that its history excludes itself and its duplicates.
    is_history = F.col("past_row").isNotNull()
    return (
        Timeline(["user_id"], ["transaction_date", is_history])
        .look_back(
            union_all([examples, history]),
            earlier_rows=Sum(F.col("past_row")),
            earlier_amounts=Sum(F.col("past_amount")),
            previous_date=Nearest(F.when(is_history, F.col("transaction_date"))),
        )
        .where(~is_history)
        .drop("past_row", "past_amount")
    )


def _build_features() -> dict[str, Column]:
    log_amount = log_magnitude("product_amount")
    log_gap_seconds = log_magnitude(
        seconds_between("previous_date", "transaction_date")
    )
    log_avg_amount = log_magnitude(F.try_divide("earlier_amounts", "earlier_rows"))
    return {
        "amount": log_amount,
        "amount_above_usual": F.greatest(log_amount - log_avg_amount, F.lit(0.0)),
        "experience": log_magnitude("earlier_rows"),
        # Risk isn't monotonic in these two features, so bin them to give each bin its own weight.
        "pause_band": F.coalesce(
            F.floor(log_gap_seconds / 2).cast("string"), F.lit("first")
        ),
        "time_of_day": F.floor(F.hour("transaction_date") / 3).cast("string"),
        "category": F.trim("product_category"),
        "method": F.trim("payment_method"),
        "outcome": F.trim("status"),
    }
