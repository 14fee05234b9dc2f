"""Predict a transaction's category from its product and merchant names.

Each word of either name, and each full name, is a feature (the ``clue`` column). Training records each feature's most
frequent category and its reliability (smoothed precision). Prediction is a reliability-weighted vote over the features
of a name pair. The model is a table with one row per feature, so the vocabulary never has to fit on one machine.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day
from centavo.operators.skew import lookup_join
from centavo.sources.scratch import materialize

NAME_COLUMNS = ("product_name", "merchant_name")
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudo-count of misclassifications added to every feature, to avoid overconfidence in rare ones.
PRIOR_MISSES = 2


def impute_categories(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Train on the labelled rows before ``cutoff``, and predict a category for each name pair in all other rows.

    Names with no known features fall back to the most common category. ``confidence`` is the reliability of the
    predicted category's best feature, multiplied by that category's share of the vote.
    """
    label = F.when(
        F.col("transaction_date") < start_of_day(cutoff), F.col("product_category")
    )
    model = materialize(train_category_model(transactions.where(label.isNotNull())))
    return predict_categories(transactions.where(label.isNull()), model)


def train_category_model(labelled_df: DataFrame) -> DataFrame:
    """Return the most frequent ``category`` and its ``reliability`` for each feature in the labelled transactions."""
    # Individual names repeat far more often than name pairs, so pre-aggregate by name before tokenizing.
    name_counts = (
        _unpivot_names(labelled_df, "product_category")
        .groupBy("field", "name", "product_category")
        .agg(F.count("*").alias("rows"))
    )
    return (
        _explode_features(name_counts)
        .groupBy("clue", "product_category")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("clue")
        .agg(
            F.max_by("product_category", F.struct("rows", "product_category")).alias(
                "category"
            ),
            (F.max("rows") / (F.sum("rows") + PRIOR_MISSES)).alias("reliability"),
        )
    )


def predict_categories(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Return each distinct name pair with its ``transactions`` count, ``predicted_category`` and ``confidence``."""
    # A long name explodes into many features, so shuffle a surrogate key for the pair instead of its names.
    pairs = materialize(
        transactions.groupBy(*NAME_COLUMNS)
        .agg(F.count("*").alias("transactions"))
        .withColumn("pair", F.monotonically_increasing_id())
    )
    features = _explode_features(_unpivot_names(pairs, "pair")).select("pair", "clue")
    predictions = _aggregate_votes(lookup_join(features, model, ["clue"]))
    return pairs.join(predictions, "pair").select(
        *NAME_COLUMNS, "transactions", "predicted_category", "confidence"
    )


def _unpivot_names(df: DataFrame, id_col: str) -> DataFrame:
    """Unpivot names to ``field`` and ``name``. An extra empty name on every row learns the most common category."""
    return df.unpivot(
        id_col, [*NAME_COLUMNS, F.lit("").alias("anything")], "field", "name"
    )


def _explode_features(names: DataFrame) -> DataFrame:
    """Explode each name into one row per feature. ``clue`` hashes the field with either a word or the full name."""
    terms = F.array_union(
        F.regexp_extract_all("name", F.lit(WORD_PATTERN), 0), F.array("name")
    )
    return names.withColumn("part", F.explode(terms)).withColumn(
        "clue", F.xxhash64("field", "part")
    )


def _aggregate_votes(features: DataFrame) -> DataFrame:
    reliability = F.col("reliability")
    vote = F.col("vote")
    sort_key = F.struct(vote, "category")
    return (
        features.groupBy("pair", "category")
        .agg(
            F.sum(-F.log1p(-reliability)).alias("vote"),
            F.max(reliability).alias("reliability"),
        )
        .groupBy("pair")
        .agg(
            F.max_by("category", sort_key).alias("predicted_category"),
            F.coalesce(
                F.max_by(reliability * vote, sort_key) / F.sum(vote), F.lit(0.0)
            ).alias("confidence"),
        )
    )
