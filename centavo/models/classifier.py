"""Binary classifier shared by fraud scoring and churn prediction."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHED_FEATURES = 4096
MAX_ITERATIONS = 25
# L2 regularization is equivalent to about this many examples, so its effect decreases as the training set grows.
PRIOR_STRENGTH = 10.0


def with_probability(
    df: DataFrame,
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on ``labelled_df`` and add the probability that ``label_col`` is true to ``df``.

    Features are hashed: numeric columns use their value, strings are categorical, and nulls and unseen categories are
    ignored. If the training data doesn't contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    positives, count = labelled_df.agg(F.count_if(label_col), F.count("*")).first()
    if positives in (0, count):
        return df.withColumn(output_col, F.lit((positives + 1) / (count + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    train_df = hasher.transform(labelled_df).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=PRIOR_STRENGTH / count, tol=1e-4
    ).fit(train_df)
    return model.transform(hasher.transform(df)).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
