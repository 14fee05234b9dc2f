"""Behavioural segmentation of buyers."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import log_magnitude
from centavo.reports.customers import buyer_activity
from centavo.sources.scratch import materialize

SEGMENTS = 5
MEASURES = ("recency_days", "transactions", "tpv", "cashback")


def segment_customers(
    transactions: DataFrame, as_of: date, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised recency, frequency, spend and cashback.

    Segments are numbered from 0 in ascending order of spend, so that segment IDs are comparable between runs.
    """
    buyers = materialize(buyer_activity(transactions, as_of))
    log_features = F.array(
        *(log_magnitude(F.greatest(name, F.lit(0))) for name in MEASURES)
    )
    # MLlib's k-means needs at least two distinct points.
    if not buyers.select(F.min(log_features) < F.max(log_features)).first()[0]:
        return buyers.withColumn("segment", F.lit(0))

    features_df = buyers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(features_df)
    scaled_df = scaler.transform(features_df)
    model = KMeans(k=num_segments, maxIter=60, tol=0.01, seed=0).fit(scaled_df)

    spend_keys = [
        (centre[MEASURES.index("tpv")], cluster)
        for cluster, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit([sorted(spend_keys).index(key) for key in spend_keys])
    return model.transform(scaled_df).select(
        *buyers.columns, segment_ids[F.col("prediction")].alias("segment")
    )
