"""Drift detection for transaction amounts using the population stability index (PSI)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import month_index, truncate_to_month
from centavo.operators.ranks import quantile_bucket

# Inclusive upper bound of each bin. An overflow bin holds amounts above the last edge.
BIN_EDGES = (0, 10, 25, 50, 100, 500)
DRIFT_THRESHOLD = 0.2


def amount_drift(
    transactions: DataFrame,
    edges: tuple[int, ...] = BIN_EDGES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the month-over-month PSI of amounts for each category, and flag drift above ``threshold``."""
    bins = range(len(edges) + 1)
    bin_index = (
        quantile_bucket(F.col("product_amount"), [F.lit(edge) for edge in edges]) - 1
    )
    prev_month_window = (
        Window.partitionBy("product_category")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )

    def smoothed_share(period: str, index: int) -> Column:
        # Add-one (Laplace) smoothing keeps the logarithm finite for empty bins.
        return (F.col(f"{period}.bin_rows")[index] + 1) / (
            F.col(f"{period}.rows") + len(bins)
        )

    shares = [
        (smoothed_share("current", index), smoothed_share("previous", index))
        for index in bins
    ]
    histogram = F.struct(
        F.count("*").alias("rows"),
        F.array(*(F.count_if(F.col("bin") == index) for index in bins)).alias(
            "bin_rows"
        ),
    )
    return (
        transactions.dropna(subset=["transaction_date", "product_amount"])
        .withColumn("bin", bin_index)
        .groupBy(
            "product_category",
            truncate_to_month("transaction_date").alias("month_start"),
        )
        .agg(histogram.alias("current"))
        .withColumn("previous", F.first("current").over(prev_month_window))
        .where(F.col("previous").isNotNull())
        .select(
            "product_category",
            "month_start",
            F.col("current.rows").alias("row_count"),
            F.col("previous.rows").alias("previous_row_count"),
            sum((curr - prev) * F.ln(curr / prev) for curr, prev in shares).alias(
                "stability_index"
            ),
        )
        .withColumn("drifted", F.col("stability_index") > threshold)
    )
