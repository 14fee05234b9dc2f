"""Outstanding loyalty points liability by expiry month."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day, month_index, truncate_to_month
from centavo.functions.money import sum_counts, zero_if_null
from centavo.operators.timelines import Sum, Timeline

VALID_MONTHS = 12

_MONTHLY_METRICS = (
    "granted",
    "debited",
    "lowest",
    "granted_through",
    "expired_through",
)


def points_liability(
    transactions: DataFrame,
    redemptions: DataFrame,
    as_of: date,
    valid_months: int = VALID_MONTHS,
) -> DataFrame:
    """Count granted, spent, expired and outstanding points, and users with unspent points, by ``expiry_month``.

    Points expire at the end of the month ``valid_months`` after their grant. Redemptions and negative points
    consume the oldest valid points first (FIFO). Any debit in excess of the valid balance is ignored.

    Each user's points are treated as a sequence in grant order. A cumulative offset, ``used_up``, tracks how many
    have been spent or have expired. Carrying it from month to month determines the unspent part of every grant.
    """
    cumulative_granted = F.col("granted_through")
    consumed_offset = F.col("used_up")
    user_window = Window.partitionBy("user_id").orderBy(month_index("month"))
    validity_window = user_window.rangeBetween(0, valid_months)
    expired_window = user_window.rangeBetween(
        Window.unboundedPreceding, -valid_months - 1
    )

    def append_consumed_offset(acc: Column, month: Column) -> Column:
        opening_offset = F.greatest(
            F.try_element_at(acc, F.lit(-1)), month["expired_through"]
        )
        opening_balance = month["granted_through"] - month["granted"] - opening_offset
        shortfall = F.greatest(-(opening_balance + month["lowest"]), F.lit(0))
        return F.array_append(acc, opening_offset + month["debited"] - shortfall)

    unspent = F.least(
        F.greatest(
            cumulative_granted - F.max(consumed_offset).over(validity_window), F.lit(0)
        ),
        "granted",
    )
    has_expired = F.last_day("expiry_month") < F.lit(as_of)
    return (
        _monthly_movements(transactions, redemptions, as_of)
        .withColumn("granted_through", F.sum("granted").over(user_window))
        .withColumn(
            "expired_through", zero_if_null(F.sum("granted").over(expired_window))
        )
        .groupBy("user_id")
        # The collected list has at most one entry per month, regardless of the user's row count.
        .agg(
            F.sort_array(F.collect_list(F.struct("month", *_MONTHLY_METRICS))).alias(
                "months"
            )
        )
        .withColumn(
            "used_up",
            F.aggregate(
                "months", F.array().cast("array<bigint>"), append_consumed_offset
            ),
        )
        .select("user_id", F.inline(F.arrays_zip("months", "used_up")))
        .select("user_id", "months.*", consumed_offset)
        .select(
            F.add_months("month", valid_months).alias("expiry_month"),
            "granted",
            unspent.alias("unspent"),
        )
        .where(F.col("granted") > 0)
        .groupBy("expiry_month")
        .agg(
            F.sum("granted").alias("granted_points"),
            F.sum(F.col("granted") - F.col("unspent")).alias("spent_points"),
            sum_counts(F.when(has_expired, F.col("unspent"))).alias("expired_points"),
            sum_counts(F.when(~has_expired, F.col("unspent"))).alias(
                "outstanding_points"
            ),
            F.count_if(F.col("unspent") > 0).alias("holders"),
        )
    )


def _monthly_movements(
    transactions: DataFrame, redemptions: DataFrame, as_of: date
) -> DataFrame:
    """Return points ``granted`` and ``debited`` per user and month, and the ``lowest`` running total in the month."""
    points = F.col("points")
    valid_redemptions = (
        redemptions.where(points > 0)
        .select("redemption_id", "user_id", "redeemed_at", points)
        .distinct()
    )
    movements = (
        transactions.select("user_id", "transaction_date", "loyalty_points")
        .toDF("user_id", "moment", "points")
        .union(valid_redemptions.select("user_id", "redeemed_at", -points))
        .where(
            F.col("user_id").isNotNull()
            & (F.col("moment") < start_of_day(as_of + timedelta(days=1)))
            & (points != 0)
        )
        .withColumn("month", truncate_to_month("moment"))
    )
    return (
        Timeline(["user_id", "month"], ["moment", -points])
        .look_back(movements, earlier=Sum(points))
        .groupBy("user_id", "month")
        .agg(
            sum_counts(F.when(points > 0, points)).alias("granted"),
            sum_counts(F.when(points < 0, -points)).alias("debited"),
            F.min(F.col("earlier") + points).alias("lowest"),
        )
    )
