"""Estimation of the incremental volume caused by cashback.

A comparison across users would mostly show that big spenders collect more cashback, so this model uses within-user
variation. It measures whether a user spends more in a category, in the same or the next month, when their cashback
rate is higher than usual for that user and month. The rate deviation is an instrumental variable for the cashback
paid, which gives the incremental volume per unit of cashback.

The estimate is observational, not experimental. It assumes that a user's rate deviations are not themselves
a response to what that user was about to spend.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import month_index
from centavo.functions.money import is_purchase, zero_if_null, safe_divide
from centavo.operators.skew import null_safe_lookup_join
from centavo.plans.silver import deduplicate_users
from centavo.sources.scratch import materialize

SEGMENT = ("product_category", "income_range")
# A recommendation requires at least this many users and a 95% confidence interval that excludes break-even.
MIN_USERS = 30
CONFIDENCE_Z_SCORE = 1.96


def estimate_cashback_uplift(
    transactions: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Estimate incremental volume per unit of cashback, and whether fees cover the cost, by category and income range.

    ``volume_per_cashback`` covers the same and the next month, and its ``standard_error`` is clustered by user.
    ``break_even`` is the volume at which the fees earned equal the cashback. The ``recommendation`` is 'cut', 'keep'
    or 'unclear'.

    Every segment with a purchase is returned. ``users`` and ``user_months`` count only observations usable for a
    within-user comparison. If there are none, the estimates are null and the recommendation is 'unclear'.
    """

    def deviation_weighted_sum(outcome: Column) -> Column:
        return F.sum(F.col("swing") * outcome)

    per_user = (
        _monthly_rate_deviations(transactions, as_of)
        .groupBy("user_id", "product_category")
        .agg(
            F.count("swing").alias("months"),
            F.sum("volume").alias("volume"),
            F.sum("fees").alias("fees"),
            deviation_weighted_sum(F.col("cashback")).alias("cost"),
            deviation_weighted_sum(F.col("next_volume")).alias("later_gain"),
            deviation_weighted_sum(F.col("volume") + F.col("next_volume")).alias(
                "gain"
            ),
        )
        .join(deduplicate_users(users, "income_range"), "user_id", "left")
    )

    gain = F.col("gain")
    cost = F.col("cost")
    user_count = F.count_if(F.col("months") > 0)
    # If rates never varied, the summed cost is floating-point noise and the effect can't be estimated.
    total_cost = F.when(F.sum(cost) > 1e-9 * F.sum("volume"), F.sum(cost))
    effect = F.sum(gain) / total_cost
    squared_residuals = (
        F.sum(gain * gain)
        - 2 * effect * F.sum(gain * cost)
        + effect * effect * F.sum(cost * cost)
    )
    standard_error = (
        F.sqrt(F.abs(squared_residuals) * safe_divide(user_count, user_count - 1))
        / total_cost
    )
    estimates = per_user.groupBy(*SEGMENT).agg(
        user_count.alias("users"),
        F.sum("months").alias("user_months"),
        effect.alias("volume_per_cashback"),
        (F.sum("later_gain") / total_cost).alias("of_which_next_month"),
        standard_error.alias("standard_error"),
        F.when(F.sum("fees") > 0, safe_divide(F.sum("volume"), F.sum("fees"))).alias(
            "break_even"
        ),
    )

    surplus = F.col("volume_per_cashback") - F.col("break_even")
    is_significant = (F.col("users") >= MIN_USERS) & (
        F.abs(surplus) > CONFIDENCE_Z_SCORE * F.col("standard_error")
    )
    return estimates.withColumn(
        "recommendation",
        F.when(is_significant, F.when(surplus < 0, "cut").otherwise("keep")).otherwise(
            "unclear"
        ),
    )


def _monthly_rate_deviations(transactions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate purchases by user, category and month, adding ``next_volume`` and the rate deviation (``swing``).

    ``swing`` is null unless the row has a user ID, a rate and a complete following month, and the user has another
    such month in the category to compare with.
    """
    first_incomplete_month = (as_of + timedelta(days=1)).replace(day=1)
    amount = F.col("product_amount")
    rate = F.col("rate")
    monthly_stats = materialize(
        transactions.where(is_purchase())
        .groupBy(
            "user_id",
            "product_category",
            month_index("transaction_date").alias("month"),
        )
        .agg(
            F.sum(amount).cast("double").alias("volume"),
            zero_if_null(F.sum("transaction_fee")).cast("double").alias("fees"),
            zero_if_null(F.sum("cashback")).cast("double").alias("cashback"),
            # Exclude rates outside 0 to 100%, which are booking errors.
            F.avg(
                F.when(
                    F.col("cashback").between(0, amount),
                    safe_divide("cashback", amount),
                )
            ).alias("rate"),
        )
    )
    avg_rates = materialize(
        monthly_stats.groupBy("product_category", "month").agg(
            F.avg(rate).alias("going_rate")
        )
    )
    window = Window.partitionBy("user_id", "product_category")
    is_eligible = F.col("user_id").isNotNull() & (
        F.col("month") + 1 < month_index(F.lit(first_incomplete_month))
    )
    excess_rate = F.when(is_eligible, rate - F.col("going_rate"))
    return (
        null_safe_lookup_join(
            monthly_stats, avg_rates, ["product_category", "month"], "inner"
        )
        .withColumn(
            "next_volume",
            zero_if_null(
                F.first("volume").over(window.orderBy("month").rangeBetween(1, 1))
            ),
        )
        .withColumn(
            "swing",
            F.when(
                F.count(excess_rate).over(window) > 1,
                excess_rate - F.avg(excess_rate).over(window),
            ),
        )
    )
