"""User activation, retention and churn. A user is active in a period if they have a transaction amount above 0 in it.

Transactions are reduced to one row per user and day or month before applying window functions, so window partition
size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, month_index, truncate_to_month
from centavo.functions.money import is_purchase, net_revenue_total, safe_divide, total
from centavo.operators.skew import lookup_join
from centavo.plans.silver import deduplicate_users

ROLLING_WINDOW_DAYS = (1, 7, 30)


def rolling_active_users(transactions: DataFrame) -> DataFrame:
    """Return exact 1-, 7- and 30-day rolling active user counts for each day with activity.

    Each active user-day emits +1, then -1 when the window expires or the user is next active, whichever comes first.
    A running sum of these deltas avoids a distinct count over thirty copies of every row.
    """
    day = F.col("activity_date")

    def build_event(event_date: Column, deltas: dict[int, int]) -> Column:
        delta_columns = (
            F.lit(deltas.get(days, 0)).alias(f"step_{days}")
            for days in ROLLING_WINDOW_DAYS
        )
        return F.struct(event_date.alias("activity_date"), *delta_columns)

    def count_active_users(days: int) -> Column:
        return (
            F.sum(F.sum(f"step_{days}"))
            .over(Window.orderBy(day))
            .alias(f"active_{days}d")
        )

    start_event = build_event(day, dict.fromkeys(ROLLING_WINDOW_DAYS, 1))
    end_events = [
        build_event(F.least(F.date_add(day, days), F.col("next_day")), {days: -1})
        for days in ROLLING_WINDOW_DAYS
    ]
    return (
        _active_periods(
            transactions, truncate_to_day("transaction_date").alias("activity_date")
        )
        .withColumn(
            "next_day", F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
        )
        .select(F.inline(F.array(start_event, *end_events)))
        .groupBy(day)
        .agg(*map(count_active_users, ROLLING_WINDOW_DAYS))
        .where(F.col("active_1d") > 0)
        .withColumn("stickiness", safe_divide("active_1d", "active_30d"))
    )


def monthly_user_flows(transactions: DataFrame) -> DataFrame:
    """Break down monthly active users into first-time, retained and returning, and count lapsed users."""
    month = F.col("month_start")
    previous_month = F.col("previous_month")
    month_window = Window.orderBy(month)
    monthly_counts = (
        _active_periods(
            transactions, truncate_to_month("transaction_date").alias("month_start")
        )
        .withColumn(
            "previous_month",
            F.lag(month).over(Window.partitionBy("user_id").orderBy(month)),
        )
        .groupBy(month)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(previous_month.isNull()).alias("first_time_users"),
            F.count_if(previous_month == F.add_months(month, -1)).alias(
                "retained_users"
            ),
            F.count_if(previous_month < F.add_months(month, -1)).alias(
                "returning_users"
            ),
        )
    )
    # Fill gaps by expanding each active month to include the inactive months before the next one.
    month_range = F.sequence(
        month, F.col("last_covered"), F.make_ym_interval(months=F.lit(1))
    )
    return (
        monthly_counts.withColumn(
            "last_covered",
            F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month),
        )
        .withColumn("covered", F.explode(month_range))
        .select(
            F.col("covered").alias("month_start"),
            *(
                F.when(F.col("covered") == month, F.col(name)).otherwise(0).alias(name)
                for name in monthly_counts.columns[1:]
            ),
        )
        .withColumn(
            "lapsed_users",
            F.lag("active_users", 1, 0).over(month_window) - F.col("retained_users"),
        )
    )


def activation_funnel(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return conversion counts and days to first purchase for each monthly activation cohort."""
    activated_users = _activations(users)
    wait_days = F.col("wait_days")
    purchases = (
        transactions.where(is_purchase())
        .select("user_id", truncate_to_day("transaction_date").alias("day"))
        .dropna()
    )
    conversion_times = (
        lookup_join(purchases, activated_users, ["user_id"], "inner")
        .where(F.col("day") >= F.col("activation_date"))
        .groupBy("user_id")
        .agg(F.min(F.datediff("day", "activation_date")).alias("wait_days"))
    )
    return (
        activated_users.join(conversion_times, "user_id", "left")
        .groupBy(truncate_to_month("activation_date").alias("cohort_month"))
        .agg(
            F.count("*").alias("users"),
            F.count(wait_days).alias("buyers"),
            F.count_if(wait_days <= 7).alias("within_7_days"),
            F.count_if(wait_days <= 30).alias("within_30_days"),
            # The exact median buffers one counter per distinct value, not one entry per user.
            F.median(wait_days).alias("median_wait_days"),
        )
    )


def cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return monthly retention and cumulative net revenue per user for each monthly activation cohort."""
    user_cohorts = _activations(users).select(
        "user_id", truncate_to_month("activation_date").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    cumulative_net_revenue = F.sum("net_revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        transactions.groupBy(
            "user_id", truncate_to_month("transaction_date").alias("month")
        )
        .agg(
            F.bool_or(is_purchase()).alias("is_active"),
            net_revenue_total().alias("net"),
        )
        .join(user_cohorts, "user_id")
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count_if("is_active").alias("active_users"),
            total("net").alias("net_revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_users",
            "active_users",
            safe_divide("active_users", "cohort_users").alias("retention"),
            "net_revenue",
            safe_divide(cumulative_net_revenue, "cohort_users").alias(
                "cumulative_net_per_user"
            ),
        )
    )


def _active_periods(transactions: DataFrame, period: Column) -> DataFrame:
    return (
        transactions.where(is_purchase()).select("user_id", period).dropna().distinct()
    )


def _activations(users: DataFrame) -> DataFrame:
    return deduplicate_users(
        users.dropna(subset=["activation_date"]), "activation_date"
    )
