"""Customer reports: demographics and value segmentation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, start_of_day
from centavo.functions.money import (
    MONEY_TOTAL_TYPE,
    is_purchase,
    net_revenue_total,
    safe_divide,
    total,
)
from centavo.operators.ranks import quantile_boundaries, quantile_bucket
from centavo.plans.gold import user_metrics
from centavo.plans.silver import deduplicate_users
from centavo.sources.scratch import materialize

PROFILE_ATTRIBUTES = (
    "gender",
    "faixa_etaria",
    "marital_status",
    "occupation",
    "income_range",
    "state",
    "device",
)


def user_base_profile(
    users: DataFrame,
    transactions: DataFrame,
    attributes: tuple[str, ...] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Return deduplicated user counts and spend metrics for each value of each attribute."""
    total_users = users.select(F.count_distinct("user_id")).scalar()
    return (
        deduplicate_users(users, *attributes)
        .join(user_metrics(transactions), "user_id", "left")
        .unpivot(
            ["tpv_lifetime", "total_cashback"],
            list(attributes),
            "attribute_name",
            "attribute_value",
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(
            F.count("*").alias("users"),
            safe_divide(F.count("*"), total_users).alias("user_share"),
            F.count("tpv_lifetime").alias("buyers"),
            total("tpv_lifetime").alias("tpv"),
            total("total_cashback").alias("cashback"),
        )
        .withColumn("tpv_per_buyer", safe_divide("tpv", "buyers"))
    )


def value_deciles(transactions: DataFrame) -> DataFrame:
    """Return volume, cashback and net revenue per payer decile, ordering payers by descending volume, then id.

    Payers are bucketed using the nine decile boundaries, which avoids assigning a global row number.
    """

    def build_sort_key(volume: Column, user_id: Column) -> Column:
        return F.struct(
            (-volume).cast(MONEY_TOTAL_TYPE).alias("shortfall"),
            user_id.cast("bigint").alias("user_id"),
        )

    payers = materialize(
        transactions.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            total("product_amount").alias("volume"),
            total("cashback").alias("paid_out"),
            net_revenue_total().alias("net"),
        )
    )
    sort_key = build_sort_key(F.col("volume"), F.col("user_id"))
    boundaries = (
        quantile_boundaries(payers, [], sort_key, 10)
        .select(F.explode("cuts"))
        .collect()
    )
    decile = quantile_bucket(
        sort_key,
        [build_sort_key(F.lit(-bound[0]), F.lit(bound[1])) for (bound,) in boundaries],
    )
    return (
        payers.groupBy(decile.alias("decile"))
        .agg(
            F.count("*").alias("users"),
            total("volume").alias("tpv"),
            total("paid_out").alias("cashback"),
            total("net").alias("net_revenue"),
            F.min("volume").alias("min_user_tpv"),
        )
        .withColumn(
            "cumulative_tpv_share",
            safe_divide(
                F.sum("tpv").over(Window.orderBy("decile")),
                F.sum("tpv").over(Window.partitionBy()),
            ),
        )
    )


def buyer_activity(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since last purchase, purchase count and totals through the end of ``as_of``."""
    return (
        transactions.where(
            is_purchase()
            & (F.col("transaction_date") < start_of_day(as_of + timedelta(days=1)))
        )
        .dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), truncate_to_day(F.max("transaction_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("transactions"),
            total("product_amount").alias("tpv"),
            total("cashback").alias("cashback"),
        )
    )


def rfm_scores(transactions: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the exact share ranked strictly lower."""
    buyers = materialize(
        buyer_activity(transactions, as_of).select(
            "user_id",
            "recency_days",
            F.col("transactions").alias("frequency"),
            F.col("tpv").alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    metric_columns = [
        metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items()
    ]
    # Only the four quintile boundaries for each of the three scores are collected to the driver.
    boundaries = dict(
        quantile_boundaries(
            buyers.unpivot([], metric_columns, "score", "merit"),
            ["score"],
            F.col("merit"),
            5,
        ).collect()
    )
    return buyers.withColumns(
        {
            name: quantile_bucket(
                metric, [F.lit(bound) for bound in boundaries.get(name, [])]
            )
            for name, metric in metrics.items()
        }
    )
