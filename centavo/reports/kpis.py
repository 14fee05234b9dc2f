"""Headline KPIs, overall and by category, income range, month and geography.

Metrics that need the payer's profile pre-aggregate transactions per payer before the join. This avoids skew: even a
reseller with a third of all payments contributes only a few rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import month_index, truncate_to_month
from centavo.functions.money import (
    sum_counts,
    subtract_totals,
    is_loss,
    is_purchase,
    safe_divide,
    total,
)
from centavo.operators.ranks import with_rank
from centavo.operators.skew import aggregate_per_key
from centavo.operators.unions import union_all
from centavo.plans.gold import count_by_category, category_sort_order
from centavo.plans.silver import deduplicate_users


def headline_metrics(transactions: DataFrame) -> DataFrame:
    """Return one row with volume, fees, incentives, net revenue, loss-making share, active users and ticket size."""
    return _partial_aggregates(transactions, "user_id").agg(
        *_financial_metrics(),
        F.count("active_user").alias("active_users"),
        _ticket_per_user(),
    )


def metrics_by(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Return financial and incentive metrics grouped by the given transaction columns."""
    return (
        _partial_aggregates(transactions, *group_cols)
        .groupBy(*group_cols)
        .agg(_transaction_count(), *_financial_metrics())
    )


def metrics_by_payer(
    transactions: DataFrame, users: DataFrame, *attributes: str
) -> DataFrame:
    """Return financial and incentive metrics grouped by payer attributes, which are null for unknown payers."""
    payers = _partial_aggregates(transactions, "user_id").join(
        deduplicate_users(users, *attributes), "user_id", "left"
    )
    return payers.groupBy(*attributes).agg(_transaction_count(), *_financial_metrics())


def new_user_share(users: DataFrame, as_of: date) -> DataFrame:
    """Return the count and share of users activated in the calendar month of ``as_of``."""
    is_new = F.bool_or(truncate_to_month("activation_date") == as_of.replace(day=1))
    return (
        users.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(is_new.alias("is_new"))
        .agg(F.count_if("is_new").alias("new_users"), F.count("*").alias("total_users"))
        .withColumn("new_user_share", safe_divide("new_users", "total_users"))
    )


def category_ranking(transactions: DataFrame) -> DataFrame:
    """Rank all categories by descending transaction count. Only the aggregated counts are sorted."""
    return with_rank(
        count_by_category(transactions), [], category_sort_order(), "category_rank"
    )


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly volume, net revenue, active users and ticket size, with MoM and YoY volume growth."""

    def tpv_growth(lag_months: int) -> Column:
        # The unpartitioned window holds only one row per month.
        prev_tpv = F.first("tpv").over(
            Window.orderBy(month_index("month_start")).rangeBetween(
                -lag_months, -lag_months
            )
        )
        return safe_divide(F.col("tpv") - prev_tpv, prev_tpv)

    dated_transactions = transactions.dropna(subset=["transaction_date"]).withColumn(
        "month_start", truncate_to_month("transaction_date")
    )
    return (
        _partial_aggregates(dated_transactions, "month_start", "user_id")
        .groupBy("month_start")
        .agg(
            *_volume_metrics(),
            F.count("active_user").alias("active_users"),
            _ticket_per_user(),
        )
        .withColumns(
            {"tpv_growth_month": tpv_growth(1), "tpv_growth_year": tpv_growth(12)}
        )
    )


def segment_cube(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return metrics for every combination of category, payment method and income range, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from actual nulls. It is a bitmask of the
    rolled-up dimensions: 4 for category, 2 for payment method and 1 for income range.
    """
    category = "product_category"
    method = "payment_method"
    income = "income_range"
    is_active = F.col("active_user").isNotNull()

    def is_first_active_row(*group_cols: str) -> Column:
        active_first_window = Window.partitionBy("user_id", *group_cols).orderBy(
            F.desc("active_user")
        )
        return is_active & (F.row_number().over(active_first_window) == 1)

    # A user has one income range, so distinct user counts are additive across ranges, but not categories or methods.
    # For each grouping set of those two columns, in ``rolled_up`` order, flag one row per user and group to count.
    user_count_flags = {
        "users_by_both": is_active,
        "users_by_category": is_first_active_row(category),
        "users_by_method": is_first_active_row(method),
        "users_in_all": is_first_active_row(),
    }
    user_incomes = deduplicate_users(users, income).hint("merge")

    def aggregate_and_flag(payments: DataFrame) -> DataFrame:
        return (
            _partial_aggregates(payments, "user_id", category, method)
            .join(user_incomes, "user_id", "left")
            .withColumns(user_count_flags)
        )

    segment_totals = (
        aggregate_per_key(transactions, ["user_id"], aggregate_and_flag)
        .groupBy(category, method, income)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "amounts", "fees", "cashbacks")
            ),
            *(F.count_if(name).alias(name) for name in user_count_flags),
        )
    )
    grouping_id = F.grouping_id().cast("int")
    active_users = F.array(*map(F.sum, user_count_flags))[F.shiftright(grouping_id, 1)]
    return (
        segment_totals.cube(category, method, income)
        .agg(
            grouping_id.alias("rolled_up"),
            *_volume_metrics(),
            active_users.alias("active_users"),
        )
        .select(
            "rolled_up",
            category,
            method,
            income,
            "transactions",
            "tpv",
            "net_revenue",
            "active_users",
        )
    )


def geography_rollup(
    transactions: DataFrame, users: DataFrame, state_regions: DataFrame
) -> DataFrame:
    """Return metrics by payer state, by macro region and overall. Unknown state codes are treated as null."""
    user_regions = deduplicate_users(users, "state").join(
        state_regions, F.col("state") == F.col("uf")
    )
    state_metrics = (
        _partial_aggregates(transactions, "user_id")
        .join(user_regions, "user_id", "left")
        .groupBy("macro_region", "uf")
        .agg(*_volume_metrics(), F.count("active_user").alias("active_users"))
    )
    # Union the levels explicitly, because rollup() omits the grand total row on empty input.
    levels = {"state": ["macro_region", "uf"], "region": ["macro_region"], "total": []}
    return union_all(
        state_metrics.groupBy(*keys)
        .agg(*_additive_totals())
        .select(F.lit(level).alias("geo_level"), "*")
        for level, keys in levels.items()
    )


def _partial_aggregates(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the partial aggregates for all metrics. Spark prunes any that a report does not use."""
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.count("transaction_id").alias("identified_rows"),
        F.count_if(is_loss()).alias("loss_rows"),
        F.sum("product_amount").alias("amounts"),
        F.sum("transaction_fee").alias("fees"),
        F.sum("cashback").alias("cashbacks"),
        F.sum("loyalty_points").alias("points"),
        F.max(F.when(is_purchase(), F.col("user_id"))).alias("active_user"),
    )


def _transaction_count() -> Column:
    return F.sum("rows").alias("transactions")


def _net_revenue() -> Column:
    return subtract_totals(total("fees"), total("cashbacks")).alias("net_revenue")


def _volume_metrics() -> list[Column]:
    return [_transaction_count(), total("amounts").alias("tpv"), _net_revenue()]


def _additive_totals() -> list[Column]:
    """Return expressions that sum metrics across groups. The groups must have no users in common."""
    return [
        sum_counts("transactions").alias("transactions"),
        total("tpv").alias("tpv"),
        total("net_revenue").alias("net_revenue"),
        sum_counts("active_users").alias("active_users"),
    ]


def _financial_metrics() -> list[Column]:
    """Return the financial metric expressions. Ratios are ratios of sums, not means of per-transaction ratios."""
    return [
        total("amounts").alias("tpv"),
        total("fees").alias("interchange"),
        total("cashbacks").alias("cashback"),
        sum_counts("points").alias("loyalty_points"),
        _net_revenue(),
        safe_divide(total("cashbacks"), total("fees")).alias("cashback_fee_ratio"),
        safe_divide(total("cashbacks"), total("amounts")).alias("cashback_tpv_ratio"),
        safe_divide(F.sum("loss_rows"), F.sum("identified_rows")).alias(
            "negative_share"
        ),
    ]


def _ticket_per_user() -> Column:
    """Return volume per payer, active or not. The dimension's ``ticket_medio`` is per transaction instead."""
    return safe_divide(total("amounts"), F.count("user_id")).alias("ticket_per_user")
