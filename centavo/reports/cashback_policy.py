"""Cashback policy metrics: break-even rates by category and the impact of promotions."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.columns import integer_divide
from centavo.functions.dates import truncate_to_day
from centavo.functions.money import (
    sum_counts,
    is_purchase,
    net_revenue_total,
    zero_if_null,
    safe_divide,
    total,
)

# Rates are computed in basis points (hundredths of a percent).
BASIS_POINTS = 10_000

# The baseline is the same weekday over this many preceding weeks. At least half of those days must have purchases.
BASELINE_WEEKS = 8
PROMOTION_PURCHASES_FACTOR = Decimal("1.5")
PROMOTION_RATE_FACTOR = Decimal("1.25")

_CENT = Decimal("0.01")


def break_even_rates(transactions: DataFrame) -> DataFrame:
    """Return each category's highest cashback rate cap at which fees would have covered cashback.

    ``break_even_rate`` is a fraction of the amount from 0 to 1, exact to a basis point, and null if no cap is needed.
    ``capped_purchases`` counts purchases that would have earned less cashback, and ``saving`` is the total reduction.
    Assumes the cap does not change purchasing behavior; ``models.uplift`` estimates how well that assumption holds.
    """
    category_window = Window.partitionBy("product_category")
    lower_rates_window = category_window.orderBy("rate").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # If lower-rate purchases keep their cashback, remaining fees / remaining volume is the rate affordable on the rest.
    # Each such rate is a feasible cap, and the maximum is the break-even rate.
    remaining_fees = F.sum("fees").over(category_window) - zero_if_null(
        F.sum("paid_out").over(lower_rates_window)
    )
    remaining_volume = F.sum("volume").over(category_window) - zero_if_null(
        F.sum("volume").over(lower_rates_window)
    )
    cap = F.least(
        F.greatest(F.max("affordable_rate").over(category_window), F.lit(0)),
        F.lit(BASIS_POINTS),
    )
    is_unprofitable = F.sum("paid_out").over(category_window) > F.sum("fees").over(
        category_window
    )

    is_capped = F.col("rate") > F.col("cap")
    scaled_excess = F.col("paid_out") * BASIS_POINTS - F.col("volume") * F.col("cap")
    return (
        _sums_by_rate(transactions)
        .withColumn(
            "affordable_rate",
            integer_divide(remaining_fees * BASIS_POINTS, remaining_volume),
        )
        .withColumn("cap", F.when(is_unprofitable, cap))
        .groupBy("product_category")
        .agg(
            F.sum("rows").alias("purchases"),
            total("fees").alias("interchange"),
            total("paid_out").alias("cashback"),
            (F.max("cap") / BASIS_POINTS).alias("break_even_rate"),
            sum_counts(F.when(is_capped, F.col("rows"))).alias("capped_purchases"),
            safe_divide(
                total(F.when(is_capped, scaled_excess)), F.lit(BASIS_POINTS)
            ).alias("saving"),
        )
    )


def promotion_days(
    transactions: DataFrame, baseline_weeks: int = BASELINE_WEEKS
) -> DataFrame:
    """Return days with purchase counts and cashback rates well above baseline, and their incremental impact.

    Promotions are not recorded in the data, so they are inferred from these two signals. The baseline is the mean
    for the same weekday over the preceding ``baseline_weeks``, excluding days without purchases.
    """
    aggregations = {
        "purchases": F.count("*"),
        "tpv": total("product_amount"),
        "cashback": total("cashback"),
        "net_revenue": net_revenue_total(),
    }
    day = F.col("promotion_date")
    baseline_days = F.col("earlier_days")
    baseline_window = (
        Window.partitionBy(F.weekday(day))
        .orderBy(F.unix_date(day))
        .rangeBetween(-7 * baseline_weeks, -1)
    )

    def baseline_total(name: str) -> Column:
        return F.col(f"earlier_{name}")

    def delta_from_baseline(name: str) -> Column:
        return safe_divide(
            F.col(name) * baseline_days - baseline_total(name), baseline_days
        ).alias(f"extra_{name}")

    return (
        transactions.where(is_purchase() & F.col("transaction_date").isNotNull())
        .groupBy(truncate_to_day("transaction_date").alias("promotion_date"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(
            {
                f"earlier_{name}": F.sum(name).over(baseline_window)
                for name in aggregations
            }
        )
        .withColumn("earlier_days", F.count("*").over(baseline_window))
        .where(2 * baseline_days >= baseline_weeks)
        .where(
            F.col("purchases") * baseline_days
            >= baseline_total("purchases") * PROMOTION_PURCHASES_FACTOR
        )
        .where(
            F.col("cashback") * baseline_total("tpv")
            > baseline_total("cashback") * F.col("tpv") * PROMOTION_RATE_FACTOR
        )
        .select(
            day,
            "purchases",
            safe_divide("cashback", "tpv").alias("cashback_rate"),
            safe_divide(baseline_total("cashback"), baseline_total("tpv")).alias(
                "usual_cashback_rate"
            ),
            *map(delta_from_baseline, aggregations),
        )
    )


def _sums_by_rate(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases by category and cashback ``rate``, rounded up to whole basis points.

    Rates above 100% share one bucket, so each category has at most 10,002 rows regardless of its purchase count.
    """
    amount = F.col("product_amount")
    clamped_cashback = F.least(F.greatest("cashback", F.lit(0)), amount + _CENT)
    rate = F.least(
        integer_divide(clamped_cashback * BASIS_POINTS + amount - _CENT, amount),
        F.lit(BASIS_POINTS + 1),
    )
    return (
        transactions.where(is_purchase())
        .groupBy("product_category", rate.alias("rate"))
        .agg(
            F.count("*").alias("rows"),
            total(amount).alias("volume"),
            total("transaction_fee").alias("fees"),
            total("cashback").alias("paid_out"),
        )
    )
