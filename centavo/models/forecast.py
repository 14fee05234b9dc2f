"""Forecast daily volume per category.

A single category is too noisy to estimate weekly seasonality or trend, so both are fitted on the overall volume. Each
category contributes only its level: the median of its deseasonalized, detrended daily volume. The median is robust to
promotions and one-off large payments, so the forecast represents a typical day. The full history is used, with
weights that decay exponentially with age.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_day, start_of_day
from centavo.functions.money import zero_if_null, total
from centavo.sources.scratch import materialize

HORIZON_DAYS = 28
# Half-lives of the recency weights, in days: one for seasonality and trend, and one for a category's level.
PATTERN_HALF_LIFE = 17 * 7
LEVEL_HALF_LIFE = 8 * 7
# The weighted median requires integer frequencies, so weights are scaled by this factor and rounded up.
_WEIGHT_UNITS = 2**30


def forecast_volume(
    transactions: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    pattern_half_life: int = PATTERN_HALF_LIFE,
    level_half_life: int = LEVEL_HALF_LIFE,
) -> DataFrame:
    """Return the daily ``forecast_tpv`` over ``horizon_days`` from ``start`` for every category seen before it."""
    # ``day`` is an offset from ``start``, so historical days are negative.
    daily = materialize(
        transactions.where(F.col("transaction_date") < start_of_day(start))
        .groupBy(
            "product_category",
            F.datediff(truncate_to_day("transaction_date"), F.lit(start)).alias("day"),
        )
        .agg(total("product_amount").cast("double").alias("volume"))
    )
    first_day = daily.agg(F.min("day")).first()[0] or -1
    # Small enough to broadcast: one row per day of the history and the horizon.
    overall_forecast = F.broadcast(
        _forecast_overall_volume(
            daily, first_day, horizon_days, _recency_weight(pattern_half_life)
        )
    )
    date_spine = (
        daily.select("product_category")
        .distinct()
        .withColumn("day", _explode_date_range(first_day, -1))
    )
    weight = F.ceil(_WEIGHT_UNITS * _recency_weight(level_half_life))
    levels = (
        date_spine.unionByName(daily, allowMissingColumns=True)
        .groupBy("product_category", "day")
        .agg(zero_if_null(F.sum("volume")).alias("volume"))
        .join(overall_forecast, "day", "left")
        .groupBy("product_category")
        .agg(
            F.percentile(F.try_divide("volume", "expected"), 0.5, weight).alias("level")
        )
    )
    return (
        levels.withColumn("day", _explode_date_range(0, horizon_days - 1))
        .join(overall_forecast, "day", "left")
        .select(
            "product_category",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            F.greatest(F.col("level") * F.col("expected"), F.lit(0.0)).alias(
                "forecast_tpv"
            ),
        )
    )


def _forecast_overall_volume(
    daily: DataFrame, first_day: int, horizon_days: int, weight: Column
) -> DataFrame:
    """Return the ``expected`` daily volume across all categories: the weekday mean, scaled by a linear trend."""
    day, volume = F.col("day"), F.col("volume")
    totals = (
        daily.sparkSession.range(1)
        .select(_explode_date_range(first_day, horizon_days - 1).alias("day"))
        .join(daily.groupBy(day).agg(F.sum(volume).alias("volume")), "day", "left")
        .withColumn("volume", F.greatest(volume, F.lit(0.0)))
    )

    # These windows hold only one row per day.
    def weighted_mean(value: Column, *partition_cols: Column) -> Column:
        window = Window.partitionBy(*partition_cols)
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    mean = F.col("mean")
    weekday_mean = F.col("weekday_mean")
    centred_day = F.col("from_middle")
    centred = totals.withColumns(
        {
            "mean": weighted_mean(volume),
            "weekday_mean": F.coalesce(
                weighted_mean(volume, F.pmod(day, F.lit(7))), weighted_mean(volume)
            ),
            "from_middle": day - weighted_mean(day),
        }
    )
    slope = F.try_divide(
        weighted_mean(centred_day * (volume - weekday_mean)),
        weighted_mean(centred_day * centred_day),
    )
    growth = 1 + zero_if_null(F.try_divide(slope * centred_day, mean))
    # A short or noisy history can produce a steep slope, so clamp the trend to between half and twice the mean.
    clamped_growth = F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0))
    return centred.select(day, (weekday_mean * clamped_growth).alias("expected"))


def _recency_weight(half_life: int) -> Column:
    """Return the exponential decay weight for historical days, and null for forecast days."""
    return F.when(F.col("day") < 0, F.pow(2, F.col("day") / half_life))


def _explode_date_range(first_day: int, last_day: int) -> Column:
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
