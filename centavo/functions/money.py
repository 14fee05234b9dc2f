"""Monetary metrics shared by all reports. Sums are exact decimals; only ratios are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum monetary amounts, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: ColumnOrName) -> Column:
    """Sum counts or points, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(count))


def subtract_totals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right`` as a monetary total."""
    return (as_column(left) - as_column(right)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def net_revenue_total() -> Column:
    """Return total fees minus total cashback. Unlike summing row margins, this counts fees where cashback is null."""
    return subtract_totals(total("transaction_fee"), total("cashback"))


def is_purchase() -> Column:
    """Check whether a transaction has a positive amount, which qualifies its payer as an active user."""
    return F.col("product_amount") > 0


def is_loss() -> Column:
    """Check whether a transaction's cashback exceeds its fee."""
    return F.col("transaction_fee") < F.col("cashback")


def log_magnitude(value: ColumnOrName) -> Column:
    """Return ln(1 + |value|), the transform the models apply to long-tailed amounts, counts and time intervals."""
    return F.log1p(F.abs(as_column(value).cast("double")))
