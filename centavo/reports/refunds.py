"""Match refunds to purchases to find cashback that was never reversed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import integer_divide
from centavo.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    is_purchase,
    zero_if_null,
)
from centavo.operators.bloom import apply_bloom_filter
from centavo.operators.timelines import Nearest, Timeline
from centavo.operators.unions import union_all
from centavo.sources.scratch import materialize


def match_refunds(refunds: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each refund with the latest matching purchase at or before it, and the cashback due and unreversed.

    Refunds match on transaction ID, or on user, merchant and amount if the ID is null. Timestamp ties are broken by
    the greatest ID, amount and cashback. ``cashback_due`` is the purchase's cashback prorated by the refunded
    amount, and ``cashback_kept`` is the part of it that was not reversed.

    This is an as-of join, so duplicate IDs or purchases never cause fan-out. A Bloom filter limits the shuffle to
    the few purchases that may match a refund.
    """
    id_key, details_key = _match_keys("refund_amount")
    keyed_refunds = refunds.withColumn(
        "merchant_name", F.upper("merchant_name")
    ).select(
        "refund_id",
        "refund_amount",
        "cashback_reversed",
        F.coalesce(id_key, details_key).alias("key"),
        F.col("refunded_at").alias("moment"),
    )
    purchases = transactions.where(is_purchase()).select(
        F.explode(F.array(*_match_keys("product_amount"))).alias("key"),
        F.col("transaction_date").alias("moment"),
        F.struct(
            "transaction_id", "product_amount", "cashback", "transaction_date"
        ).alias("purchase"),
    )
    events = materialize(
        union_all(
            [
                keyed_refunds,
                apply_bloom_filter(purchases.dropna(), keyed_refunds, ["key"]),
            ]
        )
    )
    is_refund = F.col("purchase").isNull()
    matched_purchase = F.col("found")
    cashback_due = _prorate(
        zero_if_null(matched_purchase["cashback"]),
        zero_if_null("refund_amount"),
        matched_purchase["product_amount"],
    )
    unreversed_cashback = F.greatest(
        cashback_due - zero_if_null("cashback_reversed"), F.lit(0)
    ).cast(MONEY_TOTAL_TYPE)
    return (
        Timeline(["key"], ["moment", is_refund, "purchase"])
        .look_back(events, found=Nearest(F.col("purchase")))
        .where(is_refund)
        .select(
            "refund_id",
            "refund_amount",
            F.when(matched_purchase.isNull(), "none")
            .otherwise(F.substring_index("key", ":", 1))
            .alias("match_kind"),
            matched_purchase["transaction_id"].alias("purchase_id"),
            matched_purchase["transaction_date"].alias("purchase_date"),
            matched_purchase["product_amount"].alias("purchase_amount"),
            cashback_due.alias("cashback_due"),
            F.when(matched_purchase.isNotNull(), unreversed_cashback).alias(
                "cashback_kept"
            ),
        )
    )


def _match_keys(amount_col: str) -> tuple[Column, Column]:
    """Build the ID and details join keys. Each is prefixed with its kind and is null if any component is null."""
    separator = F.lit(":")
    return (
        F.concat(F.lit("id:"), "transaction_id"),
        F.concat(
            F.lit("details:"),
            "user_id",
            separator,
            amount_col,
            separator,
            "merchant_name",
        ),
    )


def _prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Multiply ``amount`` by a ratio clamped to [0, 1]. Uses integer cents so the result is rounded only once."""
    amount, numerator, denominator = (
        (value * 100).cast("decimal(18,0)")
        for value in (amount, numerator, denominator)
    )
    product = F.abs(amount) * F.least(F.greatest(numerator, F.lit(0)), denominator)
    cents = integer_divide(product + product + denominator, denominator + denominator)
    return (
        F.when(amount < 0, -cents).otherwise(cents).cast("decimal(18,0)") / 100
    ).cast(MONEY_TYPE)
