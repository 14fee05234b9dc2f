"""Tests for break-even rates and promotion day detection against hand-calculated values."""

from datetime import datetime, timedelta

import pytest

from centavo.reports.cashback_policy import break_even_rates, promotion_days
from tests.support import create_df, collect_sorted_rows


def purchase(amount, fee, cashback, **extra_fields):
    return {
        "product_amount": amount,
        "transaction_fee": fee,
        "cashback": cashback,
    } | extra_fields


def test_rate_cap_allocates_fees_remaining_after_lower_rates(spark):
    categories = {
        "EVEN": [("100", "2", "2")],
        "LOSING": [
            ("100", "2", "1"),
            ("100", "2", "9"),
            ("200", "4", "10"),
            ("100", "2", None),
        ],
        "NO FEES": [("100", "0", "1"), ("100", "-5", None)],
        "OVERPAID": [("0.01", "50", "9999999999999999.99")],
    }
    rows = [
        purchase(*amounts, product_category=name)
        for name, purchases in categories.items()
        for amounts in purchases
    ]
    caps_df = break_even_rates(create_df(spark, "raw_transactions", rows)).drop(
        "purchases", "interchange", "cashback"
    )
    assert collect_sorted_rows(caps_df) == [
        ("EVEN", None, 0, 0),
        ("LOSING", 0.03, 2, 10),
        ("NO FEES", 0, 1, 1),
        ("OVERPAID", 1, 1, pytest.approx(1e16)),
    ]


def test_promotion_requires_both_more_purchases_and_a_higher_cashback_rate(spark):
    monday = datetime(2024, 1, 29)
    baseline_days = [
        monday + timedelta(days=weekday, weeks=-weeks)
        for weekday in range(3)
        for weeks in range(1, 5)
    ]
    rows = [
        purchase("100", "2", "1", transaction_date=day) for day in baseline_days
    ] * 2
    rows += [purchase("100", "2", "3", transaction_date=monday)] * 3
    rows += [purchase("100", "2", "1", transaction_date=monday + timedelta(days=1))] * 9
    rows += [purchase("100", "2", "9", transaction_date=monday + timedelta(days=2))] * 2
    promotions_df = promotion_days(create_df(spark, "raw_transactions", rows))
    assert collect_sorted_rows(promotions_df) == [
        (monday.date(), 3, 0.03, 0.01, 1, 100, 7, -5)
    ]
