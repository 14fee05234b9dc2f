"""Test every report and risk query against small synthetic datasets with hand-calculated results.

Strings in expected rows are parsed as dates, timestamps or decimals when the column has that type.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from centavo.definitions import discover_queries
from tests.messy_data import write_tables
from tests.support import collect_sorted_rows

QUERIES = discover_queries()
COLUMN_ALIASES = {
    "id": "transaction_id",
    "user": "user_id",
    "at": "transaction_date",
    "category": "product_category",
    "merchant": "merchant_name",
    "method": "payment_method",
    "amount": "product_amount",
    "fee": "transaction_fee",
    "points": "loyalty_points",
}
JAN = "2024-01-01"
FEB = "2024-02-01"
MAR = "2024-03-01"


def make_payment(**overrides):
    defaults = {
        "id": 1,
        "user": 1,
        "at": "2024-01-10",
        "category": "a",
        "merchant": "m",
        "method": "pix",
        "amount": "100",
    }
    return {
        COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | {"status": "paid"} | overrides).items()
    }


def make_review(review_id, transaction_id, reviewed_at, is_fraud):
    return {
        "review_id": review_id,
        "transaction_id": transaction_id,
        "reviewed_at": reviewed_at,
        "is_fraud": is_fraud,
    }


def make_refund(refund_id, amount, refunded_at="2024-02-01", **overrides):
    return {
        "refund_id": refund_id,
        "refund_amount": amount,
        "refunded_at": refunded_at,
    } | overrides


def make_case(payments, expected, users=(), **tables):
    return {"raw_transactions": payments, "raw_users": list(users), **tables}, expected


# Covers a loss-making payment, a fee that counts despite null cashback, and a null-ID refund by a user with no purchases.
SAMPLE_PAYMENTS = [
    make_payment(fee="2", cashback="5", points=10),
    make_payment(
        id=2, amount="300", fee="6", points=30, at="2024-02-05", status="failed"
    ),
    make_payment(
        id=None,
        user=2,
        amount="-200",
        fee="2",
        cashback="-1",
        points=-15,
        category="b",
        at="2024-02-06",
    ),
]
SAMPLE_USERS = [
    {
        "id_usuario": 1,
        "faixa_renda": "média",
        "estado": "BAHIA",
        "data_ativacao": "2024-01-03",
        "genero": "f",
    },
    {
        "id_usuario": 1,
        "faixa_renda": "Alta",
        "estado": "BAHIA",
        "data_ativacao": "2025-08-31",
        "genero": "f",
    },
    {"id_usuario": 3, "data_ativacao": "2024-08-01"},
]
EXPECTED_KPIS_A = (2, 400, 8, 5, 40, 3, 5 / 8, 5 / 400, 0.5)
EXPECTED_KPIS_B = (1, -200, 2, -1, -15, 3, -0.5, 1 / 200, None)
BURST_PAYMENTS = [
    make_payment(id=i, amount=str(100 + i), at="2024-01-10 23:55") for i in range(4)
]

CASES = {
    "kpi_overall": make_case(
        SAMPLE_PAYMENTS, [(200, 10, 4, 25, 6, 0.4, 0.02, 0.5, 1, 100.0)]
    ),
    "kpi_by_product_category": make_case(
        SAMPLE_PAYMENTS, [("A", *EXPECTED_KPIS_A), ("B", *EXPECTED_KPIS_B)]
    ),
    "kpi_by_standard_category": make_case(
        [
            make_payment(category=name, fee="1", cashback="2")
            for name in ("Farmácia", "farmácia", "Farmacia ")
        ],
        [("FARMÁCIA", 3, 300, 3, 6, 0, -3, 2.0, 0.02, 1.0)],
    ),
    "kpi_by_income_range": make_case(
        SAMPLE_PAYMENTS,
        [(None, *EXPECTED_KPIS_B), ("ALTA", *EXPECTED_KPIS_A)],
        SAMPLE_USERS,
    ),
    "kpi_new_users": make_case(
        [], [(1, 2, 0.5)], [*SAMPLE_USERS, {"data_ativacao": "2025-08-01"}]
    ),
    "fact_category_distribution": make_case(
        [make_payment(category=name) for name in (None, "b", "z", "Z")],
        [(None, 1, 3), ("B", 1, 2), ("Z", 2, 1)],
    ),
    "kpi_monthly_trend": make_case(
        [*SAMPLE_PAYMENTS, make_payment(at="2025-01-31", amount="250")],
        [
            (JAN, 1, 100, -3, 1, 100.0, None, None),
            (FEB, 2, 100, 9, 1, 50.0, 0.0, None),
            ("2025-01-01", 1, 250, 0, 1, 250.0, None, 1.5),
        ],
    ),
    "kpi_segment_cube": make_case(
        [
            make_payment(category=None, fee="2"),
            make_payment(category=None, cashback="5"),
        ],
        [
            (
                level,
                None,
                None if level & 2 else "PIX",
                None if level & 1 else "ALTA",
                2,
                200,
                -3,
                1,
            )
            for level in range(8)
        ],
        SAMPLE_USERS,
    ),
    "kpi_geography_rollup": make_case(
        SAMPLE_PAYMENTS,
        [
            ("region", None, None, 1, -200, 3, 0),
            ("region", "NORDESTE", None, 2, 400, 3, 1),
            ("state", None, None, 1, -200, 3, 0),
            ("state", "NORDESTE", "BA", 2, 400, 3, 1),
            ("total", None, None, 3, 200, 6, 1),
        ],
        SAMPLE_USERS,
        state_regions=[{"uf": "BA", "state_name": "BAHIA", "macro_region": "NORDESTE"}],
    ),
    "kpi_rolling_active_users": make_case(
        [make_payment(user=day, at=f"2024-01-{day:02d}") for day in (1, 7, 8, 30, 31)],
        [
            (JAN, 1, 1, 1, 1.0),
            ("2024-01-07", 1, 2, 2, 0.5),
            ("2024-01-08", 1, 2, 3, 1 / 3),
            ("2024-01-30", 1, 1, 4, 0.25),
            ("2024-01-31", 1, 2, 4, 0.25),
        ],
    ),
    "kpi_income_at_purchase": make_case(
        [
            make_payment(at=timestamp)
            for timestamp in (
                "2024-01-09 23:59:59.999999",
                "2024-01-10",
                FEB,
                "2024-02-20",
                MAR,
            )
        ],
        [
            (JAN, "ALTA", 1, 100, 0, 0),
            (JAN, "BAIXA", 1, 100, 0, 0),
            (FEB, "BAIXA", 2, 200, 0, 0),
            (MAR, None, 1, 100, 0, 0),
        ],
        SAMPLE_USERS,
        user_updates=[
            {
                "update_id": 1,
                "updated_at": "2024-01-10",
                "is_deleted": False,
                "id_usuario": 1,
                "faixa_renda": "x",
            },
            {
                "update_id": 2,
                "updated_at": "2024-01-10",
                "is_deleted": False,
                "id_usuario": 1,
                "faixa_renda": "baixa",
            },
            {"update_id": 0, "updated_at": MAR, "is_deleted": True, "id_usuario": 1},
        ],
    ),
    "revenue_to_date": make_case(
        [
            make_payment(at=day, fee="3", cashback="1")
            for day in ("2023-12-31", "2024-01-30", "2024-01-31", FEB)
        ],
        [
            ("A", "2023-12-31", 3, 1, 2, 2, 2),
            ("A", "2024-01-30", 3, 1, 2, 2, 2),
            ("A", "2024-01-31", 3, 1, 2, 4, 4),
            ("A", FEB, 3, 1, 2, 2, 6),
        ],
    ),
    "payment_status_breakdown": make_case(
        [
            make_payment(status=status, fee="2", cashback="1")
            for status in ("Paid", "failed", "pending", "paid ", None)
        ],
        [(JAN, "PIX", 5, 100, 100, 100, 200, 0.2, 0.02, 4)],
    ),
    "net_revenue_bridge": make_case(
        [
            make_payment(fee="2", cashback="1"),
            make_payment(at=FEB, amount="200", fee="6", cashback="8"),
            make_payment(at="2024-04-01"),
        ],
        [("A", FEB, -2, -3, 1.0, 2.0, -6.0)],
    ),
    "top_loss_merchants": make_case(
        [
            *(make_payment(merchant=name, cashback="1") for name in "abcdefghij"),
            make_payment(merchant="z", cashback="10"),
            make_payment(fee="9"),
        ],
        [
            *(
                ("A", name, rank, 1, -1, 0.05)
                for rank, name in enumerate("ABCDEFGHI", 2)
            ),
            ("A", "Z", 1, 1, -10, 0.5),
        ],
    ),
    "cashback_repeat_purchase": make_case(
        [
            make_payment(at=JAN, cashback="2"),
            make_payment(at="2024-01-31 23:00", cashback="5"),
            *[make_payment(at="2024-03-02", cashback="5.01")] * 2,
        ],
        [
            ("A", "high", 2, 0, 0.0, "10.02", "-10.02"),
            ("A", "low", 1, 1, 1.0, 2, -2),
            ("A", "medium", 1, 0, 0.0, 5, -5),
        ],
    ),
    "cashback_cap_savings": make_case(
        [
            make_payment(cashback="15"),
            make_payment(id=2, category="b", cashback="8"),
            make_payment(id=None, cashback="1"),
            make_payment(at=FEB, cashback="20"),
        ],
        [(JAN, "A", 16, 15, 1, 1), (JAN, "B", 8, 5, 3, 1), (FEB, "A", 20, 20, 0, 0)],
    ),
    "loyalty_points_balance": make_case(
        [
            make_payment(at=JAN, points=10),
            make_payment(at="2024-12-30", points=-15),
            make_payment(at="2024-12-31"),
        ],
        [
            (1, JAN, 10, 10, 10),
            (1, "2024-12-30", -15, -5, -5),
            (1, "2024-12-31", 0, -5, -15),
        ],
    ),
    "loyalty_points_liability": make_case(
        [
            make_payment(at=JAN, points=-50),
            make_payment(at="2024-03-10", points=100),
            make_payment(at="2025-04-01", points=40),
        ],
        [("2025-03-01", 100, 30, 70, 0, 1), ("2026-04-01", 40, 25, 0, 15, 1)],
        loyalty_redemptions=[
            *[
                {
                    "redemption_id": 1,
                    "user_id": 1,
                    "redeemed_at": "2025-03-31 23:59:59",
                    "points": 30,
                }
            ]
            * 2,
            {
                "redemption_id": 2,
                "user_id": 1,
                "redeemed_at": "2025-04-01",
                "points": 25,
            },
        ],
    ),
    "refund_matches": make_case(
        [
            make_payment(cashback="0.05"),
            make_payment(id=2, cashback="4"),
            make_payment(id=3, at=MAR),
        ],
        [
            (1, 50, "id", 1, "2024-01-10", 100, "0.03", "0.02"),
            (2, 100, "details", 2, "2024-01-10", 100, 4, 0),
            (3, 100, "none", None, None, None, None, None),
            (4, 500, "id", 2, "2024-01-10", 100, 4, 4),
        ],
        refunds=[
            make_refund(1, "50", transaction_id=1, cashback_reversed="0.01"),
            make_refund(2, "100", user_id=1, merchant_name="M", cashback_reversed="9"),
            make_refund(3, "100", transaction_id=3, user_id=1, merchant_name="m"),
            make_refund(4, "500", "2024-01-10", transaction_id=2),
        ],
    ),
    "user_base_profile": make_case(
        SAMPLE_PAYMENTS,
        [
            ("device", None, 2, 1.0, 1, 400, 5, 400.0),
            ("faixa_etaria", "60+", 2, 1.0, 1, 400, 5, 400.0),
            ("gender", "FEMININO", 1, 0.5, 1, 400, 5, 400.0),
            ("gender", "OUTRO", 1, 0.5, 0, 0, 0, None),
            ("income_range", None, 1, 0.5, 0, 0, 0, None),
            ("income_range", "ALTA", 1, 0.5, 1, 400, 5, 400.0),
            ("marital_status", None, 2, 1.0, 1, 400, 5, 400.0),
            ("occupation", None, 2, 1.0, 1, 400, 5, 400.0),
            ("state", None, 1, 0.5, 0, 0, 0, None),
            ("state", "BA", 1, 0.5, 1, 400, 5, 400.0),
        ],
        SAMPLE_USERS,
    ),
    "user_value_deciles": make_case(
        [
            make_payment(user=9, amount="200"),
            make_payment(user=5, cashback="5"),
            make_payment(user=4, cashback="4"),
        ],
        [
            (1, 1, 200, 0, 0, 200, 0.5),
            (4, 1, 100, 4, -4, 100, 0.75),
            (7, 1, 100, 5, -5, 100, 1.0),
        ],
    ),
    "rfm_scores": make_case(
        [
            *(make_payment(user=user, at="2025-08-14") for user in (1, 2, 3)),
            make_payment(user=3, at="2025-08-24 23:59"),
            make_payment(at="2025-08-25"),
        ],
        [(1, 10, 1, 100, 1, 1, 1), (2, 10, 1, 100, 1, 1, 1), (3, 0, 2, 200, 4, 4, 4)],
    ),
    "activation_funnel": make_case(
        [
            make_payment(at="2024-01-02"),
            make_payment(at="2024-01-10 23:00"),
            make_payment(user=2, at="2024-01-11"),
        ],
        [(JAN, 2, 2, 1, 2, 7.5), ("2024-08-01", 1, 0, 0, 0, None)],
        [*SAMPLE_USERS, {"id_usuario": 2, "data_ativacao": "2024-01-03"}],
    ),
    "cohort_retention": make_case(
        [*SAMPLE_PAYMENTS, make_payment(at="2023-12-31")],
        [(JAN, 0, 2, 1, 0.5, -3, -1.5), (JAN, 1, 2, 1, 0.5, 9, 3.0)],
        [*SAMPLE_USERS, {"id_usuario": 2, "data_ativacao": "2024-01-31"}],
    ),
    "monthly_user_flows": make_case(
        [
            make_payment(at=JAN),
            make_payment(at=MAR),
            make_payment(at="2024-04-01"),
            make_payment(user=2, at=MAR),
        ],
        [
            (JAN, 1, 1, 0, 0, 0),
            (FEB, 0, 0, 0, 0, 1),
            (MAR, 2, 1, 0, 1, 0),
            ("2024-04-01", 1, 0, 1, 0, 1),
        ],
    ),
    "category_bundles": make_case(
        [
            make_payment(),
            make_payment(),
            make_payment(category="b"),
            make_payment(at=FEB),
            make_payment(user=2, category="c"),
            make_payment(user=3, category="c"),
        ],
        [("A + B", 2, 1, 0.25, 2.0)],
    ),
    "executive_dashboard": make_case(
        SAMPLE_PAYMENTS,
        [
            ("gold.kpi_monthly_trend", 2),
            ("gold.kpi_new_users", 1),
            ("gold.kpi_overall", 1),
            ("gold.kpi_rolling_active_users", 2),
        ],
        SAMPLE_USERS,
    ),
    "double_charges": make_case(
        [
            make_payment(),
            *[make_payment(id=2, at="2024-01-10 00:02")] * 2,
            make_payment(id=3, at="2024-01-10 00:04:00.000001"),
        ],
        [(2, 1, "M", 100, "2024-01-10 00:02", 1, 120.0)],
    ),
    "velocity_alerts": make_case(
        [
            *BURST_PAYMENTS,
            *BURST_PAYMENTS,
            make_payment(id=8, at="2024-01-11 00:05"),
            make_payment(id=9, at="2024-01-11 00:05:00.000001"),
        ],
        [(1, "2024-01-11", 1, 5, "2024-01-11 00:05")],
    ),
    "failed_payment_recovery": make_case(
        [
            *(
                make_payment(status="failed", at=timestamp)
                for timestamp in (
                    "2024-01-08 23:59:59.999999",
                    "2024-01-09",
                    "2024-01-10",
                )
            ),
            make_payment(),
        ],
        [("PIX", 3, 1, 1 / 3, 200, 86_400.0)],
    ),
    "amount_outliers": make_case(
        [
            make_payment(amount=amount)
            for amount in ("-9", "10", "10", "15", "15", "20", "20", "50", "50.01")
        ],
        [(1, 1, "A", "50.01", 10, 20)],
    ),
    "cashback_abuse_users": make_case(
        [make_payment(category=name, fee="1", cashback="2.01") for name in ("b", None)]
        * 5
        + [make_payment(user=2, fee="1", cashback="2")] * 10
        + [make_payment(user=3, cashback="9")] * 9,
        [(1, 10, 10, 10, "20.10", "-10.10", "B", "10.05")],
    ),
    "ineligible_transactions": make_case(
        [
            make_payment(at="2024-01-02 23:59"),
            make_payment(at="2024-01-10"),
            make_payment(at="2024-01-11"),
            make_payment(user=2, at=JAN),
        ],
        [
            (1, 1, "2024-01-02 23:59", 100, None, True, True),
            (1, 1, "2024-01-10", 100, None, False, True),
        ],
        [
            {
                "id_usuario": 1,
                "data_ativacao": "2024-01-03",
                "data_nascimento": "2006-01-10",
            }
        ],
    ),
    "merchant_daily_spikes": make_case(
        [
            make_payment(at=JAN),
            *[make_payment(at="2024-01-28")] * 13,
            *[make_payment(at="2024-01-29", cashback="1")] * 10,
            *[make_payment(at=FEB)] * 9,
        ],
        [("M", "2024-01-29", 10, 0.5, 1, 10)],
    ),
    "fraud_loss_report": make_case(
        [
            make_payment(cashback="3"),
            make_payment(cashback="3"),
            make_payment(id=2),
            make_payment(id=3),
        ],
        [("A", "PIX", 4, 3, 2, 2 / 3, 200, 6)],
        fraud_reviews=[
            make_review(1, 1, FEB, True),
            make_review(2, 1, MAR, None),
            make_review(3, 2, FEB, True),
            make_review(4, 2, FEB, False),
        ],
    ),
    "review_turnaround": make_case(
        [make_payment(), make_payment(id=2), make_payment(id=3), make_payment(id=4)],
        [(JAN, 3, 1, 1, 4.0, 2, 0.5)],
        fraud_reviews=[
            make_review(1, 1, "2024-01-17", True),
            make_review(2, 2, "2024-01-11", False),
            make_review(3, 2, "2024-01-17 00:00:01", True),
            make_review(4, 3, FEB, None),
        ],
    ),
    "linked_account_rings": make_case(
        [
            make_payment(cashback="2"),
            make_payment(user=3, cashback="5"),
            make_payment(user=4, cashback="9"),
        ],
        [(1, 1, 3, 7), (2, 1, 3, 7), (3, 1, 3, 7)],
        [
            {"id_usuario": 1, "telefone": "(11) 90000-0001", "email": "none"},
            {
                "id_usuario": 2,
                "telefone": "+55 11 900000001",
                "email": "a@example.test",
            },
            *[{"id_usuario": 3, "email": "A@EXAMPLE.TEST"}] * 2,
            {"id_usuario": 4, "email": "none"},
        ],
    ),
    # In a two-node graph, the seed's score s becomes 1 - 0.85 * s in each of the ten iterations.
    "fraud_risk_propagation": make_case(
        [make_payment(), make_payment(id=2)],
        [
            ("merchant", None, "M", (0.85 - 0.85**11) / 1.85),
            ("user", 1, None, (1 + 0.85**11) / 1.85),
        ],
        fraud_reviews=[make_review(1, 1, FEB, True)],
    ),
    "risk_dashboard": make_case(
        [
            make_payment(),
            make_payment(id=2, fee="1", cashback="3"),
            make_payment(id=3, user=2, fee="1", cashback="2"),
            make_payment(id=4, user=5),
        ],
        [
            (JAN, "any", 2, 2, 200, 5, 100, 3),
            (JAN, "double_charge", 1, 1, 100, 3, 100, 3),
            (JAN, "fraud", 1, 1, 100, 3, 100, 3),
            (JAN, "negative_margin", 2, 2, 200, 5, 100, 3),
        ],
        fraud_reviews=[make_review(1, 2, FEB, True)],
    ),
}
# The worked examples for these queries are in the cashback policy tests.
QUERIES_TESTED_ELSEWHERE = {"cashback_break_even", "promotion_days"}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), CASES[name][0], files=1)
        for name in names
    }
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {
            name: pool.submit(
                lambda name: collect_sorted_rows(
                    QUERIES[name](spark, input_dirs[name])
                ),
                name,
            )
            for name in names
        }


def like(found, wanted):
    parse = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Decimal: Decimal,
    }.get(type(found))
    if isinstance(wanted, float):
        return pytest.approx(wanted)
    return parse(wanted) if parse and isinstance(wanted, str) else wanted


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = CASES[name][1]
    assert [len(row) for row in actual] == [len(row) for row in expected]
    assert actual == [tuple(map(like, *row_pair)) for row_pair in zip(actual, expected)]


def test_every_report_and_risk_query_has_a_worked_example():
    names = {
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("reports", "risk")
    }
    assert names == CASES.keys() | QUERIES_TESTED_ELSEWHERE
