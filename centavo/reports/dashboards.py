"""Build and publish the tables for the five dashboards.

They are computed from the stored fact table and user dimension, so they include all merged corrections. BI tools
can then read a few small tables instead of aggregating the fact table on every page load.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from centavo.plans import silver
from centavo.plans.gold import DIM_USERS, FACT_TRANSACTIONS, publish
from centavo.reports import (
    activity,
    cashback_policy,
    customers,
    finance,
    incentives,
    kpis,
)
from centavo.risk import exposure, fraud, rules, sequences
from centavo.sources.warehouse import Warehouse

RISK_EXPOSURE = "gold.risk_dashboard"
FRAUD_LOSSES = "gold.fraud_loss_report"


@dataclass(frozen=True)
class GoldLayer:
    """Gold-layer inputs for computing dashboard tables."""

    fact: DataFrame
    users: DataFrame
    as_of: date


# Each table is named after the predefined query that produces the same report from a data directory.
DASHBOARDS: dict[str, dict[str, Callable[[GoldLayer], DataFrame]]] = {
    "executive": {
        "kpi_overall": lambda gold: kpis.headline_metrics(gold.fact),
        "kpi_monthly_trend": lambda gold: kpis.monthly_trend(gold.fact),
        "kpi_new_users": lambda gold: kpis.new_user_share(gold.users, gold.as_of),
        "kpi_rolling_active_users": lambda gold: activity.rolling_active_users(
            gold.fact
        ),
    },
    "financial": {
        "kpi_by_product_category": lambda gold: kpis.metrics_by(
            gold.fact, "product_category"
        ),
        "revenue_to_date": lambda gold: finance.revenue_to_date(gold.fact),
        "net_revenue_bridge": lambda gold: finance.net_revenue_bridge(gold.fact),
        "top_loss_merchants": lambda gold: finance.top_loss_merchants(gold.fact),
    },
    "incentives": {
        "kpi_by_income_range": lambda gold: kpis.metrics_by_payer(
            gold.fact, gold.users, "income_range"
        ),
        "cashback_repeat_purchase": lambda gold: incentives.repeat_purchases(gold.fact),
        "cashback_cap_savings": lambda gold: incentives.cashback_cap_savings(gold.fact),
        "cashback_break_even": lambda gold: cashback_policy.break_even_rates(gold.fact),
        "promotion_days": lambda gold: cashback_policy.promotion_days(gold.fact),
    },
    "customers": {
        "user_base_profile": lambda gold: customers.user_base_profile(
            gold.users, gold.fact
        ),
        "user_value_deciles": lambda gold: customers.value_deciles(gold.fact),
        "cohort_retention": lambda gold: activity.cohort_retention(
            gold.users, gold.fact
        ),
        "monthly_user_flows": lambda gold: activity.monthly_user_flows(gold.fact),
    },
    "risk": {
        "cashback_abuse_users": lambda gold: rules.cashback_abusers(gold.fact),
        "ineligible_transactions": lambda gold: rules.ineligible_transactions(
            gold.fact, gold.users
        ),
        "merchant_daily_spikes": lambda gold: rules.merchant_spikes(gold.fact),
        "velocity_alerts": lambda gold: sequences.velocity_alerts(gold.fact),
    },
}


def publish_dashboard(
    warehouse: Warehouse, dashboard: str, as_of: date, reviews: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Overwrite the gold tables for one of the ``DASHBOARDS`` and return the published DataFrames by table name.

    If analyst ``reviews`` are provided, the risk dashboard also includes the fraud tables. These are built from the
    silver transactions because they need the payment status, which the fact table lacks.
    """
    # Reading by file pins each table to its current snapshot, even if a merge is published concurrently.
    gold = GoldLayer(
        warehouse.table(FACT_TRANSACTIONS).read_view(),
        warehouse.table(DIM_USERS).read_view(),
        as_of,
    )
    comment = f"Figures for the {dashboard} dashboard, as of {as_of}."
    reports = {
        f"gold.{table}": build_report
        for table, build_report in DASHBOARDS[dashboard].items()
    }
    published = {
        name: publish(warehouse, name, build_report(gold), comment)
        for name, build_report in reports.items()
    }
    if dashboard == "risk" and reviews is not None:
        published |= publish_fraud_tables(
            warehouse, warehouse.read(silver.TRANSACTIONS), gold.users, reviews
        )
    return published


def publish_fraud_tables(
    warehouse: Warehouse, transactions: DataFrame, users: DataFrame, reviews: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the monthly risk exposure and fraud loss tables and return the published DataFrames by table name."""
    tables = {
        RISK_EXPOSURE: (
            exposure.risk_exposure(transactions, users, reviews),
            "Monthly rows, volume and cashback under each risk signal and under any, with the part that was fraud.",
        ),
        FRAUD_LOSSES: (
            fraud.fraud_losses(transactions, reviews),
            "Reviewed and fraudulent transactions, and the volume and cashback lost, by category and payment method.",
        ),
    }
    return {
        name: publish(warehouse, name, df, comment)
        for name, (df, comment) in tables.items()
    }
