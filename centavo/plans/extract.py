"""A denormalized extract that dashboards can query without joins."""

from pyspark.sql import DataFrame

from centavo.functions.dates import truncate_to_month
from centavo.operators.skew import lookup_join
from centavo.plans.silver import deduplicate_users
from centavo.sources.tables import MONTH_COLUMN, Layout
from centavo.sources.warehouse import Warehouse

DASHBOARD_EXTRACT = "gold.bi_transactions"

FACT_COLUMNS = (
    "transaction_id",
    "user_id",
    "transaction_date",
    MONTH_COLUMN,
    "product_category",
    "merchant_name",
    "payment_method",
    "product_amount",
    "transaction_fee",
    "cashback",
    "loyalty_points",
    "net_revenue",
)
PAYER_COLUMNS = ("gender", "faixa_etaria", "income_range", "state", "activation_date")


def transactions_with_payer(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich the fact table with the payer's profile where available, keeping each fact row exactly once."""
    fact_with_month = fact.withColumn(
        MONTH_COLUMN, truncate_to_month("transaction_date")
    ).select(*FACT_COLUMNS)
    return lookup_join(
        fact_with_month, deduplicate_users(users, *PAYER_COLUMNS), ["user_id"]
    ).select(*FACT_COLUMNS, *PAYER_COLUMNS)


def export_transactions(
    warehouse: Warehouse, fact: DataFrame, users: DataFrame
) -> DataFrame:
    """Overwrite the entire extract, partitioned by month, and return the stored rows."""
    comment = (
        "Transactions with their payer's profile, divided by month, for the dashboards."
    )
    stored_df = warehouse.replace(
        DASHBOARD_EXTRACT,
        transactions_with_payer(fact, users),
        comment,
        Layout(MONTH_COLUMN),
    )
    return stored_df.select(*FACT_COLUMNS, *PAYER_COLUMNS)
