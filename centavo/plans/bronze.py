"""The bronze layer: unmodified raw tables with an ingestion timestamp."""

from pyspark.sql import DataFrame

from centavo.plans.lineage import with_lineage
from centavo.plans.load_reports import log_rows
from centavo.sources.schemas import validate_schema
from centavo.sources.warehouse import Warehouse

USERS = "bronze.users"
TRANSACTIONS = "bronze.transactions"


def load_users(warehouse: Warehouse, raw_users: DataFrame) -> DataFrame:
    """Overwrite ``bronze.users`` with the raw users and return the stored rows."""
    return _load_table(
        warehouse,
        USERS,
        validate_schema(raw_users, "raw_users"),
        "User profiles exactly as delivered.",
    )


def load_transactions(warehouse: Warehouse, raw_transactions: DataFrame) -> DataFrame:
    """Overwrite ``bronze.transactions`` with the raw transactions and return the stored rows."""
    validated_df = validate_schema(raw_transactions, "raw_transactions")
    return _load_table(
        warehouse, TRANSACTIONS, validated_df, "Transactions exactly as delivered."
    )


def _load_table(
    warehouse: Warehouse, name: str, raw_df: DataFrame, comment: str
) -> DataFrame:
    stored_df = warehouse.replace(name, with_lineage(raw_df, "bronze"), comment)
    log_rows(f"Preview of {name}", stored_df)
    return stored_df
