"""Inputs for the built-in queries: tables from a data directory, cleaned on read or loaded into silver."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from centavo.plans import bronze, silver
from centavo.plans.refresh import load_layers
from centavo.session import run_concurrently
from centavo.settings import AS_OF
from centavo.sources.raw import read_raw
from centavo.sources.warehouse import Warehouse


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw users and raw transactions."""
    return read_raw(spark, data_dir, "raw_users"), read_raw(
        spark, data_dir, "raw_transactions"
    )


def read_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw users."""
    return silver.clean_users(read_raw(spark, data_dir, "raw_users"), AS_OF)


def read_clean_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the user change feed."""
    return silver.clean_users(read_raw(spark, data_dir, "user_updates"), AS_OF)


def read_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw transactions."""
    return silver.clean_transactions(read_raw(spark, data_dir, "raw_transactions"))


def load_silver_users(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the users into bronze and silver, and return the silver rows."""
    bronze.load_users(warehouse, read_raw(warehouse.spark, data_dir, "raw_users"))
    return silver.load_users(warehouse, AS_OF)


def load_silver_transactions(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the transactions into bronze and silver, and return the silver rows."""
    bronze.load_transactions(
        warehouse, read_raw(warehouse.spark, data_dir, "raw_transactions")
    )
    return silver.load_transactions(warehouse)


def build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a temporary warehouse with users and transactions loaded into bronze and silver."""
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        (
            partial(load, warehouse, data_dir)
            for load in (load_silver_users, load_silver_transactions)
        ),
    )
    return warehouse


def build_full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a temporary warehouse with all six bronze, silver and gold tables."""
    warehouse = Warehouse.temporary(spark)
    load_layers(warehouse, *read_raw_tables(spark, data_dir), AS_OF, by_layer=True)
    return warehouse
