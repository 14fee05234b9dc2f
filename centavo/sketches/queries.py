"""Entry points that run the approximate queries and sampling jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from centavo.operators.sampling import stratified_sample
from centavo.operators.unions import union_with_table_name
from centavo.plans.inputs import read_clean_transactions
from centavo.sketches import active_users, profiles
from centavo.sources.raw import read_raw
from centavo.sources.warehouse import Warehouse

AUDIT_ROWS_PER_CATEGORY = 200
AUDIT_COLUMNS = (
    "product_category",
    "transaction_id",
    "user_id",
    "transaction_date",
    "product_amount",
    "cashback",
)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time active users per category from stored daily sketches."""
    sketches = active_users.load_daily_sketches(
        Warehouse.temporary(spark), read_clean_transactions(spark, data_dir)
    )
    return active_users.active_users_by_period(sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts by category and payment method."""
    return profiles.amount_percentiles(read_clean_transactions(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, merchants and products that account for at least 0.5% of all transactions."""
    return profiles.heavy_hitters(
        read_clean_transactions(spark, data_dir),
        ["user_id", "merchant_name", "product_name"],
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw user and transaction columns: nulls, empty strings, max length and approximate distinct count."""
    tables = ("raw_users", "raw_transactions")
    return union_with_table_name(
        {
            table: profiles.column_profile(read_raw(spark, data_dir, table))
            for table in tables
        }
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 transactions per category, with weights, for manual audit."""
    transactions = read_clean_transactions(spark, data_dir).select(*AUDIT_COLUMNS)
    return stratified_sample(
        transactions, ["product_category"], AUDIT_ROWS_PER_CATEGORY
    )
