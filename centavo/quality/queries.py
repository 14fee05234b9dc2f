"""Data quality jobs that run on a data directory. Checks load the tables they need into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.dates import truncate_to_month
from centavo.operators.unions import union_with_table_name
from centavo.plans import bronze, silver
from centavo.plans.inputs import (
    build_full_warehouse,
    read_raw_tables,
    build_silver_warehouse,
    read_clean_transactions,
    read_clean_users,
)
from centavo.quality import diagnostics, drift, matching, spellings
from centavo.quality.gate import run_checks, run_gate
from centavo.quality.quarantine import quarantine_transactions
from centavo.quality.suites import ALL_CHECKS, BRONZE_CHECKS, GOLD_CHECKS, SILVER_CHECKS
from centavo.sources.raw import read_raw
from centavo.sources.warehouse import Warehouse


def dq_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze checks and return the number of failing rows for each."""
    warehouse = Warehouse.temporary(spark)
    raw_users, raw_transactions = read_raw_tables(spark, data_dir)
    bronze.load_users(warehouse, raw_users)
    bronze.load_transactions(warehouse, raw_transactions)
    return run_checks(warehouse, BRONZE_CHECKS).checks()


def dq_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks and return the number of failing rows for each."""
    return run_checks(build_silver_warehouse(spark, data_dir), SILVER_CHECKS).checks()


def dq_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold checks and return the number of failing rows for each."""
    return run_checks(build_full_warehouse(spark, data_dir), GOLD_CHECKS).checks()


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver and gold check totals and whether the quality gate passed."""
    return run_gate(build_full_warehouse(spark, data_dir)).summary()


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check outcome for each of the six tables, to show the layer where failures originate."""
    run = run_checks(build_full_warehouse(spark, data_dir), ALL_CHECKS)
    return run.table_outcomes().drop("error_message")


def dq_quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions quarantined for failing a silver check, with all their failure reasons."""
    quarantined = quarantine_transactions(
        Warehouse.temporary(spark), read_clean_transactions(spark, data_dir)
    )
    return quarantined.select(
        "transaction_id",
        "user_id",
        "transaction_date",
        "product_amount",
        "status",
        "reasons",
    )


def dq_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the silver accepted-value checks, with their frequencies."""
    tables = {
        silver.USERS: read_clean_users(spark, data_dir),
        silver.TRANSACTIONS: read_clean_transactions(spark, data_dir),
    }
    return union_with_table_name(
        {
            name: diagnostics.unexpected_values(df, SILVER_CHECKS[name])
            for name, df in tables.items()
        }
    )


def dq_monthly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows by month for each silver transaction check, to show when a failure began."""
    transactions = read_clean_transactions(spark, data_dir).withColumn(
        "month_start", truncate_to_month("transaction_date")
    )
    return diagnostics.count_failures_by(
        transactions, SILVER_CHECKS[silver.TRANSACTIONS], "month_start"
    )


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables, and whether their rows are identical or conflicting."""
    keys = {"raw_users": "id_usuario", "raw_transactions": "transaction_id"}
    return union_with_table_name(
        {
            name: diagnostics.find_duplicate_keys(
                read_raw(spark, data_dir, name), keys[name]
            )
            for name in keys
        }
    )


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact and dimension totals, attributing differences to missing, unknown and duplicate users."""
    return diagnostics.reconcile_fact_and_dimension(
        read_clean_users(spark, data_dir), read_clean_transactions(spark, data_dir)
    )


def phone_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cleaning rule the phone numbers matched, and how many are usable after cleaning."""
    return diagnostics.phone_rule_audit(read_raw(spark, data_dir, "raw_users"))


def state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a code for each state spelling, including those the exact mapping misses."""
    states = read_raw(spark, data_dir, "state_regions")
    return matching.propose_state_codes(read_raw(spark, data_dir, "raw_users"), states)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of each category, payment method and merchant to the most frequent spelling."""
    columns = ["product_category", "payment_method", "merchant_name"]
    return spellings.spelling_variants(
        read_clean_transactions(spark, data_dir), columns
    )


def duplicate_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs of likely duplicate users, with the same birth date and similar names."""
    return matching.find_duplicate_users(read_clean_users(spark, data_dir))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each category's amount distribution."""
    return drift.amount_drift(read_clean_transactions(spark, data_dir))
