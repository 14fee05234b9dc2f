"""Table jobs that run against a data directory. Each job that writes tables uses its own temporary warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centavo.functions.dates import start_of_day
from centavo.functions.demographics import (
    age_bracket,
    normalize_marital_status,
    normalize_gender,
)
from centavo.functions.phones import extract_digits, phone_rule_name, normalize_phone
from centavo.functions.states import with_state_codes
from centavo.functions.text import upper_strings
from centavo.plans import (
    bronze,
    erasure,
    extract,
    gold,
    history,
    merchants,
    merges,
    metrics,
    refresh,
)
from centavo.plans.ingest import Upload
from centavo.plans.inputs import (
    load_silver_transactions,
    load_silver_users,
    build_full_warehouse,
    read_raw_tables,
    build_silver_warehouse,
    read_clean_transactions,
    read_clean_user_updates,
    read_clean_users,
)
from centavo.plans.lineage import without_lineage
from centavo.plans.load_reports import PREVIEW_ROWS, row_counts
from centavo.settings import AS_OF
from centavo.sources.raw import read_raw
from centavo.sources.tables import MONTH_COLUMN
from centavo.sources.warehouse import Warehouse

# The restatement report covers corrections from the last seven days.
RESTATED_SINCE = AS_OF - timedelta(days=6)


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold, run the quality gate, and report on every stored table."""
    return refresh.full_refresh(
        Warehouse.temporary(spark), *read_raw_tables(spark, data_dir), AS_OF
    ).report()


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers without running the quality gate, and return each table's row count."""
    warehouse = build_full_warehouse(spark, data_dir)
    return row_counts({name: warehouse.read(name) for name in refresh.TABLES})


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw users into the bronze layer unchanged."""
    return without_lineage(
        bronze.load_users(
            Warehouse.temporary(spark), read_raw(spark, data_dir, "raw_users")
        )
    )


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transactions into the bronze layer unchanged."""
    raw = read_raw(spark, data_dir, "raw_transactions")
    return without_lineage(bronze.load_transactions(Warehouse.temporary(spark), raw))


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver users with English column names, normalized values, an age bracket and uppercase strings."""
    warehouse = Warehouse.temporary(spark)
    return without_lineage(load_silver_users(warehouse, data_dir))


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver transactions with uppercase strings."""
    warehouse = Warehouse.temporary(spark)
    return without_lineage(load_silver_transactions(warehouse, data_dir))


def gold_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension: every profile with its lifetime metrics."""
    return without_lineage(gold.load_dim_users(build_silver_warehouse(spark, data_dir)))


def gold_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table: every transaction with its net revenue and cashback ratios."""
    warehouse = Warehouse.temporary(spark)
    load_silver_transactions(warehouse, data_dir)
    return without_lineage(gold.load_fact_transactions(warehouse))


def gold_dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merchant dimension: every merchant with its main category, lifetime metrics and customers."""
    return without_lineage(
        merchants.load_dim_merchants(
            Warehouse.temporary(spark), read_clean_transactions(spark, data_dir)
        )
    )


def gold_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime metrics for every payer, including those missing from the user dimension."""
    return gold.user_metrics(read_clean_transactions(spark, data_dir))


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five most recent transactions in the fact table."""
    fact = gold_fact_transactions(spark, data_dir)
    return fact.orderBy(F.desc("transaction_date"), *fact.columns).limit(PREVIEW_ROWS)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories in the fact table by transaction count."""
    return gold.largest_categories(gold_fact_transactions(spark, data_dir))


def phone_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and normalized phone number, with the normalization rule applied."""
    digits = F.col("digits")
    return (
        _read_raw_user_column(spark, data_dir, "telefone")
        .withColumn("digits", extract_digits("telefone"))
        .withColumns(
            {"phone": normalize_phone(digits), "phone_rule": phone_rule_name(digits)}
        )
        .drop("digits")
    )


def gender_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and normalized gender."""
    return _read_raw_user_column(spark, data_dir, "genero").withColumn(
        "gender", normalize_gender("genero")
    )


def marital_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw and normalized marital status."""
    normalized = F.upper(normalize_marital_status("estado_civil"))
    return _read_raw_user_column(spark, data_dir, "estado_civil").withColumn(
        "marital_status", normalized
    )


def user_age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's birth date and age bracket."""
    bracket = age_bracket("data_nascimento", AS_OF)
    return _read_raw_user_column(spark, data_dir, "data_nascimento").withColumn(
        "faixa_etaria", bracket
    )


def state_to_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's state before and after mapping official names to UF codes."""
    return with_state_codes(
        _read_raw_user_column(spark, data_dir, "estado").withColumn(
            "state", F.col("estado")
        )
    )


def upper_cased_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw users with all string columns uppercased and no other cleaning."""
    return upper_strings(read_raw(spark, data_dir, "raw_users"))


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded CSV lines, and return each with its parsed transaction or quarantine reason."""
    upload = Upload.of_transactions(Warehouse.temporary(spark))
    upload.load(read_raw(spark, data_dir, "transaction_csv_lines"))
    return upload.outcomes()


def load_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded JSON lines, and return each with its parsed user or quarantine reason."""
    upload = Upload.of_users(Warehouse.temporary(spark))
    upload.load(read_raw(spark, data_dir, "user_json_lines"))
    return upload.outcomes()


def silver_users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user change feed into the silver users and return the result."""
    warehouse = Warehouse.temporary(spark)
    load_silver_users(warehouse, data_dir)
    return without_lineage(
        merges.merge_users(warehouse, read_raw(spark, data_dir, "user_updates"), AS_OF)
    )


def fact_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving, corrected and deleted transactions into the fact table and return the result."""
    warehouse = Warehouse.temporary(spark)
    merges.load_monthly_fact(warehouse, read_clean_transactions(spark, data_dir))
    restatement = merges.merge_transactions(
        warehouse, read_raw(spark, data_dir, "transaction_updates")
    )
    return without_lineage(restatement.after).drop(MONTH_COLUMN)


def user_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh lifetime metrics for the users affected by the change feed and return the full metrics table."""
    warehouse = Warehouse.temporary(spark)
    merges.load_monthly_fact(warehouse, read_clean_transactions(spark, data_dir))
    metrics.load_user_metrics(warehouse)
    restatement = merges.merge_transactions(
        warehouse, read_raw(spark, data_dir, "transaction_updates")
    )
    return without_lineage(metrics.refresh_user_metrics(warehouse, restatement))


def dim_users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both change feeds incrementally and return the updated user dimension."""
    warehouse = Warehouse.temporary(spark)
    load_silver_users(warehouse, data_dir)
    merges.load_monthly_fact(warehouse, read_clean_transactions(spark, data_dir))
    metrics.load_user_metrics(warehouse)
    feeds = (
        read_raw(spark, data_dir, feed)
        for feed in ("user_updates", "transaction_updates")
    )
    return without_lineage(refresh.incremental_refresh(warehouse, *feeds, AS_OF))


def fact_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the partitions affected by the last week's corrections, and report monthly totals before and after."""
    warehouse = Warehouse.temporary(spark)
    updates = read_raw(spark, data_dir, "transaction_updates")
    is_recent = F.col("updated_at") >= start_of_day(RESTATED_SINCE)
    merges.load_monthly_fact(
        warehouse, read_clean_transactions(spark, data_dir), updates.where(~is_recent)
    )
    return merges.merge_transactions(warehouse, updates.where(is_recent)).report()


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers, erase the deleted accounts, and report what was erased and retained per table."""
    deleted = erasure.deleted_accounts(read_raw(spark, data_dir, "user_updates"))
    return erasure.erase_users(build_full_warehouse(spark, data_dir), deleted)


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD Type 2 history of each user's income range, occupation and device."""
    users = read_clean_users(spark, data_dir)
    updates = read_clean_user_updates(spark, data_dir)
    return without_lineage(
        history.load_user_history(Warehouse.temporary(spark), users, updates)
    )


def bi_transactions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard extract: every transaction with its payer's profile."""
    fact = gold.fact_transactions(read_clean_transactions(spark, data_dir))
    return extract.export_transactions(
        Warehouse.temporary(spark), fact, read_clean_users(spark, data_dir)
    )


def _read_raw_user_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_users").select(
        F.col("id_usuario").alias("user_id"), column
    )
