"""Entry points that run the risk jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from centavo.plans.inputs import read_clean_transactions, read_clean_users
from centavo.plans.lineage import without_lineage
from centavo.reports.dashboards import RISK_EXPOSURE, publish_fraud_tables
from centavo.risk import fraud, propagation, rings, rules, sequences
from centavo.sources.raw import read_raw
from centavo.sources.warehouse import Warehouse


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: same user, merchant and amount within two minutes, with different IDs."""
    return sequences.double_charges(read_clean_transactions(spark, data_dir))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a user made five or more transactions within ten minutes."""
    return sequences.velocity_alerts(read_clean_transactions(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed payments recovered within a day, and the volume lost, by payment method."""
    return sequences.failed_payment_recovery(read_clean_transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is a high outlier for their category."""
    return rules.amount_outliers(read_clean_transactions(spark, data_dir))


def cashback_abuse_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent users whose cashback exceeds twice their fees."""
    return rules.cashback_abusers(read_clean_transactions(spark, data_dir))


def ineligible_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made before the user's activation date or by a minor."""
    return rules.ineligible_transactions(
        read_clean_transactions(spark, data_dir), read_clean_users(spark, data_dir)
    )


def merchant_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a merchant's transaction count spiked above its trailing baseline."""
    return rules.merchant_spikes(read_clean_transactions(spark, data_dir))


def fraud_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviewed and fraudulent transactions, and lost volume and cashback, by category and payment method."""
    return fraud.fraud_losses(
        read_clean_transactions(spark, data_dir),
        read_raw(spark, data_dir, "fraud_reviews"),
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review turnaround time, overturned verdicts and fraud caught in time, by month."""
    return fraud.review_turnaround(
        read_clean_transactions(spark, data_dir),
        read_raw(spark, data_dir, "fraud_reviews"),
    )


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts transitively linked by shared phone numbers or emails, with each ring's total cashback."""
    return rings.account_rings(
        read_clean_users(spark, data_dir), read_clean_transactions(spark, data_dir)
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and merchants by graph proximity to confirmed fraud, to prioritise reviews."""
    return propagation.propagate_risk(
        read_clean_transactions(spark, data_dir),
        read_raw(spark, data_dir, "fraud_reviews"),
    )


def risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk exposure and fraud loss tables, and return the monthly exposure per risk signal."""
    inputs = (
        read_clean_transactions(spark, data_dir),
        read_clean_users(spark, data_dir),
        read_raw(spark, data_dir, "fraud_reviews"),
    )
    return without_lineage(
        publish_fraud_tables(Warehouse.temporary(spark), *inputs)[RISK_EXPOSURE]
    )
