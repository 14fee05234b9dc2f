"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from centavo.plans.inputs import (
    build_full_warehouse,
    read_clean_transactions,
    read_clean_user_updates,
    read_clean_users,
)
from centavo.plans.load_reports import row_counts
from centavo.quality.spellings import with_standard_spelling
from centavo.reports import (
    activity,
    cashback_policy,
    customers,
    dashboards,
    finance,
    incentives,
    kpis,
    loyalty,
    refunds,
)
from centavo.settings import AS_OF
from centavo.sources.raw import read_raw


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall headline KPIs as a single row."""
    return kpis.headline_metrics(read_clean_transactions(spark, data_dir))


def kpi_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial and incentive metrics by category, to identify loss-making categories."""
    return kpis.metrics_by(read_clean_transactions(spark, data_dir), "product_category")


def kpi_by_standard_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial and incentive metrics by category, after standardizing category spellings."""
    transactions = with_standard_spelling(
        read_clean_transactions(spark, data_dir), "product_category"
    )
    return kpis.metrics_by(transactions, "product_category")


def kpi_by_income_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial and incentive metrics by the payer's income range."""
    return kpis.metrics_by_payer(
        read_clean_transactions(spark, data_dir),
        read_clean_users(spark, data_dir),
        "income_range",
    )


def kpi_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of users activated in the month of ``AS_OF``."""
    return kpis.new_user_share(read_clean_users(spark, data_dir), AS_OF)


def fact_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by transaction count."""
    return kpis.category_ranking(read_clean_transactions(spark, data_dir))


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly headline KPIs with month-over-month and year-over-year growth."""
    return kpis.monthly_trend(read_clean_transactions(spark, data_dir))


def kpi_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every combination of category, payment method and income range, with all subtotals."""
    return kpis.segment_cube(
        read_clean_transactions(spark, data_dir), read_clean_users(spark, data_dir)
    )


def kpi_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics by payer state, by macro region and overall."""
    regions = read_raw(spark, data_dir, "state_regions")
    return kpis.geography_rollup(
        read_clean_transactions(spark, data_dir),
        read_clean_users(spark, data_dir),
        regions,
    )


def kpi_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active users for each day."""
    return activity.rolling_active_users(read_clean_transactions(spark, data_dir))


def kpi_income_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics by the payer's income range as of the payment time."""
    users = read_clean_users(spark, data_dir)
    updates = read_clean_user_updates(spark, data_dir)
    return finance.income_at_purchase(
        read_clean_transactions(spark, data_dir), users, updates
    )


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue by category, with month-to-date and year-to-date totals."""
    return finance.revenue_to_date(read_clean_transactions(spark, data_dir))


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume per payment status by month and payment method."""
    return finance.payment_status_breakdown(read_clean_transactions(spark, data_dir))


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's month-over-month change in net revenue into volume, fee and cashback effects."""
    return finance.net_revenue_bridge(read_clean_transactions(spark, data_dir))


def top_loss_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten merchants with the largest net losses in each category."""
    return finance.top_loss_merchants(read_clean_transactions(spark, data_dir))


def cashback_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day same-merchant repeat purchase rate by category and cashback band."""
    return incentives.repeat_purchases(read_clean_transactions(spark, data_dir))


def cashback_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the savings from capping cashback at 20.00 per user per month."""
    return incentives.cashback_cap_savings(read_clean_transactions(spark, data_dir))


def cashback_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cashback rate cap at which each loss-making category would break even."""
    return cashback_policy.break_even_rates(read_clean_transactions(spark, data_dir))


def promotion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred promotion days with their volume uplift and net revenue cost."""
    return cashback_policy.promotion_days(read_clean_transactions(spark, data_dir))


def loyalty_points_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily loyalty points statement."""
    return incentives.loyalty_statements(read_clean_transactions(spark, data_dir))


def loyalty_points_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spent, expired and outstanding loyalty points by expiry month, using FIFO redemption."""
    redemptions = read_raw(spark, data_dir, "loyalty_redemptions")
    return loyalty.points_liability(
        read_clean_transactions(spark, data_dir), redemptions, AS_OF
    )


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its purchase and report cashback that should have been reversed but was not."""
    return refunds.match_refunds(
        read_raw(spark, data_dir, "refunds"), read_clean_transactions(spark, data_dir)
    )


def user_base_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and value of the user base by each profile attribute."""
    return customers.user_base_profile(
        read_clean_users(spark, data_dir), read_clean_transactions(spark, data_dir)
    )


def user_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration of volume, cashback and net revenue by payer decile."""
    return customers.value_deciles(read_clean_transactions(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_clean_transactions(spark, data_dir), AS_OF)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-purchase conversion and time to first purchase for each month's new users."""
    return activity.activation_funnel(
        read_clean_users(spark, data_dir), read_clean_transactions(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and net revenue for each activation cohort."""
    return activity.cohort_retention(
        read_clean_users(spark, data_dir), read_clean_transactions(spark, data_dir)
    )


def monthly_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time, retained, returning and lapsed users by month."""
    return activity.monthly_user_flows(read_clean_transactions(spark, data_dir))


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four categories that users frequently buy in the same month."""
    return incentives.category_bundles(read_clean_transactions(spark, data_dir))


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, publish the executive dashboard tables from the gold layer, and return row counts."""
    return row_counts(
        dashboards.publish_dashboard(
            build_full_warehouse(spark, data_dir), "executive", AS_OF
        )
    )
