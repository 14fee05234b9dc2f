"""The gold layer: a user dimension with lifetime metrics, and a transaction fact table with margins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.dates import truncate_to_month
from centavo.functions.money import MONEY_TYPE, sum_counts, safe_divide, total
from centavo.operators.skew import lookup_join
from centavo.plans import silver
from centavo.plans.lineage import with_lineage
from centavo.plans.load_reports import log_row_count, log_rows
from centavo.sources.schemas import OPTIONAL_COLUMNS, TRANSACTION_COLUMNS
from centavo.sources.tables import MONTH_COLUMN, Layout
from centavo.sources.warehouse import Warehouse

DIM_USERS = "gold.dim_users"
FACT_TRANSACTIONS = "gold.fact_transactions"

DIMENSION_COMMENT = "User dimension: profile, lifetime volume, incentives, average ticket, first and last transaction."
FACT_COMMENT = "Transaction fact with net revenue and cashback ratios."
# The fact table is partitioned by month so a merge can skip most files. The partition column is hidden from readers.
FACT_LAYOUT = Layout(
    MONTH_COLUMN, shown=f"SELECT * EXCEPT ({MONTH_COLUMN}) FROM {{rows}}"
)

METRIC_COLUMNS = (
    "tpv_lifetime",
    "total_cashback",
    "total_loyalty_points",
    "ticket_medio",
    "total_transactions",
    "first_transaction_date",
    "last_transaction_date",
)
TOP_CATEGORIES_LIMIT = 20


def user_metrics(transactions: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per ``user_id``, regardless of transaction status. Supports streaming DataFrames."""
    volume = total("product_amount")
    count = F.count("*")
    return transactions.groupBy("user_id").agg(
        volume.alias("tpv_lifetime"),
        total("cashback").alias("total_cashback"),
        sum_counts("loyalty_points").alias("total_loyalty_points"),
        safe_divide(volume, count).alias("ticket_medio"),
        count.alias("total_transactions"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def dim_users(users: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join silver users to their ``user_metrics``. Metrics are null, not 0, for users with no transactions."""
    return lookup_join(
        users.select(*silver.PROFILE_COLUMNS),
        metrics.select("user_id", *METRIC_COLUMNS),
        ["user_id"],
    )


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Build the fact table from silver transactions, adding net revenue and the ratios of cashback to fee and amount."""
    return transactions.select(
        *(name for name in TRANSACTION_COLUMNS if name not in OPTIONAL_COLUMNS),
        (F.col("transaction_fee") - F.col("cashback"))
        .try_cast(MONEY_TYPE)
        .alias("net_revenue"),
        _cashback_share_of("transaction_fee").alias("cashback_fee_ratio"),
        _cashback_share_of("product_amount").alias("cashback_tpv_ratio"),
    )


def with_month(transactions: DataFrame) -> DataFrame:
    """Add the month column used to partition the fact table."""
    return transactions.withColumn(MONTH_COLUMN, truncate_to_month("transaction_date"))


def count_by_category(fact: DataFrame) -> DataFrame:
    """Count the transactions in each product category."""
    return fact.groupBy("product_category").agg(F.count("*").alias("transactions"))


def category_sort_order() -> list[Column]:
    """Return the sort order for reporting ``count_by_category`` results."""
    return [F.desc("transactions"), F.asc_nulls_last("product_category")]


def largest_categories(fact: DataFrame, limit: int = TOP_CATEGORIES_LIMIT) -> DataFrame:
    """Return the top categories by transaction count."""
    return count_by_category(fact).orderBy(*category_sort_order()).limit(limit)


def load_dim_users(warehouse: Warehouse, metrics: DataFrame | None = None) -> DataFrame:
    """Rebuild ``gold.dim_users`` from the silver tables and return the stored rows.

    Pass up-to-date ``metrics`` to avoid scanning the transactions.
    """
    if metrics is None:
        metrics = user_metrics(warehouse.read(silver.TRANSACTIONS))
    return publish(
        warehouse,
        DIM_USERS,
        dim_users(warehouse.read(silver.USERS), metrics),
        DIMENSION_COMMENT,
    )


def load_fact_transactions(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``gold.fact_transactions`` from the silver transactions table and return the stored rows."""
    fact = fact_transactions(warehouse.read(silver.TRANSACTIONS))
    stored_df = publish(
        warehouse, FACT_TRANSACTIONS, with_month(fact), FACT_COMMENT, FACT_LAYOUT
    )
    log_rows("Largest categories", largest_categories(stored_df), TOP_CATEGORIES_LIMIT)
    return stored_df


def publish(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    comment: str,
    layout: Layout = Layout(),
) -> DataFrame:
    """Overwrite a gold table, log its row count and a preview, and return the stored rows."""
    stored_df = warehouse.replace(name, with_lineage(rows, "gold"), comment, layout)
    log_row_count(name, stored_df)
    log_rows(f"Preview of {name}", stored_df)
    return stored_df


def _cashback_share_of(denominator_col: str) -> Column:
    ratio = F.when(
        F.col(denominator_col) > 0, F.col("cashback") / F.col(denominator_col)
    )
    # The cast rounds half away from zero. A ratio that overflows the type becomes null instead of failing the load.
    return ratio.try_cast("decimal(18,4)")
