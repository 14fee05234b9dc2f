"""The merchant dimension. Merchants have no source table, so it is derived from the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import net_revenue_total, total
from centavo.plans.lineage import with_lineage
from centavo.sources.warehouse import Warehouse

DIM_MERCHANTS = "gold.dim_merchants"


def dim_merchants(transactions: DataFrame) -> DataFrame:
    """Compute lifetime metrics, exact distinct customer count and most frequent category for each non-null merchant."""
    sales = transactions.where(F.col("merchant_name").isNotNull())
    customer_counts = sales.groupBy("merchant_name").agg(
        F.count_distinct("user_id").alias("customers")
    )

    category = F.col("product_category")
    category_sort_key = F.struct(category.isNull(), -F.col("rows"), category)
    return (
        sales.groupBy("merchant_name", category)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.sum(name).alias(name)
                for name in ("product_amount", "transaction_fee", "cashback")
            ),
            F.min("transaction_date").alias("earliest"),
            F.max("transaction_date").alias("latest"),
        )
        .groupBy("merchant_name")
        .agg(
            F.min_by(category, category_sort_key).alias("main_category"),
            F.sum("rows").alias("total_transactions"),
            total("product_amount").alias("tpv_lifetime"),
            total("cashback").alias("total_cashback"),
            net_revenue_total().alias("net_revenue"),
            F.min("earliest").alias("first_transaction_date"),
            F.max("latest").alias("last_transaction_date"),
        )
        .join(customer_counts, "merchant_name")
    )


def load_dim_merchants(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Overwrite ``gold.dim_merchants`` and return the stored rows."""
    comment = "Merchant dimension: main category, lifetime volume, cashback, net revenue and customers."
    return warehouse.replace(
        DIM_MERCHANTS, with_lineage(dim_merchants(transactions), "gold"), comment
    )
