"""Lineage columns that record when each row was loaded into its layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = {
    "bronze": "_bronze_ingestion_timestamp",
    "silver": "_silver_processing_timestamp",
    "gold": "_gold_processing_timestamp",
}


def with_lineage(df: DataFrame, layer: str) -> DataFrame:
    """Add the load timestamp for ``layer``, replacing any upstream lineage column."""
    return without_lineage(df).withColumn(LINEAGE_COLUMNS[layer], F.current_timestamp())


def without_lineage(df: DataFrame) -> DataFrame:
    """Drop the lineage columns, leaving only the business columns, which are stable across runs."""
    return df.drop(*LINEAGE_COLUMNS.values())
