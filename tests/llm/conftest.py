import pytest
from pyspark.sql import DataFrame, SparkSession

from centavo.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return documents with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return materialize(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []))
