"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, adding ``table_name`` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )
