"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from centavo.sources.schemas import TABLE_COLUMNS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {
    "date": date.fromisoformat,
    "decimal(18,2)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}

# Disable automatic broadcasts so joins use the same strategy as they would on a large cluster.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A synthetic user and payment that pass every quality check.
CLEAN_USER = {
    "id_usuario": 1,
    "nome": "Ana",
    "email": "ana@example.test",
    "telefone": "11900000001",
    "ocupacao": "Estudante",
    "faixa_renda": "Média",
    "estado": "BAHIA",
    "data_ativacao": "2024-01-01",
}
CLEAN_PAYMENT = {
    "transaction_id": 1,
    "user_id": 1,
    "transaction_date": "2024-01-10 12:00",
    "product_amount": "100.00",
    "transaction_fee": "2.00",
    "cashback": "1.00",
    "status": "paid",
}


def create_arrow_table(table_name: str, rows: list[dict[str, Any]]) -> pa.Table:
    """Build an input table in Arrow. Missing columns are null; dates, timestamps and decimals may be strings."""

    def parse_value(value: Any, data_type: str) -> Any:
        return (
            PARSERS[data_type](value)
            if isinstance(value, str) and data_type in PARSERS
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [parse_value(row.get(name), data_type) for row in rows],
                ARROW_TYPES[data_type],
            )
            for name, data_type in TABLE_COLUMNS[table_name].items()
        }
    )


def create_df(
    spark: SparkSession, table_name: str, rows: list[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame with an input table's schema, converting rows with ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), to_ddl(TABLE_COLUMNS[table_name])
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floating-point columns last so rounding doesn't affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_columns
        ],
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. ``explain`` only prints it, and stdout can't be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_writes() -> Iterator[dict[SparkSession, list[str]]]:
    """Record the physical plans of all Parquet writes in the block, including intermediate ones, keyed by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
        plans[writer._spark].append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared session's configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
