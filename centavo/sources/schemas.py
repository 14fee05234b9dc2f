"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

USER_COLUMNS = {
    "id_usuario": "bigint",
    "nome": "string",
    "email": "string",
    "telefone": "string",
    "data_nascimento": "date",
    "genero": "string",
    "estado_civil": "string",
    "ocupacao": "string",
    "faixa_renda": "string",
    "estado": "string",
    "dispositivo": "string",
    "data_ativacao": "date",
}

TRANSACTION_COLUMNS = {
    "transaction_id": "bigint",
    "user_id": "bigint",
    "transaction_date": "timestamp_ntz",
    "product_category": "string",
    "product_name": "string",
    "merchant_name": "string",
    "payment_method": "string",
    "product_amount": "decimal(18,2)",
    "transaction_fee": "decimal(18,2)",
    "cashback": "decimal(18,2)",
    "loyalty_points": "bigint",
    "status": "string",
}

# Metadata columns that a change data capture (CDC) feed adds to each record.
CHANGE_COLUMNS = {
    "update_id": "bigint",
    "updated_at": "timestamp_ntz",
    "is_deleted": "boolean",
}

LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

TABLE_COLUMNS = {
    "raw_users": USER_COLUMNS,
    "raw_transactions": TRANSACTION_COLUMNS,
    "user_updates": CHANGE_COLUMNS | USER_COLUMNS,
    "transaction_updates": CHANGE_COLUMNS | TRANSACTION_COLUMNS,
    "fraud_reviews": {
        "review_id": "bigint",
        "transaction_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "is_fraud": "boolean",
    },
    "refunds": {
        "refund_id": "bigint",
        "transaction_id": "bigint",
        "user_id": "bigint",
        "merchant_name": "string",
        "refunded_at": "timestamp_ntz",
        "refund_amount": "decimal(18,2)",
        "cashback_reversed": "decimal(18,2)",
    },
    "loyalty_redemptions": {
        "redemption_id": "bigint",
        "user_id": "bigint",
        "redeemed_at": "timestamp_ntz",
        "points": "bigint",
    },
    "transaction_csv_lines": LINE_COLUMNS,
    "user_json_lines": LINE_COLUMNS,
    "state_regions": {"uf": "string", "state_name": "string", "macro_region": "string"},
}

# Older transaction extracts have no status column.
OPTIONAL_COLUMNS = frozenset({"status"})


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has the wrong data type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``table`` and return it unchanged. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in TABLE_COLUMNS[table].items()
        if actual_types.get(name) != expected_type
        and (name in actual_types or name not in OPTIONAL_COLUMNS)
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
    return df
