"""The silver layer: bronze rows with normalized column names and values. Loads don't filter, trim or shuffle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.demographics import (
    age_bracket,
    normalize_marital_status,
    normalize_gender,
)
from centavo.functions.phones import extract_digits, normalize_phone
from centavo.functions.states import with_state_codes
from centavo.functions.text import upper_strings
from centavo.plans import bronze
from centavo.plans.lineage import with_lineage
from centavo.plans.load_reports import log_rows
from centavo.sources.warehouse import Warehouse

USERS = "silver.users"
TRANSACTIONS = "silver.transactions"

# Maps the raw users' Portuguese column names to English.
USER_COLUMN_RENAMES = {
    "id_usuario": "user_id",
    "nome": "name",
    "email": "email",
    "telefone": "phone",
    "data_nascimento": "birth_date",
    "genero": "gender",
    "estado_civil": "marital_status",
    "ocupacao": "occupation",
    "faixa_renda": "income_range",
    "estado": "state",
    "dispositivo": "device",
    "data_ativacao": "activation_date",
}
PROFILE_COLUMNS = (*USER_COLUMN_RENAMES.values(), "faixa_etaria")


def clean_users(raw_users: DataFrame, as_of: date) -> DataFrame:
    """Normalize user records and add their age bracket, ``faixa_etaria``. Extra columns pass through.

    Strings are uppercased last, so only state names that are already uppercase map to codes; the quality checks
    report the rest. This is not idempotent: a second pass would turn every gender into OUTRO.
    """
    return (
        raw_users.withColumnsRenamed(USER_COLUMN_RENAMES)
        .withColumn("phone", extract_digits("phone"))
        .withColumns(
            {
                "phone": normalize_phone(F.col("phone")),
                "gender": normalize_gender("gender"),
                "marital_status": normalize_marital_status("marital_status"),
                "faixa_etaria": age_bracket("birth_date", as_of),
            }
        )
        .transform(with_state_codes)
        .transform(upper_strings)
    )


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Normalize transaction records by uppercasing their string columns."""
    return upper_strings(raw_transactions)


def deduplicate_users(users: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per non-null ``user_id`` with each attribute's minimum non-null value, to prevent join fan-out."""
    users_with_id = users.where(F.col("user_id").isNotNull())
    return users_with_id.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def load_users(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Overwrite ``silver.users`` from the bronze users table and return the stored rows."""
    cleaned = clean_users(warehouse.read(bronze.USERS), as_of)
    comment = "User profiles with English column names, standard phone, gender and state, and an age bracket."
    return warehouse.replace(USERS, with_lineage(cleaned, "silver"), comment)


def load_transactions(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``silver.transactions`` from the bronze transactions table and return the stored rows."""
    cleaned = clean_transactions(warehouse.read(bronze.TRANSACTIONS))
    stored = warehouse.replace(
        TRANSACTIONS,
        with_lineage(cleaned, "silver"),
        "Transactions with upper-case text.",
    )
    log_rows(f"Preview of {TRANSACTIONS}", stored)
    return stored
