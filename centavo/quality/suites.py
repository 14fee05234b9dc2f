"""Data quality check suites for the bronze, silver and gold tables."""

from centavo.functions.demographics import AGE_BRACKETS, GENDERS
from centavo.functions.states import STATE_CODES
from centavo.plans import bronze, gold, silver
from centavo.plans.lineage import LINEAGE_COLUMNS
from centavo.quality.checks import AtLeastColumn, Between, Check, InSet, NotNull, Unique

Suite = dict[str, list[Check]]

# Accepted values for columns whose only cleaning step is uppercasing.
OCCUPATIONS = ("APOSENTADO", "DESEMPREGADO", "AUTÔNOMO", "ESTUDANTE", "EMPREGADO")
INCOME_RANGES = ("ALTA", "BAIXA", "MÉDIA")
STATUSES = ("PAID", "FAILED", "PENDING")

_NUMERIC_METRICS = (
    "tpv_lifetime",
    "total_cashback",
    "total_loyalty_points",
    "ticket_medio",
    "total_transactions",
)


def _required(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def _key(column: str) -> list[Check]:
    return [NotNull(column), Unique(column)]


def _required_in_set(column: str, accepted_values: tuple[str, ...]) -> list[Check]:
    return [NotNull(column), InSet(column, accepted_values)]


_COMMON_TRANSACTION_CHECKS = [
    *_key("transaction_id"),
    *_required("user_id", "product_amount", "transaction_date"),
]

BRONZE_CHECKS: Suite = {
    bronze.USERS: [*_key("id_usuario"), *_required("email", "nome")],
    bronze.TRANSACTIONS: [
        *_COMMON_TRANSACTION_CHECKS,
        InSet("status", tuple(map(str.lower, STATUSES)), optional=True),
    ],
}

SILVER_CHECKS: Suite = {
    silver.USERS: [
        *_key("user_id"),
        *_required("email", "phone", "name"),
        *_required_in_set("faixa_etaria", AGE_BRACKETS),
        *_required_in_set("gender", GENDERS),
        *_required_in_set("state", tuple(STATE_CODES.values())),
        *_required_in_set("occupation", OCCUPATIONS),
        *_required_in_set("income_range", INCOME_RANGES),
    ],
    silver.TRANSACTIONS: [
        *_COMMON_TRANSACTION_CHECKS,
        InSet("status", STATUSES, optional=True),
    ],
}

GOLD_CHECKS: Suite = {
    # A user without transactions has null metrics and therefore fails seven of these checks.
    gold.DIM_USERS: [
        *_key("user_id"),
        *_required("email", "activation_date", LINEAGE_COLUMNS["gold"]),
        *_required(*gold.METRIC_COLUMNS),
        *_required_in_set("faixa_etaria", AGE_BRACKETS),
        *(Between(metric, 0) for metric in _NUMERIC_METRICS),
        AtLeastColumn("last_transaction_date", "first_transaction_date"),
    ],
    gold.FACT_TRANSACTIONS: [
        *_COMMON_TRANSACTION_CHECKS,
        *_required("net_revenue", LINEAGE_COLUMNS["gold"]),
        Between("cashback_fee_ratio", 0, 1),
        Between("cashback_tpv_ratio", 0, 1),
    ],
}

# Bronze holds source data as delivered, so its check failures are informational and do not fail a run.
GATE_CHECKS: Suite = SILVER_CHECKS | GOLD_CHECKS
ALL_CHECKS: Suite = BRONZE_CHECKS | GATE_CHECKS
