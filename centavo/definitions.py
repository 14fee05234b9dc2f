"""Discovery of the predefined queries, and reference SQL for those with exact results.

Each query's reference SQL is stored next to its module, in ``sql/<function name>.sql``. It targets DuckDB and favours
simplicity over scalability; the tests compare the Spark output against it. It can reference the views in
``SHARED_VIEWS`` as tables.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "risk",
    "streaming",
    "sketches",
    "models",
)

# In dependency order: a view may only reference earlier views.
SHARED_VIEWS = (
    "plans/sql/cleaned_user_records.sql",
    "plans/sql/silver_users.sql",
    "plans/sql/silver_transactions.sql",
    "plans/sql/gold_user_metrics.sql",
    "plans/sql/gold_dim_users.sql",
    "plans/sql/gold_fact_transactions.sql",
    "plans/sql/user_profiles.sql",
    "plans/sql/corrected_transactions.sql",
    "plans/sql/silver_users_merge.sql",
    "plans/sql/user_metrics_incremental.sql",
    "plans/sql/phone_normalize.sql",
    "plans/sql/load_report.sql",
    "quality/sql/transaction_key_checks.sql",
    "quality/sql/dq_bronze.sql",
    "quality/sql/dq_silver.sql",
    "quality/sql/dq_gold.sql",
    "quality/sql/spelling_variants.sql",
    "reports/sql/payments.sql",
    "reports/sql/kpi_overall.sql",
    "reports/sql/kpi_monthly_trend.sql",
    "reports/sql/kpi_new_users.sql",
    "reports/sql/kpi_rolling_active_users.sql",
    "risk/sql/fraud_verdicts.sql",
    "risk/sql/double_charges.sql",
    "risk/sql/amount_outliers.sql",
    "risk/sql/ineligible_transactions.sql",
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL with shared views inlined as CTEs, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    ctes: list[str] = []
    for view_path in (Path(__file__).parent / name for name in reversed(SHARED_VIEWS)):
        if view_path != sql_path and re.search(
            rf"\b{view_path.stem}\b", "".join([sql, *ctes])
        ):
            ctes.insert(
                0, f"{view_path.stem} AS (\n{view_path.read_text(encoding='utf-8')})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
