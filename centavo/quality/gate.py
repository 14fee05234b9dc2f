"""Run data quality checks on warehouse tables and determine whether the quality gate passes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import safe_divide
from centavo.operators.unions import union_all
from centavo.quality.checks import Check, evaluate_checks
from centavo.quality.suites import GATE_CHECKS, Suite
from centavo.session import run_concurrently
from centavo.sources.schemas import SchemaError
from centavo.sources.scratch import materialize
from centavo.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUALITY_HISTORY = "gold.quality_history"


class DataQualityError(RuntimeError):
    """Raised when a check fails or a table cannot be checked."""


@dataclass(frozen=True)
class QualityRun:
    """Check ``results``: one row per check, or a single ``error_message`` row for a table that could not be checked."""

    results: DataFrame

    def checks(self) -> DataFrame:
        """Return one row per check. A table that could not be checked has one failed row with check name 'error'."""
        return self.results.drop("error_message")

    def table_outcomes(self) -> DataFrame:
        """Return one row per table, with an ``outcome`` of 'passed', 'failed' or 'error'."""
        was_evaluated = F.col("error_message").isNull()
        error_message = F.max("error_message")
        failed_count = F.count_if(was_evaluated & ~F.col("success"))
        return self.results.groupBy("table_name").agg(
            F.when(error_message.isNotNull(), "error")
            .when(failed_count > 0, "failed")
            .otherwise("passed")
            .alias("outcome"),
            F.count_if(was_evaluated).alias("checks_run"),
            failed_count.alias("checks_failed"),
            error_message.alias("error_message"),
        )

    def summary(self) -> DataFrame:
        """Return one row with the check totals and gate status. Any invalid row fails the gate."""
        was_evaluated = F.col("error_message").isNull()
        total_count = F.count_if(was_evaluated)
        passed_count = F.count_if("success")
        all_passed = passed_count == F.count("*")
        return self.results.agg(
            total_count.alias("total_tests"),
            passed_count.alias("passed_tests"),
            (total_count - passed_count).alias("failed_tests"),
            F.count_if(~was_evaluated).alias("error_tables"),
            F.round(safe_divide(100 * passed_count, total_count), 1).alias(
                "success_rate"
            ),
            all_passed.alias("gate_passed"),
            (~all_passed).cast("int").alias("exit_code"),
        )

    def passed(self) -> bool:
        """Return whether every table was checked and every check passed."""
        return self.results.where(~F.col("success")).isEmpty()

    def enforce(self) -> None:
        """Raise ``DataQualityError`` unless every table was checked and every check passed."""
        totals = self.summary().first()
        if not totals.gate_passed:
            raise DataQualityError(
                f"{totals.failed_tests} of {totals.total_tests} checks failed, "
                f"and {totals.error_tables} tables could not be checked"
            )

    def add_to_history(self, warehouse: Warehouse) -> None:
        """Append the results to the history table with a ``checked_at`` timestamp, to trace when failures began."""
        history_df = self.results.withColumn("checked_at", F.current_timestamp())
        warehouse.append(
            QUALITY_HISTORY,
            history_df,
            "The result of every quality check in every run of the gate.",
        )

    def log_results(self) -> None:
        """Log each check result with its table: failures and errors at WARNING level, the rest at INFO."""
        for (
            table,
            check,
            column,
            success,
            unexpected_count,
            error,
        ) in self.results.collect():
            outcome = (
                error
                or f"{check} on {column} {'passed' if success else 'failed'}, {unexpected_count} unexpected rows"
            )
            log.log(
                logging.INFO if success else logging.WARNING, "%s: %s", table, outcome
            )


def run_checks(warehouse: Warehouse, suite: Suite) -> QualityRun:
    """Run the suite layer by layer. Checks are read-only, and an error in one table does not stop the others.

    Tables within a layer are checked concurrently, so a small table does not leave the cluster idle.
    """
    results = []
    for _, table_names in groupby(suite, key=lambda name: name.partition(".")[0]):
        tasks = (
            partial(_check_table, warehouse, name, suite[name]) for name in table_names
        )
        results += run_concurrently(warehouse.spark, tasks)
    return QualityRun(union_all(results))


def run_gate(warehouse: Warehouse, suite: Suite = GATE_CHECKS) -> QualityRun:
    """Run and log the checks (silver, then gold, by default). Call ``enforce()`` on the result to raise on failure."""
    run = run_checks(warehouse, suite)
    run.log_results()
    return run


def _check_table(warehouse: Warehouse, name: str, checks: Sequence[Check]) -> DataFrame:
    table_name = F.lit(name).alias("table_name")
    null_string = F.lit(None).cast("string")
    try:
        # Materialize eagerly so a corrupt file raises here rather than while evaluating the combined report.
        results = materialize(evaluate_checks(warehouse.read(name), checks))
        return results.select(table_name, "*", null_string.alias("error_message"))
    except (FileNotFoundError, SchemaError, PySparkException, Py4JJavaError) as error:
        return warehouse.spark.range(1).select(
            table_name,
            F.lit("error").alias("check_name"),
            null_string.alias("column_name"),
            F.lit(False).alias("success"),
            F.lit(None).cast("bigint").alias("unexpected_count"),
            F.lit(_first_line(error)).alias("error_message"),
        )


def _first_line(error: Exception) -> str:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0] or type(error).__name__
