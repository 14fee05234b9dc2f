"""Row counts and previews logged during a load. They are read from the stored table, never recomputed.

Reports go to the logger if ``INFO`` is enabled, and otherwise to stderr, so they appear in notebooks without any
logging configuration. Set this module's logger level to ``WARNING`` to disable them.
"""

import logging
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.operators.unions import union_with_table_name

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def log_rows(title: str, df: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Log the first ``limit`` rows without truncation."""
    _log_message(
        "\n".join([f"{title}:", *(str(row.asDict()) for row in df.take(limit))])
    )


def log_row_count(name: str, df: DataFrame) -> None:
    """Log the row count of a table."""
    _log_message(f"{name} holds {df.count()} rows")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_with_table_name(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def _log_message(message: str) -> None:
    if log.isEnabledFor(logging.INFO) or log.level != logging.NOTSET:
        log.info("%s", message)
    else:
        print(message, file=sys.stderr)
