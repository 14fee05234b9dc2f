"""Helpers for column references and for arithmetic that the ``Column`` class lacks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a top-level column reference. A ``Column`` is returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient. Unlike ``floor(a / b)``, this is exact for 64-bit integers."""
    return F.call_function("div", as_column(dividend), as_column(divisor))
