"""Data quality check types and their evaluation. Only ``NotNull`` fails on nulls; the other checks ignore them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.money import sum_counts
from centavo.operators.unions import union_all
from centavo.sources.schemas import SchemaError


@dataclass(frozen=True)
class Check:
    """A validation rule for a column. An ``optional`` check is skipped if the column is missing."""

    name: ClassVar[str]
    column: str
    optional: bool = field(default=False, kw_only=True)

    def labels(self) -> list[Column]:
        """Return the ``check_name`` and ``column_name`` literals that identify this check in results."""
        return [
            F.lit(self.name).alias("check_name"),
            F.lit(self.column).alias("column_name"),
        ]


@dataclass(frozen=True)
class Unique(Check):
    """Values must be unique. Every row with a duplicated value fails, including the first occurrence."""

    name = "unique"

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return each duplicated non-null value with its ``row_count``."""
        counts = (
            df.dropna(subset=[self.column])
            .groupBy(self.column)
            .agg(F.count("*").alias("row_count"))
        )
        return counts.where(F.col("row_count") > 1)


class RowCheck(Check, ABC):
    """A check that is evaluated on each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows, and false or null otherwise."""

    def counter(self) -> Column:
        """Return an aggregate struct of the check's labels and the ``unexpected_count`` of failing rows."""
        return F.struct(
            *self.labels(), F.count_if(self.is_broken()).alias("unexpected_count")
        )


@dataclass(frozen=True)
class NotNull(RowCheck):
    """The value must not be null. Empty strings pass."""

    name = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class InSet(RowCheck):
    """The value must exactly match one of the ``accepted`` values."""

    name = "in_set"
    accepted: tuple[str, ...]

    def is_broken(self) -> Column:
        return ~F.col(self.column).isin(*self.accepted)


@dataclass(frozen=True)
class Between(RowCheck):
    """The value must be at least ``lowest`` and at most ``highest``. The upper bound is optional."""

    name = "between"
    lowest: float
    highest: float | None = None

    def is_broken(self) -> Column:
        below_min = F.col(self.column) < self.lowest
        return (
            below_min
            if self.highest is None
            else below_min | (F.col(self.column) > self.highest)
        )


@dataclass(frozen=True)
class AtLeastColumn(RowCheck):
    """The value must be greater than or equal to the ``other`` column in the same row."""

    name = "pair_at_least"
    other: str

    def is_broken(self) -> Column:
        return F.col(self.column) < F.col(self.other)


def applicable_checks(checks: Sequence[Check], df: DataFrame) -> list[Check]:
    """Return the checks whose column exists in ``df``. Raise ``SchemaError`` if a required column is missing."""
    columns = set(df.columns)
    if missing := {check.column for check in checks if not check.optional} - columns:
        raise SchemaError(f"Checked columns are missing: {', '.join(sorted(missing))}")
    return [check for check in checks if check.column in columns]


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its status and number of failing rows.

    All row checks share one scan and shuffle only their counters. Each uniqueness check shuffles only its own column.
    """
    checks = applicable_checks(checks, df)
    results = [
        check.repeated_values(df).select(
            *check.labels(), sum_counts("row_count").alias("unexpected_count")
        )
        for check in checks
        if isinstance(check, Unique)
    ]
    counters = [check.counter() for check in checks if isinstance(check, RowCheck)]
    if counters:
        results.append(
            df.agg(F.array(*counters).alias("counters")).select(F.inline("counters"))
        )
    return union_all(results).select(
        "check_name",
        "column_name",
        (F.col("unexpected_count") == 0).alias("success"),
        "unexpected_count",
    )
