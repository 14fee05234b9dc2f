"""Detect and standardize spelling variants that split a category, payment method or merchant across report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.functions.text import normalize_alphanumeric
from centavo.operators.skew import lookup_join
from centavo.sources.scratch import materialize


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value in ``columns`` that differs from a more frequent one only by accents, spaces or punctuation.

    The ``standard_spelling`` is the most frequent ``spelling``, with ties broken by ascending code point order.
    """
    # Normalization is expensive, so apply it to distinct values rather than to every row.
    spelling_counts = materialize(
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalize_alphanumeric("spelling"))
    )
    standard_spellings = (
        spelling_counts.where(F.col("folded") != "")
        .groupBy("column_name", "folded")
        .agg(
            F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
                "standard_spelling"
            ),
            F.max("row_count").alias("standard_row_count"),
        )
    )
    return (
        lookup_join(
            spelling_counts, standard_spellings, ["column_name", "folded"], "inner"
        )
        .where(F.col("spelling") != F.col("standard_spelling"))
        .select(
            "column_name",
            "spelling",
            "row_count",
            "standard_spelling",
            "standard_row_count",
        )
    )


def with_standard_spelling(df: DataFrame, column: str) -> DataFrame:
    """Replace each variant in ``column`` with its standard spelling."""
    variants = spelling_variants(df, [column]).select(
        F.col("spelling").alias(column), "standard_spelling"
    )
    return (
        lookup_join(df, materialize(variants), [column])
        .withColumn(column, F.coalesce("standard_spelling", column))
        .select(*df.columns)
    )
