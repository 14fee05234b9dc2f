"""Diagnostics for failed quality checks and mismatched totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import as_column
from centavo.functions.money import subtract_totals, zero_if_null, safe_divide, total
from centavo.functions.phones import (
    COUNTRY_CODE,
    extract_digits,
    has_full_length,
    phone_rule_name,
    normalize_phone,
)
from centavo.operators.skew import lookup_join
from centavo.quality.checks import Check, InSet, RowCheck, Unique, applicable_checks
from centavo.sources.scratch import materialize


def unexpected_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each value that fails an ``InSet`` check, with its count and share of the column's non-null rows."""
    observations = [
        F.struct(
            F.when(F.col(check.column).isNotNull(), check.column).alias("column_name"),
            F.when(check.is_broken(), F.col(check.column)).alias("unexpected_value"),
        )
        for check in applicable_checks(checks, df)
        if isinstance(check, InSet)
    ]
    # All accepted values of a column are grouped under a null unexpected_value.
    counts = materialize(
        df.select(F.inline(F.array(*observations)))
        .groupBy("column_name", "unexpected_value")
        .agg(F.count("*").alias("row_count"))
    )
    non_null_counts = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("filled_rows")
    )
    return (
        counts.dropna()
        .join(F.broadcast(non_null_counts), "column_name")
        .select(
            "column_name",
            "unexpected_value",
            "row_count",
            safe_divide("row_count", "filled_rows").alias("share"),
        )
    )


def count_failures_by(
    df: DataFrame, checks: Sequence[Check], *group_columns: str
) -> DataFrame:
    """Count failing rows per group and row check, to show when a failure began or where it comes from."""
    counters = [
        check.counter()
        for check in applicable_checks(checks, df)
        if isinstance(check, RowCheck)
    ]
    return (
        df.groupBy(*group_columns)
        .agg(F.count("*").alias("row_count"), F.array(*counters).alias("counters"))
        .select(*group_columns, "row_count", F.inline("counters"))
        .select(
            *group_columns, "check_name", "column_name", "row_count", "unexpected_count"
        )
        .withColumn("unexpected_share", safe_divide("unexpected_count", "row_count"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` value with its row count, distinct row count and differing columns.

    Duplicates are detected from the key column alone, so only the few matching rows are compared in full.
    """

    def has_conflicting_values(name: str) -> Column:
        value = as_column(name)
        return (F.min(value) != F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    duplicate_keys = materialize(Unique(key).repeated_values(df).select(key))
    grouped_duplicates = lookup_join(df, duplicate_keys, [key], "left_semi").groupBy(
        *map(as_column, df.columns)
    )
    differing_columns = (
        F.when(has_conflicting_values(name), name) for name in df.columns if name != key
    )
    return (
        grouped_duplicates.agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def reconcile_fact_and_dimension(
    users: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile fact and dimension totals. The dimension counts a transaction once per matching user row."""
    profiles = users.groupBy("user_id").agg(F.count("*").alias("profile_rows"))
    payers = transactions.groupBy("user_id").agg(
        F.count("*").alias("rows"), total("product_amount").alias("tpv")
    )
    profile_rows = zero_if_null("profile_rows")
    user_match = (
        F.when(F.col("user_id").isNull(), "no_user_id")
        .when(profile_rows == 0, "unknown_user")
        .when(profile_rows == 1, "single_user")
        .otherwise("repeated_user")
    )
    return (
        payers.join(profiles, "user_id", "left")
        .groupBy(user_match.alias("user_match"))
        .agg(
            F.count("user_id").alias("user_ids"),
            F.sum("rows").alias("fact_rows"),
            total("tpv").alias("fact_tpv"),
            F.sum(F.col("rows") * profile_rows).alias("dim_transactions"),
            total(F.col("tpv") * profile_rows).alias("dim_tpv"),
        )
        .withColumn("tpv_gap", subtract_totals("dim_tpv", "fact_tpv"))
    )


def phone_rule_audit(raw_users: DataFrame) -> DataFrame:
    """Count rows, distinct phones and well-formed phones by normalization rule and normalized length."""
    digits, phone = F.col("digits"), F.col("phone")
    return (
        raw_users.select(extract_digits("telefone").alias("digits"))
        .select(
            phone_rule_name(digits).alias("phone_rule"),
            normalize_phone(digits).alias("phone"),
        )
        .groupBy("phone_rule", F.length(phone).alias("phone_length"))
        .agg(
            F.count("*").alias("user_rows"),
            F.count_distinct(phone).alias("distinct_phones"),
            F.count_if(phone.startswith(COUNTRY_CODE) & has_full_length(phone)).alias(
                "well_formed_rows"
            ),
        )
    )
