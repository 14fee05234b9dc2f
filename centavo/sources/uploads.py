"""Strict line-by-line parsing of uploaded CSV and JSON files against the declared schemas.

Spark's built-in readers are permissive: they trim values, tolerate stray quotes, round extra decimal places and ignore
content after a JSON object. That is unsafe for financial data, so a line that does not conform exactly gets a
``reject_reason``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centavo.sources.schemas import (
    LINE_COLUMNS,
    OPTIONAL_COLUMNS,
    TRANSACTION_COLUMNS,
    USER_COLUMNS,
)
from centavo.sources.scratch import materialize

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The only accepted string format for each data type.
TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "decimal(18,2)": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Contents of quoted and unquoted CSV fields. The quantifiers are possessive, so a line of any length is matched
# in one pass and without deep recursion.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = '[^",]*+'
_CSV_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT}),'
# Captures the contents of either kind of field in a single group. Assumes the line is well-formed.
_CSV_FIELD_TEXT = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'
_CSV_HEADER_START = "transaction_id,"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path as rows of ``line_id`` (per-file line number), ``file_name`` and ``line_text``.

    Large files are read in blocks by multiple tasks, so each block's line numbers are offset by the preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy("file_name", "block").agg(
        (cumulative_line_count - F.max("serial")).alias("shift")
    )
    numbered_lines = lines.join(offsets, ["file_name", "block"]).withColumn(
        "line_id", F.col("serial") + F.col("shift")
    )
    return numbered_lines.select(*LINE_COLUMNS)


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed transaction columns, skipping headers and empty lines.

    ``reject_reason`` is 'shape' for a misplaced quote or wrong field count, and 'value' for an invalid number or
    timestamp. The data columns of a rejected line are null.
    """
    line = F.col("line_text")
    max_fields = len(TRANSACTION_COLUMNS)
    min_fields = max_fields - len(OPTIONAL_COLUMNS)
    # Append a trailing comma so that the last field matches the same pattern as the others.
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:{_CSV_FIELD}){{{min_fields},{max_fields}}}\z"
    )
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_TEXT))
    return (
        lines.where((line != "") & ~line.startswith(_CSV_HEADER_START))
        .withColumn("_texts", F.transform(raw_fields, _unescape_csv_field))
        .select(
            *LINE_COLUMNS,
            *(
                F.get("_texts", index).alias(name)
                for index, name in enumerate(TRANSACTION_COLUMNS)
            ),
            F.when(~is_well_formed, "shape").alias("reject_reason"),
        )
        .transform(_cast_and_validate, TRANSACTION_COLUMNS)
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into typed user columns, skipping empty lines and counting unknown keys in ``extra_keys``.

    ``reject_reason`` is 'syntax' if the line is not a single JSON object, and 'value' for an id that is not a JSON
    integer or for an invalid date. The data columns of a rejected line are null.
    """
    line = F.col("line_text")
    fields = F.col("_members")
    id_type = F.schema_of_variant(F.variant_get("_object", "$.id_usuario", "variant"))
    unknown_keys = F.array_except(F.map_keys(fields), F.lit(list(USER_COLUMNS)))
    reject_reason = F.when(F.col("_object").isNull(), "syntax").when(
        ~id_type.isin("BIGINT", "VOID"), "value"
    )
    return (
        lines.where(line != "")
        .transform(_with_json_object)
        .withColumn("_members", F.from_json(line, "map<string,string>"))
        .select(
            *LINE_COLUMNS,
            *(fields[name].alias(name) for name in USER_COLUMNS),
            F.size(unknown_keys).alias("extra_keys"),
            reject_reason.alias("reject_reason"),
        )
        .transform(_cast_and_validate, USER_COLUMNS | {"extra_keys": "int"})
    )


def _unescape_csv_field(text: Column) -> Column:
    """Unescape doubled quotes in a CSV field. Empty fields become null."""
    return F.when(text != "", F.replace(text, F.lit('""'), F.lit('"')))


def _with_json_object(lines: DataFrame) -> DataFrame:
    """Parse each line into the variant column ``_object``, which is null unless the line is exactly one JSON object.

    The parser stops after the first value, so the line is wrapped in an array, followed by its own checksum. If the
    second parsed element equals the checksum, the object had no trailing content.
    """
    line = F.col("line_text")
    checksum = F.xxhash64(line).cast("string")
    is_single = F.try_variant_get("_pair", "$[1]", "string") == checksum
    return (
        lines.withColumn(
            "_pair",
            F.try_parse_json(
                F.concat(F.lit("["), line, F.lit(","), checksum, F.lit("]"))
            ),
        )
        .withColumn(
            "_object",
            F.when(
                is_single & line.rlike(r"^\s*\{"),
                F.variant_get("_pair", "$[0]", "variant"),
            ),
        )
        .drop("_pair")
    )


def _cast_and_validate(texts: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types and mark lines with invalid values as rejected."""

    def validate_column(name: str, data_type: str) -> Column:
        raw_value = F.col(name)
        is_valid = (
            raw_value.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z")
            & raw_value.try_cast(data_type).isNotNull()
        )
        return F.when(raw_value.isNotNull() & ~is_valid, "value")

    errors = [
        validate_column(name, data_type)
        for name, data_type in columns.items()
        if data_type in TYPE_PATTERNS
    ]
    is_accepted = F.col("reject_reason").isNull()
    return texts.withColumn(
        "reject_reason", F.coalesce("reject_reason", *errors)
    ).withColumns(
        {
            name: F.when(is_accepted, F.col(name).try_cast(data_type))
            for name, data_type in columns.items()
        }
    )
