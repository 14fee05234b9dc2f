"""Readers for a data directory, which stores each input table as a ``<table>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from centavo.sources.schemas import TABLE_COLUMNS, validate_schema, to_ddl

# Process a backlog in micro-batches of about this many bytes per core, to limit reprocessing after a restart.
STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data directory and validate its schema."""
    return validate_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_raw_from_catalog(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Read the input table ``<schema>.<table>`` from the catalog and validate its schema."""
    return validate_schema(spark.table(f"{schema}.{table}"), table)


def stream_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    # The file source requires a directory unless the path is a glob; using a glob lets it read a single file too.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(to_ddl(TABLE_COLUMNS[table]))
        .option(
            "maxBytesPerTrigger",
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        # By default the source ignores a file that arrives with a modification time over a week old.
        .option("maxFileAge", "36500d")
        .parquet(f"{escaped_dir}/{{{table}.parquet}}")
    )
