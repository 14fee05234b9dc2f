"""Ingestion of uploaded files into typed raw tables, quarantining lines that don't match the schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centavo.operators.skew import lookup_join
from centavo.operators.unions import union_all
from centavo.sources.schemas import LINE_COLUMNS
from centavo.sources.scratch import cached, materialize
from centavo.sources.uploads import (
    parse_transaction_lines,
    parse_user_lines,
    read_lines,
)
from centavo.sources.warehouse import Warehouse

LINE_KEY = ["file_name", "line_id"]


class Upload:
    """Loader for one type of uploaded file. ``accepted`` and ``quarantine`` are the names of its target tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        parse: Callable[[DataFrame], DataFrame],
    ):
        self.accepted = table_name
        self.quarantine = f"{table_name}_quarantine"
        self._warehouse = warehouse
        self._parse = parse

    @classmethod
    def of_transactions(cls, warehouse: Warehouse) -> "Upload":
        """Create a loader for transaction CSV files."""
        return cls(warehouse, "raw.uploaded_transactions", parse_transaction_lines)

    @classmethod
    def of_users(cls, warehouse: Warehouse) -> "Upload":
        """Create a loader for user JSON Lines files."""
        return cls(warehouse, "raw.uploaded_users", parse_user_lines)

    def load_files(self, path: str) -> None:
        """Load the text files under ``path``. Files are identified by their path and must be append-only."""
        self.load(read_lines(self._warehouse.spark, path))

    def load(self, lines: DataFrame) -> None:
        """Append each line to the accepted or quarantine table, skipping lines that are already loaded.

        The load is idempotent: rerunning it adds no duplicates, and completes a load interrupted between the two writes.
        """
        is_rejected = F.col("reject_reason").isNotNull()
        with cached(self._parse(self._not_yet_loaded(lines))) as parsed_df:
            accepted_df = parsed_df.where(~is_rejected).drop(
                "line_text", "reject_reason"
            )
            rejected_df = parsed_df.where(is_rejected).select(
                *LINE_COLUMNS, "reject_reason"
            )
            self._warehouse.append(
                self.accepted,
                accepted_df,
                "Uploaded records, with the file and line they came from.",
            )
            self._warehouse.append(
                self.quarantine,
                rejected_df,
                "Uploaded lines that don't fit the schema, and why.",
            )

    def outcomes(self) -> DataFrame:
        """Return every line loaded so far, with either its parsed record or its ``reject_reason``."""
        return union_all(
            map(self._warehouse.read, (self.accepted, self.quarantine))
        ).drop("line_text")

    def added_to(self, raw_df: DataFrame) -> DataFrame:
        """Union raw data of the same record type with all records accepted so far."""
        if not self._warehouse.table(self.accepted).exists():
            return raw_df
        return union_all(
            [raw_df, self._warehouse.read(self.accepted).drop(*LINE_KEY, "extra_keys")]
        )

    def _not_yet_loaded(self, lines: DataFrame) -> DataFrame:
        tables = map(self._warehouse.table, (self.accepted, self.quarantine))
        loaded_keys = [
            table.read().select(*LINE_KEY) for table in tables if table.exists()
        ]
        if not loaded_keys:
            return lines
        # Filter the loaded keys to the files in this batch to avoid shuffling the entire load history.
        file_names = materialize(lines.select("file_name").distinct())
        return lines.join(
            lookup_join(union_all(loaded_keys), file_names, ["file_name"], "left_semi"),
            LINE_KEY,
            "left_anti",
        )
