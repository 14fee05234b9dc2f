"""Register stored tables in the Spark catalog for SQL and BI users.

Each table is exposed as a view over an external table in a companion schema, which points to the data files.
An overwrite creates a new external table, and a single ``ALTER VIEW`` then swaps data and schema atomically. An append
adds a partition to the existing external table. If a job fails at any point, the view returns the old or the new data.
"""

import hashlib
import re

from pyspark.sql import Row
from pyspark.sql.types import StructType

from centavo.functions.columns import quoted
from centavo.sources.folders import Folder
from centavo.sources.tables import WRITE_COLUMN, Version, partition_value

FILES_SUFFIX = "_files"
_DIGEST_LENGTH = 12


class CatalogSchema:
    """A catalog schema, named ``<schema>`` or ``<catalog>.<schema>`` and created at ``location`` on demand.

    Dropping a schema deletes its location, so that must not be a directory that contains table data.
    """

    def __init__(self, name: str, location: Folder):
        self._spark, self._home = location.spark, location
        *catalog, schema = name.split(".")
        prefix = ".".join(
            map(quoted, catalog or [self._spark.catalog.currentCatalog()])
        )
        self.name = f"{prefix}.{quoted(schema)}"
        self._files_schema = f"{prefix}.{quoted(schema + FILES_SUFFIX)}"

    def full_name(self, table: str) -> str:
        """Return the table's fully qualified three-part name, quoted for SQL."""
        return f"{self.name}.{quoted(table)}"

    def has(self, table: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self._spark.catalog.tableExists(self.full_name(table))

    def shows(self, table: str, version: Version) -> bool:
        """Return whether the registered view for ``table`` points to exactly this version."""
        external = self._files_table(table, version)
        return external in self._definition(table) and not (
            version.appends and self._unlisted_folders(external, version)
        )

    def list_table(self, table: str, folder: Folder, version: Version) -> None:
        """Register a version of the table in ``folder`` under the name ``table``, with its schema and comment."""
        if not self.has(table):
            self.restore_table(table, folder, version)
            return
        previous_ddl = self._definition(table)
        if self._files_schema not in previous_ddl:
            raise ValueError(
                f"{self.full_name(table)} was not listed by this library, and is not replaced"
            )
        query = self._list_files(table, folder, version)
        if self._files_table(table, version) not in previous_ddl:
            self.list_view(table, query, version.comment)
            self._drop_files_tables(table, still_used=previous_ddl + query)

    def restore_table(self, table: str, folder: Folder, version: Version) -> None:
        """Register a table if it is missing. Nothing is replaced, so readers can call this alongside a writer."""
        for schema, location in (
            (self.name, self._home.path),
            (self._files_schema, self._home.path + FILES_SUFFIX),
        ):
            self._run(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_sql_literal(location)}"
            )
        self._create_view(
            table, self._list_files(table, folder, version), version.comment
        )

    def list_view(self, table: str, query: str, comment: str | None) -> None:
        """Create or alter the view ``table``. Avoids ``CREATE OR REPLACE``, which would drop the view first."""
        if not self.has(table):
            self._create_view(table, query, comment)
            return
        self._run(f"ALTER VIEW {self.full_name(table)} AS {query}")
        self._run(
            f"ALTER VIEW {self.full_name(table)} SET TBLPROPERTIES ('comment' = {_sql_literal(comment or '')})"
        )

    def _create_view(self, table: str, query: str, comment: str | None) -> None:
        view_spec = f"{self.full_name(table)} COMMENT {_sql_literal(comment or '')}"
        self._run(
            f"CREATE VIEW IF NOT EXISTS {view_spec} WITH SCHEMA EVOLUTION AS {query}"
        )

    def _list_files(self, table: str, folder: Folder, version: Version) -> str:
        """Ensure the version's external table and partitions exist, and return the view query over it."""
        external = self._files_table(table, version)
        schema = StructType.fromJson(version.schema).toNullable()
        partition_cols, source = [], external
        if version.appends:
            schema = schema.add(WRITE_COLUMN, "string")
            source = f"(SELECT * EXCEPT ({WRITE_COLUMN}) FROM {external})"
            partition_cols.append(WRITE_COLUMN)
        if version.layout.divided_by:
            partition_cols.append(version.layout.divided_by)

        def format_partition(name: str) -> str:
            values = map(partition_value, name.split("/")[-len(partition_cols) :])
            spec = ", ".join(
                f"{column} = {_sql_literal(value)}"
                for column, value in zip(partition_cols, values)
            )
            return f"PARTITION ({spec}) LOCATION {_sql_literal((folder / name).path)}"

        ddl = f"CREATE TABLE IF NOT EXISTS {external} ({schema.toDDL()}) USING parquet"
        if not partition_cols:
            self._run(
                f"{ddl} LOCATION {_sql_literal((folder / version.folders[0]).path)}"
            )
        else:
            self._run(
                f"{ddl} PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_sql_literal(folder.path)}"
            )
            if unregistered := self._unlisted_folders(external, version):
                self._run(
                    f"ALTER TABLE {external} ADD IF NOT EXISTS {' '.join(map(format_partition, unregistered))}"
                )
        return version.view().format(rows=source)

    def _files_table(self, table: str, version: Version) -> str:
        """Return the name of a version's external table. The name is stable across appends."""
        identity = (
            version.folders[:1] if version.appends else version.folders,
            bool(version.appends),
        )
        digest = hashlib.sha256(
            repr((identity, version.schema, version.view())).encode()
        ).hexdigest()
        return f"{self._files_schema}.{quoted(f'{table}_{digest[:_DIGEST_LENGTH]}')}"

    def _unlisted_folders(self, external_table: str, version: Version) -> list[str]:
        return version.folders[len(self._run(f"SHOW PARTITIONS {external_table}")) :]

    def _drop_files_tables(self, table: str, still_used: str) -> None:
        """Drop external tables except those of the current and previous view, which a reader may be resolving."""
        for row in self._run(
            f"SHOW TABLES IN {self._files_schema} LIKE {_sql_literal(f'{table}_*')}"
        ):
            digest = row.tableName[len(table) + 1 :]
            if (
                re.fullmatch(f"[0-9a-f]{{{_DIGEST_LENGTH}}}", digest)
                and digest not in still_used
            ):
                self._run(
                    f"DROP TABLE IF EXISTS {self._files_schema}.{quoted(row.tableName)}"
                )

    def _definition(self, table: str) -> str:
        return self._run(f"SHOW CREATE TABLE {self.full_name(table)}")[0][0]

    def _run(self, statement: str) -> list[Row]:
        return self._spark.sql(statement).collect()


def _sql_literal(text: str | None) -> str:
    return (
        "null"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
