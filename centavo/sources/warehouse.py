"""Storage of the bronze, silver and gold tables under one root folder, and their registration in Spark's catalog."""

import atexit
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from centavo.sources.catalog import FILES_SUFFIX, CatalogSchema
from centavo.sources.folders import Folder
from centavo.sources.scratch import scratch_folder
from centavo.sources.tables import Layout, StoredTable, Version

LAYERS = ("raw", "bronze", "silver", "gold")


class Warehouse:
    """A collection of tables named ``<layer>.<table>``, such as ``silver.users``.

    The files are the source of truth. Each table is also registered in the catalog with its comment. Every write
    refreshes that entry, and a read restores it if it is missing, so the warehouse behaves the same with or without
    a shared metastore.

    ``schemas`` maps layers to catalog schema names, which default to the layer name.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, str(root)).absolute()
        self.schemas = {layer: layer for layer in LAYERS} | dict(schemas or {})
        self._written: set[str] = set()
        if unknown_layers := self.schemas.keys() - LAYERS:
            raise ValueError(
                f"Unknown layer {', '.join(sorted(unknown_layers))}; the layers are {', '.join(LAYERS)}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space with unique schemas. Both are removed on application exit."""
        suffix = uuid.uuid4().hex[:12]
        schemas = {layer: f"{layer}_{suffix}" for layer in LAYERS}
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_temporary_schemas, schemas.values())
        return cls(spark, scratch_folder(spark).path, schemas)

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog. Raises ``FileNotFoundError`` if it has never been written.

        Reads never modify an existing catalog entry. If the entry is stale, the files are read directly.
        """
        (schema, table), version = self._in_catalog(name), self._published(name)
        if not schema.has(table):
            schema.restore_table(table, self.folder(name), version)
        if schema.shows(table, version):
            return self.spark.table(schema.full_name(table))
        return self.table(name).read_view()

    def replace(
        self,
        name: str,
        df: DataFrame,
        comment: str | None = None,
        layout: Layout = Layout(),
    ) -> DataFrame:
        """Atomically overwrite a table, including its schema, and return the stored rows."""
        self.table(name).replace(df, comment, layout)
        return self.register(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        comment: str | None = None,
        layout: Layout = Layout(),
        batch_id: int | None = None,
    ) -> None:
        """Atomically append rows to a table, creating it if needed. Replayed micro-batches are skipped."""
        self.table(name).append(df, comment, layout, batch_id)
        self.register(name)

    def compact(self, name: str) -> None:
        """Compact a table's appends into a single write. No other job may write to it concurrently."""
        self.table(name).compact()
        schema, table = self._in_catalog(name)
        if schema.has(table):
            self.register(name)

    def register(self, name: str) -> DataFrame:
        """Register a table's current files in the catalog, creating the schema if needed, and return its rows."""
        schema, table = self._in_catalog(name)
        schema.list_table(table, self.folder(name), self._published(name))
        return self.spark.table(schema.full_name(table))

    def register_view(self, name: str, query: str, comment: str) -> DataFrame:
        """Register a view over registered tables of the same layer and return its rows."""
        schema, view = self._in_catalog(name)
        schema.list_view(view, query, comment)
        return self.spark.table(schema.full_name(view))

    def catalog_name(self, name: str) -> str:
        """Return a table's fully qualified three-part name for use in SQL."""
        schema, table = self._in_catalog(name)
        return schema.full_name(table)

    def folder(self, name: str) -> Folder:
        """Return the folder that holds a table's files."""
        return self.root / name.replace(".", "/")

    def table(self, name: str) -> StoredTable:
        """Return the underlying ``StoredTable``. After writing through it, call ``register`` to update the catalog."""
        return StoredTable(self.folder(name), self._written)

    def table_names(self) -> list[str]:
        """Return the names of all tables with a committed version, ordered by layer."""
        names = (
            f"{layer}.{table}"
            for layer in LAYERS
            for table in (self.root / layer).names()
        )
        return [name for name in names if self.table(name).exists()]

    def _published(self, name: str) -> Version:
        version = self.table(name).current()
        if not version.number:
            raise FileNotFoundError(
                f"Table {name} has not been written in {self.root.path}"
            )
        return version

    def _in_catalog(self, name: str) -> tuple[CatalogSchema, str]:
        layer, table = name.split(".")
        return CatalogSchema(self.schemas[layer], self.root / "_schemas" / layer), table


def _drop_temporary_schemas(schemas: Iterable[str]) -> None:
    """Drop temporary schemas so that a shared metastore does not accumulate entries for deleted scratch files."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        for schema in schemas:
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
            spark.sql(f"DROP SCHEMA IF EXISTS {schema}{FILES_SUFFIX} CASCADE")
