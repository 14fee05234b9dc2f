"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data exists, so a job that fails midway leaves
nothing to read. Here Spark always writes to a new subfolder. Once the write completes, it is committed by a numbered
JSON manifest that lists the table's subfolders. Readers use the manifest with the highest version number.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from centavo.functions.columns import quoted
from centavo.session import default_settings
from centavo.sources.folders import Folder

MONTH_COLUMN = "month_start"
# Each write's subfolder is named like a partition, so that Spark can read several of them under one base path.
WRITE_COLUMN = "centavo_write"
SELECT_ALL_SQL = "SELECT * FROM {rows}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables are long-lived, so use stronger compression than Spark's default unless the session sets a codec.
_CODEC = "zstd"
# Concurrent writers keep one file open per partition, so a task can skip sorting by partition before it writes.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Layout:
    """A table's partition column (``divided_by``) and its reader-facing view, defined as SQL over ``{rows}``.

    ``combined`` merges the rows of multiple appends into as few as possible with the same columns, e.g. by summing
    them or keeping the latest row per key. Each individual write must already be in that form. ``shown`` then hides
    data that only the writer needs.
    """

    divided_by: str | None = None
    combined: str = SELECT_ALL_SQL
    shown: str = SELECT_ALL_SQL
    # Shuffle by the partition column before writing. Otherwise each task writes one file per partition value it holds.
    clustered: bool = True

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows using the ``combined`` query."""
        return _apply_sql(self.combined, df)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    layout: Layout = Layout()
    comment: str | None = None
    # Number of appends since the table was last overwritten.
    appends: int = 0
    # Last processed source position: a streaming batch id or the version of the upstream table.
    progress: int | None = None

    def view(self) -> str:
        """Return the SQL for the reader-facing view over the stored ``{rows}``."""
        write_dirs = {name.partition("/")[0] for name in self.folders}
        if len(write_dirs) <= 1 or self.layout.combined == SELECT_ALL_SQL:
            return self.layout.shown
        return self.layout.shown.format(rows=f"({self.layout.combined})")


class StoredTable:
    """A versioned table stored in a folder. Supports one writer at a time; readers never see uncommitted data.

    The path of every subfolder it creates is added to ``written_paths``.
    """

    def __init__(self, folder: Folder, written_paths: set[str] | None = None):
        self.folder = folder
        self._versions = folder / "_versions"
        self._written = set() if written_paths is None else written_paths

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._is_published(1)

    def current(self) -> Version:
        """Return the latest committed version."""
        # Streams commit one version per micro-batch, far too many to list, so binary search for the latest.
        upper = 1
        while self._is_published(upper):
            upper *= 2
        number = bisect_left(
            range(1, upper), True, upper // 2, key=lambda n: not self._is_published(n)
        )
        if not number:
            return Version()
        manifest = self._versions.read_json(f"{number}.json")
        return Version(**manifest | {"layout": Layout(**manifest["layout"])})

    def has_reached(self, progress: int) -> bool:
        """Return whether a write with this or a later ``progress`` has been committed."""
        committed_progress = self.current().progress
        return committed_progress is not None and progress <= committed_progress

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the stored rows of a version (the latest by default). Later writes do not affect the result."""
        version = version or self.current()
        if not version.number:
            raise FileNotFoundError(
                f"No table has been published in {self.folder.path}"
            )
        schema = StructType.fromJson(version.schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*((self.folder / name).path for name in version.folders))
        return df.select(*map(quoted, schema.names))

    def read_view(self) -> DataFrame:
        """Read the latest version through its reader-facing view."""
        version = self.current()
        return _apply_sql(version.view(), self.read(version))

    def read_divisions(self, partition_dates: Iterable[date | None]) -> DataFrame:
        """Read the stored rows of the given day or month partitions. The others are pruned before file listing."""
        version = self.current()
        selected = _as_partition_values(partition_dates)
        return self.read(
            replace(
                version,
                folders=[f for f in version.folders if partition_value(f) in selected],
            )
        )

    def replace(
        self,
        df: DataFrame,
        comment: str | None = None,
        layout: Layout = Layout(),
        progress: int | None = None,
    ) -> None:
        """Overwrite the table's data, schema and layout."""
        version = self.current()
        self._write(
            df,
            Version(
                version.number,
                layout=layout,
                comment=comment or version.comment,
                progress=progress,
            ),
        )

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the data with a modified copy that is still partitioned as it was read, so needs no shuffle."""
        self._write(df, replace(self.current(), folders=[], appends=0), laid_out=True)

    def replace_divisions(
        self, df: DataFrame, partition_dates: Iterable[date | None]
    ) -> None:
        """Overwrite only the given day or month partitions, clearing any for which ``df`` has no rows."""
        version = self.current()
        overwritten = _as_partition_values(partition_dates)
        if not version.layout.divided_by:
            raise ValueError(f"The table in {self.folder.path} is not divided")
        retained_folders = [
            name for name in version.folders if partition_value(name) not in overwritten
        ]
        self._write(df, replace(version, folders=retained_folders, appends=0))

    def append(
        self,
        df: DataFrame,
        comment: str | None = None,
        layout: Layout = Layout(),
        batch_id: int | None = None,
    ) -> None:
        """Append rows atomically. Streams pass ``batch_id`` to make micro-batch replays idempotent."""
        if batch_id is not None and self.has_reached(batch_id):
            # Spark only commits a micro-batch's state once the batch has been consumed.
            df.write.format("noop").mode("append").save()
            return
        version = self.current()
        pending = replace(
            version,
            appends=version.appends + 1,
            layout=layout,
            comment=comment or version.comment,
        )
        self._write(
            df, pending if batch_id is None else replace(pending, progress=batch_id)
        )

    def compact(self) -> None:
        """Compact all appends into a single merged write, without changing the rows that readers see."""
        version = self.current()
        df = version.layout.combine(self.read(version))
        self.replace(
            df if version.layout.divided_by else df.hint("rebalance"),
            version.comment,
            version.layout,
            version.progress,
        )

    def note_progress(self, progress: int) -> None:
        """Commit a new source position without changing the data."""
        version = self.current()
        self.publish(replace(version, number=version.number + 1, progress=progress))

    def publish(self, version: Version) -> None:
        """Commit a version by writing its manifest. Fails if another job has already committed the same number."""
        self._versions.write_json(f"{version.number}.json", asdict(version))

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and orphaned writes, for a retention job to delete once no job uses them."""
        active = set(self.current().folders)
        partitioned = {name.partition("/")[0] for name in active} - active
        write_dirs = [
            name
            for name in self.folder.names()
            if name.startswith(WRITE_COLUMN) and name not in partitioned
        ]
        partition_dirs = [
            name
            for write_dir in partitioned
            for name in self._division_folders(write_dir)
        ]
        return sorted(
            (self.folder / name).path
            for name in write_dirs + partition_dirs
            if name not in active
        )

    def remove_own_unused_folders(self) -> None:
        """Delete superseded writes created by this run. Writes from other runs are never deleted."""
        for path in self._written.intersection(self.unused_folders()):
            Folder(self.folder.spark, path).remove()

    def _write(
        self, df: DataFrame, base_version: Version, laid_out: bool = False
    ) -> None:
        """Write ``df`` to a new subfolder and commit it with the folders of ``base_version`` as the next version."""
        write_dir = f"{WRITE_COLUMN}=w{uuid.uuid4().hex}"
        partition_col = base_version.layout.divided_by
        self._written.add((self.folder / write_dir).path)
        spark = df.sparkSession
        needs_shuffle = partition_col and base_version.layout.clustered and not laid_out
        # Unlike repartitioning, rebalancing splits a skewed partition across several tasks.
        output_df = df.hint("rebalance", partition_col) if needs_shuffle else df
        codec = spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        with default_settings(
            spark,
            _UNSORTED_WRITE_SETTINGS if partition_col and not needs_shuffle else {},
        ):
            output_df.write.parquet(
                (self.folder / write_dir).path,
                partitionBy=partition_col,
                compression=codec,
            )
        folders = base_version.folders + (
            self._division_folders(write_dir) if partition_col else [write_dir]
        )
        self.publish(
            replace(
                base_version,
                number=base_version.number + 1,
                schema=df.schema.jsonValue(),
                folders=folders,
            )
        )

    def _is_published(self, number: int) -> bool:
        return self._versions.contains(f"{number}.json")

    def _division_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in (self.folder / write_dir).names()
            if "=" in name
        ]


def partition_value(folder: str) -> str | None:
    """Extract the partition value or write id from a subfolder name. Return None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _as_partition_values(partition_dates: Iterable[date | None]) -> set[str | None]:
    return {value.isoformat() if value else None for value in partition_dates}


def _apply_sql(sql: str, df: DataFrame) -> DataFrame:
    return df if sql == SELECT_ALL_SQL else df.sparkSession.sql(sql, rows=df)
