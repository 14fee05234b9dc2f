"""Directory operations on any file system Spark is configured for: HDFS, an object store or a mounted disk."""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on shared cluster storage. Table data goes through Spark; only small JSON files are handled here."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Folder":
        """Return this directory with a fully qualified URI, which resolves identically in every process."""
        file_system, path = self._locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        file_system, path = (self / name)._locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it doesn't exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def read_json(self, name: str) -> dict[str, Any]:
        """Read and parse a file written by ``write_json``."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON file atomically. Raises ``FileExistsError`` if the file already exists."""
        file_system, path = (self / name)._locate()
        _, temp_path = (self / f".draft-{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_temporary_folder(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = folder._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def remove(self) -> None:
        """Recursively delete the directory. Intended for directories created by the current run."""
        file_system, path = self._locate()
        file_system.delete(path, True)

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` from the JVM, since PySpark has no file system API."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
