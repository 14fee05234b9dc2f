"""Scratch space in the shared directory configured by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from centavo.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty directory that is accessible to all executors and deleted when the application exits."""
    return Folder(spark, _shared_root(spark)).new_temporary_folder("centavo")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to scratch space as Parquet and reading it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, the Parquet files also
    give downstream steps column pruning and accurate size statistics for join planning.
    """
    path = (scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block, then unpersist it. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="centavo-"))
    return sc.getCheckpointDir()
