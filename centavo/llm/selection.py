"""Row filtering and sampling helpers that avoid shuffling wide tables where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName, as_column
from centavo.operators.bloom import with_bloom_match

# Maximum number of 64-bit keys to broadcast: 16 MB before the hash table is built.
MAX_BROADCAST_KEYS = 2_000_000


class KeySet:
    """A materialized column of 64-bit keys for filtering other DataFrames with semi and anti joins.

    Sets of up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid a shuffle. Larger sets give the same result
    through a shuffle join, with a Bloom filter applied first so that only possible matches are shuffled.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.toDF("key")
        self._count = keys.count()

    def __len__(self) -> int:
        return self._count

    def keep(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._filter(df, key, "left_semi")

    def drop(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self._filter(df, key, "left_anti")

    def _filter(self, df: DataFrame, key: ColumnOrName, how: str) -> DataFrame:
        keyed = df.select(
            as_column(key).cast("long").alias("key"), F.struct("*").alias("row")
        )
        if self._count <= MAX_BROADCAST_KEYS:
            return keyed.join(F.broadcast(self._keys), "key", how).select("row.*")
        flagged = with_bloom_match(keyed, self._keys, ["key"], "possible")
        joined = flagged.where("possible").join(self._keys, "key", how)
        return (
            joined
            if how == "left_semi"
            else joined.unionByName(flagged.where("NOT possible"))
        ).select("row.*")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
