"""Hot key detection, and skew-resistant joins and aggregations.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That is not the case
when one side is aggregated by the join key, the most common join here, so those joins are salted explicitly.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

from centavo.functions.columns import as_column
from centavo.session import fits_broadcast, shuffle_partitions
from centavo.sources.scratch import cached, materialize

SAMPLE_FRACTION = 0.01
# Each aggregation and sort in a task buffers its own copy of the rows, so chaining several requires small tasks.
ROWS_PER_TASK = 250_000

_SALT = "_salt"
# A key with fewer sampled rows than this may just be sampling noise.
_MIN_SAMPLED_ROWS = 10
# Several splits of a hot key can hash to the same task, so each is limited to this fraction of a partition.
_SPLIT_SIZE = 1 / 16
# Types whose values are stable across task retries, which is not guaranteed for floating-point sums.
_DETERMINISTIC_TYPES = (IntegralType, StringType, TimestampNTZType)


class HotKeys:
    """The key values, including null, that would fill more than half of a shuffle partition.

    Hot keys are estimated lazily from a sample. They only affect the query plan: a missed key or a hash collision
    costs time, but never changes a result. Pass ``partitions`` when the shuffle uses more partitions than the
    session default.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        fraction: float = SAMPLE_FRACTION,
        partitions: int = 0,
    ):
        self._partitions = partitions
        self._keys = rows.select(*keys).schema
        self._weighted = rows.select(*keys, F.lit(1).alias("_rows")).sample(
            fraction, seed=0
        )

    @classmethod
    def counted(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotKeys":
        """Build from precomputed row counts per key, which avoids rescanning the table."""
        hot = cls(counts, keys)
        hot._weighted = counts.select(*keys, F.col(count_col).alias("_rows"))
        return hot

    @classmethod
    def none(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Return an empty instance for data that is known to have no hot keys."""
        hot = cls(rows, keys)
        hot.splits = {}
        return hot

    @cached_property
    def splits(self) -> dict[int | None, int]:
        """The number of splits per hot key, largest first. Keys other than a single integer column are hashed.

        There are at most twice as many hot keys as partitions, which bounds the result collected to the driver.
        """
        counts = self._weighted.groupBy(self._key_number().alias("key")).agg(
            F.sum("_rows").alias("count")
        )
        partitions = max(self._partitions, shuffle_partitions(counts.sparkSession))
        rows_per_partition = counts.select(F.sum("count") / partitions).scalar()
        key_splits = (
            counts.where(
                F.col("count")
                > F.greatest(rows_per_partition / 2, F.lit(_MIN_SAMPLED_ROWS))
            )
            .select(
                "key",
                F.ceil(F.col("count") / (rows_per_partition * _SPLIT_SIZE)).alias(
                    "splits"
                ),
            )
            .collect()
        )
        return dict(sorted(key_splits, key=lambda row: -row.splits))

    def __bool__(self) -> bool:
        return bool(self.splits)

    def is_hot(self) -> Column:
        """Return a predicate that is true for hot keys and false otherwise. Supports pushdown on an integer key."""
        key = self._key_number()
        hot_values = [value for value in self.splits if value is not None]
        is_hot_value = key.isin(hot_values) if hot_values else F.lit(False)
        return (
            is_hot_value | key.isNull()
            if None in self.splits
            else is_hot_value & key.isNotNull()
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its splits.

        The salt is a hash of the row's values and input partition ID. This spreads even duplicate rows, and stays
        deterministic when a task is retried after an executor is lost.
        """
        hash_cols = [
            as_column(field.name)
            for field in rows.schema
            if isinstance(field.dataType, _DETERMINISTIC_TYPES)
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), self._split_count())
        return rows.withColumn(_SALT, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value that ``scatter`` can assign to it."""
        max_salt = F.when(self.is_hot(), self._split_count() - 1).otherwise(0)
        return rows.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def _split_count(self) -> Column:
        entries = ", ".join(
            f"{value}L, {count}"
            for value, count in self.splits.items()
            if value is not None
        )
        null_splits = F.lit(self.splits.get(None, 1))
        return (
            F.coalesce(F.expr(f"map({entries})")[self._key_number()], null_splits)
            if entries
            else null_splits
        )

    def _key_number(self) -> Column:
        # Equal values of different types hash differently, so cast both sides of a join to the same type.
        key_cols = [F.col(key.name).try_cast(key.dataType) for key in self._keys]
        is_integer = len(key_cols) == 1 and isinstance(
            self._keys[0].dataType, IntegralType
        )
        return key_cols[0] if is_integer else F.xxhash64(*key_cols)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    strategy: Literal["merge", "shuffle_hash"] | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise the hot keys of ``rows`` are salted and the
    matching lookup rows are replicated. Detecting hot keys takes an extra scan of the key columns; pass ``hot`` to
    reuse the result across joins, or to detect them from a cheaper source. Salting reads all columns of ``rows``,
    so select only the required ones first.

    The size of a stored table is estimated from its compressed files, and broadcasting it can take over ten times
    as much memory. Setting ``strategy`` forces a shuffle regardless of size: "merge" sorts both sides, and
    "shuffle_hash" holds one partition of the lookup table in memory while streaming ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied rows of the table")
    if not strategy and fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hinted_df = lookup_df.hint(strategy) if strategy else lookup_df
    hot = HotKeys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(hinted_df, list(keys), how)
    if how in ("inner", "left"):
        return (
            hot.scatter(rows)
            .join(hot.replicate(hinted_df), [*keys, _SALT], how)
            .drop(_SALT)
        )
    # Semi and anti joins only test whether a key exists. Hot keys are few, so broadcast them to avoid shuffling their rows.
    hot_lookup_keys = F.broadcast(
        lookup_df.where(hot.is_hot()).select(*keys).distinct()
    )
    non_hot_df = rows.where(~hot.is_hot()).join(hinted_df, list(keys), how)
    return non_hot_df.unionByName(
        rows.where(hot.is_hot()).join(hot_lookup_keys, list(keys), how)
    )


def null_safe_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` in which null keys match, as they do in the ``groupBy`` that built the lookup table."""
    join_key = F.struct(*keys).alias("_group")
    return lookup_join(
        rows.select("*", join_key),
        lookup_df.select("*", join_key).drop(*keys),
        ["_group"],
        how,
    ).drop("_group")


def grid_join(
    one: DataFrame, other: DataFrame, keys: Sequence[str], cell_side: int = 256
) -> DataFrame:
    """Run a many-to-many inner join, spreading keys that are skewed on both sides across many tasks.

    Each such key is split into a grid, with about ``cell_side`` rows from each side per cell. Records from one side
    are replicated along a grid row and those from the other along a grid column, so each pair is joined exactly once.
    """
    tagged_keys = one.select(*keys, F.lit(True).alias("_one")).union(
        other.select(*keys, F.lit(False))
    )
    left_count = F.count_if(F.col("_one"))
    right_count = F.count_if(~F.col("_one"))
    shape = F.array(F.ceil(left_count / cell_side), F.ceil(right_count / cell_side))
    shapes = tagged_keys.groupBy(*keys).agg(
        F.when(left_count.cast("double") * right_count > cell_side**2, shape).alias(
            "_shape"
        )
    )
    grids = materialize(shapes.dropna())
    if grids.isEmpty():
        return one.join(other, list(keys))
    cell_cols = ["_line", "_column"]

    def assign_cells(rows: DataFrame, axis: int) -> DataFrame:
        num_buckets, num_replicas = (
            F.coalesce(F.col("_shape")[index], F.lit(1)) for index in (axis, 1 - axis)
        )
        return (
            lookup_join(rows, grids, keys)
            .withColumn(
                cell_cols[axis],
                F.pmod(F.xxhash64(*map(as_column, rows.columns)), num_buckets),
            )
            .withColumn(
                cell_cols[1 - axis], F.explode(F.sequence(F.lit(0), num_replicas - 1))
            )
            .drop("_shape")
            # An explicit partition count stops Spark from coalescing partitions that are small before the join.
            .repartition(shuffle_partitions(rows.sparkSession), *keys, *cell_cols)
        )

    return (
        assign_cells(one, 0)
        .join(assign_cells(other, 1).hint("merge"), [*keys, *cell_cols])
        .drop(*cell_cols)
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same ``rows`` to a given lookup table, for use in loops.

    The rows are salted, shuffled and sorted once and then cached, so each join shuffles only its lookup table. If an
    executor is lost, its partitions are recomputed. Lookup tables are broadcast only if ``rows`` is itself small
    enough to broadcast, because broadcasts accumulate in memory across iterations.
    """
    if fits_broadcast(rows):
        yield lambda lookup_df: lookup_join(rows, lookup_df, keys, "inner")
        return
    hot = HotKeys(rows, keys)
    salted_keys = [*keys, _SALT]
    with cached(
        hot.scatter(rows).repartition(*salted_keys).sortWithinPartitions(*salted_keys)
    ) as salted_df:
        yield lambda lookup_df: salted_df.join(
            hot.replicate(lookup_df).hint("merge"), salted_keys
        ).drop(_SALT)


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply chained aggregations, each grouped by ``keys`` plus other columns, with as few shuffles as is safe.

    Non-hot keys are shuffled once for the whole chain. Only hot keys go through each step's finer-grained shuffle.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory the aggregations need. The task count is
    therefore derived from the row count, so that each task gets at most about ``ROWS_PER_TASK`` rows.
    """
    spark = rows.sparkSession
    required_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    num_tasks = max(required_tasks, shuffle_partitions(spark))
    hot = HotKeys(rows, keys, partitions=num_tasks)
    non_hot_df = rows.where(~hot.is_hot())
    # Spark keeps this many tasks by default, and omitting the partition count lets it coalesce nearly empty ones.
    fits_default = required_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    non_hot_result = aggregate(
        non_hot_df.repartition(*keys)
        if fits_default
        else non_hot_df.repartition(num_tasks, *keys)
    )
    return (
        non_hot_result.unionByName(aggregate(rows.where(hot.is_hot())))
        if hot
        else non_hot_result
    )
