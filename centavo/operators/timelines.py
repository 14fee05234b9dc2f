"""Time-ordered window functions per key that avoid sending a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName, as_column
from centavo.functions.dates import MICROS_PER_SECOND, epoch_micros
from centavo.functions.money import zero_if_null
from centavo.operators.ranges import GROUP_COLUMN, RANGE_COLUMN, with_range_buckets
from centavo.operators.skew import HotKeys
from centavo.sources.scratch import materialize

# Length of a time slice as a multiple of the rolling window, chosen so that few rows are needed in two slices.
_SPANS_PER_SLICE = 24


@dataclass(frozen=True)
class _WindowDirection:
    """A window direction: the sort that puts the frame before the current row, and the aggregate for its nearest row."""

    sort: Callable[[Column], Column]
    nearest_by: Callable[[Column, Column], Column]

    def view(
        self, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(
            *(self.sort(as_column(column)) for column in order_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


_BACKWARD = _WindowDirection(F.asc, F.max_by)
_FORWARD = _WindowDirection(F.desc, F.min_by)


@dataclass(frozen=True)
class Sum:
    """The sum of a value over the window frame, or 0 if the frame is empty."""

    value: Column

    def over(self, window: WindowSpec, carry: Column | None = None) -> Column:
        """Sum over ``window``, adding the ``carry`` from other ranges if given."""
        window_sum = zero_if_null(F.sum(self.value).over(window))
        return window_sum if carry is None else window_sum + carry

    def per_range(self, sort_key: Column, direction: _WindowDirection) -> "Sum":
        """Return the equivalent measure over per-range partial aggregates."""
        return Sum(F.sum(self.value))


@dataclass(frozen=True)
class Nearest:
    """The nearest non-null value in the window frame: a lag or lead, or an as-of join over a union of tables."""

    value: Column

    def over(self, window: WindowSpec, carry: Column | None = None) -> Column:
        """Return the nearest non-null value in ``window``, falling back to the ``carry`` from other ranges if given."""
        nearest_value = F.last(self.value, ignorenulls=True).over(window)
        return nearest_value if carry is None else F.coalesce(nearest_value, carry)

    def per_range(self, sort_key: Column, direction: _WindowDirection) -> "Nearest":
        """Return the equivalent measure over per-range partial aggregates."""
        return Nearest(
            direction.nearest_by(self.value, F.when(self.value.isNotNull(), sort_key))
        )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order`` ascending, nulls first. Ties are ordered arbitrarily.

    A non-hot key is a single window partition and costs one shuffle. A hot key is split into ranges that are
    processed in parallel. Each range is also aggregated to a single row, and a second window over those partial
    aggregates carries the result of the other ranges into it.

    Hot keys are detected from the input, unless ``hot`` supplies them from a cheaper source.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    hot: HotKeys | None = None

    def look_back(self, df: DataFrame, **measures: Sum | Nearest) -> DataFrame:
        """Add columns computed over the key's preceding rows, excluding the current row."""
        return self._look(df, measures, _BACKWARD)

    def look_ahead(self, df: DataFrame, **measures: Sum | Nearest) -> DataFrame:
        """Add columns computed over the key's following rows, excluding the current row."""
        return self._look(df, measures, _FORWARD)

    def _look(
        self,
        df: DataFrame,
        measures: Mapping[str, Sum | Nearest],
        direction: _WindowDirection,
    ) -> DataFrame:
        hot = HotKeys(df, self.keys) if self.hot is None else self.hot
        window = direction.view(self.keys, self.order)
        non_hot_df = df.where(~hot.is_hot()).withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )
        if not hot:
            return non_hot_df
        # Computing range boundaries takes extra passes, so materialize the hot rows to filter them only once.
        return non_hot_df.unionByName(
            self._look_in_ranges(
                materialize(df.where(hot.is_hot())), measures, direction
            )
        )

    def _look_in_ranges(
        self,
        df: DataFrame,
        measures: Mapping[str, Sum | Nearest],
        direction: _WindowDirection,
    ) -> DataFrame:
        bucketed_df = with_range_buckets(df, self.keys, self.order)
        range_window = direction.view([GROUP_COLUMN, RANGE_COLUMN], self.order)
        carry_window = direction.view([GROUP_COLUMN], [RANGE_COLUMN])
        carry_cols = [
            measure.per_range(F.struct(*self.order), direction)
            .over(carry_window)
            .alias(name)
            for name, measure in measures.items()
        ]
        # Safe to broadcast at any table size: one row per shuffle partition, plus at most one per hot key.
        carry_df = F.broadcast(
            bucketed_df.groupBy(GROUP_COLUMN, RANGE_COLUMN).agg(
                F.struct(*carry_cols).alias("_beyond")
            )
        )
        return (
            bucketed_df.join(carry_df, [GROUP_COLUMN, RANGE_COLUMN])
            .withColumns(
                {
                    name: measure.over(range_window, F.col("_beyond")[name])
                    for name, measure in measures.items()
                }
            )
            .drop(GROUP_COLUMN, RANGE_COLUMN, "_beyond")
        )


def trailing_sum(
    value: ColumnOrName, partition_by: Sequence[str], position: Column, window_size: int
) -> Column:
    """Sum ``value`` over the last ``window_size`` integer positions, including that of the current row.

    Spark recomputes a sliding frame for every row, whereas the difference of two running sums takes a single pass.
    """
    window = Window.partitionBy(*partition_by).orderBy(position)
    running_sum = F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, 0))
    return running_sum - zero_if_null(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -window_size))
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    seconds: int,
    output_col: str,
) -> DataFrame:
    """Add a per-key rolling sum of ``value_col``, from ``seconds`` before each row through its timestamp, inclusive.

    Each key is partitioned into time slices. The few rows near the end of a slice are replicated to the next one, so
    slices can be computed independently. Rows with the same key and timestamp share a slice, so pre-aggregate them.
    """
    window_micros = seconds * MICROS_PER_SECOND
    slice_micros = _SPANS_PER_SLICE * window_micros
    micros = F.col("_micros")
    replica_index = F.col("_lent")
    slice_offset = F.pmod(micros, F.lit(slice_micros))
    return (
        df.withColumn("_micros", epoch_micros(time_col))
        .withColumn(
            "_lent",
            F.explode(
                F.sequence(
                    F.lit(0), (slice_offset >= slice_micros - window_micros).cast("int")
                )
            ),
        )
        .withColumn(
            "_slice",
            micros - slice_offset + replica_index.cast("bigint") * slice_micros,
        )
        .withColumn(
            output_col,
            trailing_sum(value_col, [*keys, "_slice"], micros, window_micros + 1),
        )
        .where(replica_index == 0)
        .drop("_micros", "_lent", "_slice")
    )
