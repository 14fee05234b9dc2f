"""Stream deduplication and uniqueness tracking, implemented as streaming aggregations.

``dropDuplicates`` and custom stateful functions shuffle all duplicates of a row to one task, whereas an aggregation
combines them map-side. A micro-batch's changes are derived from arrival timestamps, which are constant within a batch
and stable across replays. The timestamps only distinguish batches and never order them, so the clock may go backwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ARRIVAL_COLUMN = "_arrival"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives."""
    is_new = F.min(_ARRIVAL_COLUMN) == F.max(_ARRIVAL_COLUMN)
    return (
        _with_arrival_time(stream)
        .groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def singleton_changes(stream: DataFrame) -> DataFrame:
    """Emit per-batch deltas to the count of rows seen exactly once.

    ``change`` is 1 for a new row with no duplicates, and -1 for a previously unique row duplicated in this batch.
    """
    min_ts = F.min(_ARRIVAL_COLUMN)
    max_ts = F.max(_ARRIVAL_COLUMN)
    row_count = F.count("*").cast("decimal(19,0)")
    batch_ts = _batch_time()
    previous_ts = F.when(max_ts == batch_ts, min_ts).when(min_ts == batch_ts, max_ts)
    # The arrival timestamps have this sum only if all but one occurrence arrived in the current batch.
    was_unique = (
        F.sum(F.col(_ARRIVAL_COLUMN).cast("decimal(18,0)"))
        == previous_ts + (row_count - 1) * batch_ts
    )
    delta = F.when(row_count == 1, 1).when((min_ts < max_ts) & was_unique, -1)
    deltas = (
        _with_arrival_time(stream).groupBy(*stream.columns).agg(delta.alias("change"))
    )
    return deltas.select("change").dropna()


def _with_arrival_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn(_ARRIVAL_COLUMN, _batch_time())


def _batch_time() -> Column:
    return F.unix_millis(F.current_timestamp())
