"""Shared streaming job logic: startup, checkpoint recovery and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from centavo.functions.money import MONEY_TOTAL_TYPE
from centavo.session import default_settings
from centavo.sources.tables import Layout
from centavo.sources.warehouse import Warehouse

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the key count for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's batch ids start at 0.
_BEFORE_FIRST_BATCH = -1


class StreamingJob(ABC):
    """Base class for streaming jobs that write to the warehouse table named ``table``, which is also queryable in SQL.

    Each micro-batch appends only its changes, and ``layout`` defines how they are merged on read. After a restart,
    Spark replays the unfinished batch with the same id. Every table records its last committed batch id, so
    ``store`` is idempotent per batch.
    """

    table: ClassVar[str]
    comment: ClassVar[str]
    layout = Layout()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.checkpoint = warehouse.root / "_checkpoints" / self.table

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw input streams into the stream of changes consumed by ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the job's tables."""

    def result(self) -> DataFrame:
        """Read the output table as of the last committed batch. Safe to call while the stream is running."""
        return self.warehouse.read(self.table)

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with one of Spark's triggers, such as ``processingTime="1 minute"``."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with default_settings(streams[0].sparkSession, STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        if not self.warehouse.table(self.table).exists():
            # Spark runs no batch until the first file arrives, so initialize the tables from an empty batch.
            self.store(
                self.warehouse.spark.createDataFrame([], self.changes(*streams).schema),
                _BEFORE_FIRST_BATCH,
            )
        return self.result()

    def _append(self, df: DataFrame, batch_id: int) -> None:
        self.warehouse.append(self.table, df, self.comment, self.layout, batch_id)


def build_sum_sql(
    keys: Sequence[str],
    count_cols: Sequence[str],
    money_cols: Sequence[str] = (),
    extra_aggs: Sequence[str] = (),
) -> str:
    """Build SQL that groups ``{rows}`` by ``keys``, sums the count and money columns, and adds any ``extra_aggs``."""
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in count_cols]
    sum_exprs += [
        f"CAST(coalesce(sum({name}), 0) AS {MONEY_TOTAL_TYPE}) AS {name}"
        for name in money_cols
    ]
    return f"SELECT {', '.join([*keys, *sum_exprs, *extra_aggs])} FROM {{rows}} GROUP BY {', '.join(keys)}"
