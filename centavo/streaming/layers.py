"""Streaming pipeline that loads transactions through bronze and silver into the gold fact table."""

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from centavo.plans import gold, silver
from centavo.plans.lineage import with_lineage
from centavo.sources.schemas import TRANSACTION_COLUMNS, to_ddl
from centavo.sources.warehouse import Warehouse

# The transformation each layer applies to the previous layer's output, the same as in the full refresh.
LAYER_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "bronze": lambda df: df,
    "silver": silver.clean_transactions,
    "gold": gold.fact_transactions,
}


class TransactionLayers:
    """Three chained streaming queries in one warehouse folder, each appending to a layer from the one upstream.

    Spark's file sink logs the files of each committed batch and skips batches already in the log. Restarts therefore
    neither lose nor duplicate rows, and readers never see a partial batch.
    """

    def __init__(self, warehouse: Warehouse):
        self.folder = warehouse.root / "streams" / "transaction_layers"

    def start(
        self, raw_transactions: DataFrame, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start or resume all three queries with one of Spark's triggers, such as ``processingTime="1 minute"``."""
        return list(self._start_in_turn(raw_transactions, trigger))

    def catch_up(self, raw_transactions: DataFrame) -> DataFrame:
        """Process all new data since the last run through every layer, then stop and return the fact table."""
        for query in self._start_in_turn(raw_transactions, {"availableNow": True}):
            query.awaitTermination()
        return self.read("gold")

    def read(self, layer: str) -> DataFrame:
        """Read a layer's transactions with its lineage timestamp. The result is empty until the first rows arrive."""
        spark = self.folder.spark
        empty_df = spark.createDataFrame([], to_ddl(TRANSACTION_COLUMNS))
        schema = with_lineage(LAYER_TRANSFORMS[layer](empty_df), layer).schema
        return spark.read.schema(schema).parquet((self.folder / layer).path)

    def _start_in_turn(
        self, source_df: DataFrame, trigger: dict[str, Any]
    ) -> Iterator[StreamingQuery]:
        for layer, transform in LAYER_TRANSFORMS.items():
            layer_df = with_lineage(transform(source_df), layer)
            path = (self.folder / layer).path
            checkpoint = self.folder / "checkpoints" / layer
            yield layer_df.writeStream.trigger(**trigger).start(
                path, "parquet", checkpointLocation=checkpoint.path
            )
            source_df = self.folder.spark.readStream.schema(layer_df.schema).parquet(
                path
            )
