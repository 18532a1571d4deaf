"""Base class for streaming jobs, providing an output directory, checkpoint and batch handler.

No job sets a watermark, because corrections can arrive months late and must still be applied.
Spark replays a micro-batch if the query stops before committing it, so every handler is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from epimart.lake import Lake
from epimart.schemas import ColumnTypes
from epimart.sources.partitioned import PartitionedTable
from epimart.sources.tables import stream_table


class StreamJob(ABC):
    """A streaming job that maintains tables under `streams/<name>` in a lake."""

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.folder = lake / f"streams/{self.name}"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the `inputs` streams into the single stream whose batches go to `handle`."""

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a writer that accepts streams from any source and resumes from the checkpoint."""
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.handle)
        )

    def run(
        self,
        data_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
    ) -> DataFrame:
        """Process the new files in a data directory and return the result.

        With a `trigger_interval` such as `"5 minutes"`, keep polling until the query is stopped.
        """
        streams = [
            stream_table(self.spark, data_dir, table, files_per_batch)
            for table in self.inputs
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self.writer(*streams).trigger(**trigger).start().awaitTermination()
        return self.result()

    def stored_table(
        self, name: str, schema: ColumnTypes, partition_expr: str
    ) -> PartitionedTable:
        """Return one of the job's tables, stored next to the checkpoint it must stay in sync with."""
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_expr
        )
