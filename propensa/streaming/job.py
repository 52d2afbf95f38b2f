"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from propensa.operators.lookup import Lookup
from propensa.plans.stages import StageRunner


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in one directory.

    Restarting in the same directory resumes from the checkpoint without losing or duplicating rows.
    No job uses a watermark, because corrections arrive weeks late and must still be processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformation and configure its sink."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _fixed(self, name: str, build: Callable[[], Lookup]) -> Lookup:
        """Return a single-row lookup that is saved on first start and reused across restarts."""
        return Lookup(
            StageRunner(self.spark, self.folder).table(name, lambda: build().table)
        )

    def _appending(self, df: DataFrame) -> DataStreamWriter:
        """Append to month partitions. The file sink's metadata log hides uncommitted files."""
        writer = df.writeStream.format("parquet").option("path", self.table_path)
        return writer.partitionBy("p_codmes")

    def _replacing(self, aggregates_df: DataFrame) -> DataStreamWriter:
        """Overwrite the table on each micro-batch, for aggregates with one row per day or month."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.write.parquet(self.table_path, mode="overwrite")

        return aggregates_df.writeStream.outputMode("complete").foreachBatch(
            write_batch
        )
