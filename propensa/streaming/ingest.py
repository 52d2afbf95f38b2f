"""Streaming ingestion of CSV delivery lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from propensa.sources.deliveries import DeliveryTable
from propensa.streaming.job import StreamJob


class ExtractIngestJob(StreamJob):
    """Ingests a stream of lines into a ``DeliveryTable`` in the job's directory.

    A file may span micro-batches, and its lines may arrive before its header. The table handles
    deduplication, so the streaming query is stateless.
    """

    def result(self) -> DataFrame:
        """Return cumulative load statistics for each file."""
        return DeliveryTable(self.spark, self.folder).account()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
            DeliveryTable(batch_df.sparkSession, self.folder).load(batch_df)

        return stream_df.writeStream.foreachBatch(load_batch)
