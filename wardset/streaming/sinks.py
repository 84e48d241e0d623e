"""Output tables and checkpoint location for a streaming job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardset.sources.saved import SavedTable
from wardset.sources.workspace import removing_intermediates, temporary_table

BatchHandler = Callable[[DataFrame, str], None]
BatchTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamSink:
    """Sink for one streaming job. Restarting with the same folder resumes from the checkpoint.

    Without a trigger ``interval``, such as ``"1 minute"``, the job processes available data and stops.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(self, name: str = "table", sort_by: Sequence[str] = ()) -> SavedTable:
        """Return the job's output table, or the named auxiliary table."""
        return SavedTable(self.spark, f"{self.folder}/{name}", sort_by)

    def result_of(self, query: StreamingQuery) -> DataFrame:
        """Wait for ``query`` to terminate, then read the output table."""
        query.awaitTermination()
        return self.table().read()

    def append(
        self,
        stream_df: DataFrame,
        transform: BatchTransform = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch of a stateless stream and append it exactly once."""
        table = self.table()
        return self._start(
            stream_df.writeStream,
            lambda batch_df, tag: table.append(transform(batch_df), tag),
        )

    def upsert(self, stream_df: DataFrame, key_cols: list[str]) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregation into the output table.

        Replayed batches are written again, which is idempotent. Skipping them would leave the
        aggregation state stale, since Spark only updates it while the batch is being consumed.
        """
        table = self.table()
        writer = stream_df.writeStream.outputMode("update")
        return self._start(writer, lambda batch_df, _: table.upsert(batch_df, key_cols))

    def process(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        transform: BatchTransform = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Call ``handler`` with each transformed micro-batch and an idempotency tag for its writes.

        After a failure Spark replays the last batch; tagged writes that already completed are
        skipped. The batch is materialized for the duration of the call, so ``handler`` can read it
        multiple times and Spark knows its size when planning joins.
        """

        def materialize_and_handle(batch_df: DataFrame, tag: str) -> None:
            with temporary_table(transform(batch_df), self.spark) as materialized_df:
                handler(materialized_df, tag)

        return self._start(
            stream_df.writeStream.outputMode("update"), materialize_and_handle
        )

    def _start(self, writer: DataStreamWriter, handler: BatchHandler) -> StreamingQuery:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with removing_intermediates():
                handler(batch_df, f"batch {batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.foreachBatch(handle_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )
