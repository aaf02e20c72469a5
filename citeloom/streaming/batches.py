"""Shared streaming helpers for reading a file source and passing each micro-batch to a batch job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.runtime.scratch import scope
from citeloom.sources.versioned import VersionedTables


@dataclass(frozen=True)
class StreamConfig:
    """The source `folder`, `checkpoint` location and trigger settings of a file stream.

    The stream triggers every `interval_seconds`, or with `once` processes the available files and
    stops. Files are read in arrival order, at most `files_per_batch` per micro-batch.
    """

    folder: str
    checkpoint: str
    once: bool = False
    interval_seconds: int = 60
    files_per_batch: int | None = None

    def read(
        self,
        spark: SparkSession,
        schema: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        return spark.readStream.load(self.folder, file_format, schema, **options)

    def start(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler` for each micro-batch. An interrupted batch is replayed on restart."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        trigger = (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.interval_seconds} seconds"}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def get_pending_batch_metadata(
    tables: VersionedTables, batch_id: int
) -> dict[str, int] | None:
    """Return the metadata to commit with the running query's batch, or None if it is already committed."""
    stream_key = (
        f"stream {tables.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    return (
        {stream_key: batch_id} if batch_id > tables.notes.get(stream_key, -1) else None
    )
