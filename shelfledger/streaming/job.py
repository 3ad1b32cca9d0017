"""Base classes for streaming jobs: sources, checkpointing and triggers."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfledger.sources import files
from shelfledger.sources.extracts import Extract
from shelfledger.sources.scratch import materialize, scratch_scope


def read_landing_stream(
    spark: SparkSession,
    extract: Extract,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the extract's raw schema."""
    reader = spark.readStream.schema(extract.raw_schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint share a folder and must be kept or dropped together.

    A new job on the same folder resumes from the existing checkpoint.

    Attributes:
        sources: the extracts whose raw streams the job consumes, in argument order.
    """

    sources: ClassVar[tuple[Extract, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    @abstractmethod
    def _writer(self, *raw_streams: DataFrame) -> DataStreamWriter: ...

    def landed(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return a raw stream for each source, read from its subfolder of ``landing_dir``, such as ``sales``."""
        return [
            read_landing_stream(
                self.spark,
                extract,
                files.join(landing_dir, extract.name),
                files_per_batch,
            )
            for extract in self.sources
        ]

    def start(
        self, *raw_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``, or ``availableNow`` if unset."""
        writer = self._writer(*raw_streams).option(
            "checkpointLocation", self._path("checkpoint")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, *raw_streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*raw_streams).awaitTermination()

    def _path(self, name: str) -> str:
        return files.join(self.folder, name)


class MergingJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    After a failure, Spark replays the uncommitted batch with the same rows and ID, so :meth:`apply` must
    be idempotent, even if an earlier attempt only partially completed.
    """

    @abstractmethod
    def events(self, *raw_streams: DataFrame) -> DataFrame:
        """Combine the raw streams into one stream of cleaned rows, or of running aggregates emitted in update mode."""

    @abstractmethod
    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of events."""

    def _writer(self, *raw_streams: DataFrame) -> DataStreamWriter:
        def process_batch(events: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Materialize even an already applied batch: Spark commits its state only after every row is read.
                self.apply(materialize(events), batch_id)

        return (
            self.events(*raw_streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
