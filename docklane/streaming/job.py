"""Base class for streaming jobs, providing a job directory, a file source and replay support."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docklane.session import configure
from docklane.sources.raw import SCHEMAS
from docklane.storage.table import CODEC, Layout, Table

# Match Spark's minimum split size so that even a single input file is read in parallel.
_ROW_GROUP_BYTES = 4 << 20


class StreamJob(ABC):
    """A streaming job over the raw table ``source``, with checkpoint and tables in ``job_dir``.

    Spark reprocesses uncommitted micro-batches, so every write must be idempotent.
    """

    source: ClassVar[str]
    needs_arrival_order: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = configure(spark)
        self.folder = job_dir.rstrip("/")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def finish(self) -> DataFrame:
        """Signal the end of input and return the final table."""
        return self.result()

    def read_inbox(self, input_dir: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using the declared schema.

        ``batch_bytes`` splits a backlog into several micro-batches, oldest files first. A batch
        boundary can fall between the unordered files of one delivery, so jobs that require
        arrival order reject this option.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if batch_bytes and self.needs_arrival_order:
            raise ValueError(
                f"{type(self).__name__} takes whole deliveries, not so many bytes."
            )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(input_dir)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def deliver(self, df: DataFrame) -> None:
        """Append raw rows to the job's input directory."""
        writer = df.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(f"{self.folder}/inbox", compression=CODEC)

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all new files in the input directory, and stop."""
        self.start(self.read_inbox(f"{self.folder}/inbox")).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill from stored rows, one micro-batch per DataFrame, and return the final table."""
        for batch_df in batches:
            self.deliver(batch_df)
            self.catch_up()
        return self.finish()

    def _table(self, name: str, layout: Layout) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", layout)
