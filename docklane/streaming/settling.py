"""Base class for streams that must process each station's readings in event-time order.

A message is on time if it arrives within ``LATENESS_THRESHOLD`` of being published. The watermark
is the latest arrival time minus that threshold. Readings published before it are *finalized*: no
on-time message can still arrive for that period. Each micro-batch computes its output from the
finalized readings and buffers the rest, along with the few older readings per station that later
output depends on.

The buffer is a table rather than keyed streaming state. Keyed state would pass all of a station's
rows through one Python task and could not be flushed when a backfill ends; a table is processed
with the same time-sliced operators as the batch models, and so gives the same results.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from dataclasses import asdict, dataclass, replace
from operator import attrgetter
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklane.models.status import (
    LATENESS_THRESHOLD,
    arrived_late,
    stage_station_status,
    tracked_readings,
)
from docklane.storage import paths
from docklane.storage.table import Layout, Table
from docklane.storage.warehouse import READING_FIELDS
from docklane.streaming.job import StreamJob

log = logging.getLogger(__name__)

_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


@dataclass(frozen=True)
class StreamProgress:
    """Stream progress after a batch; ``settled_before`` is the watermark in epoch microseconds.

    ``late_rows`` counts rows that exceeded the lateness threshold. ``overtaken_rows`` counts rows
    that arrived on time but reached the stream after the watermark had passed their event time.
    """

    batch_id: int = -1
    settled_before: int = _MIN_TIMESTAMP_MICROS
    late_rows: int = 0
    overtaken_rows: int = 0
    finished: bool = False

    @property
    def frontier(self) -> Column:
        return F.timestamp_micros(F.lit(self.settled_before))


def _build_batch_layout(fields: str) -> Layout:
    return Layout(f"{fields}, batch_id bigint", partition_by=("batch_id",))


class WatermarkedStream(StreamJob):
    """Appends results for finalized readings to ``output``, one partition per micro-batch.

    Batches alternate between two buffer tables, so a retried batch finds the previous batch's
    buffered readings intact.

    Output is never retracted. If deliveries are processed out of arrival order, or predate a
    ``finish``, the affected readings are quarantined in ``overtaken`` and a warning is logged.
    """

    source = "status_messages"
    needs_arrival_order = True
    output_fields: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self._table("output", _build_batch_layout(self.output_fields))
        self.overtaken = self._table("overtaken", _build_batch_layout(READING_FIELDS))

    @abstractmethod
    def conclude(self, finalized_df: DataFrame, since: Column) -> DataFrame:
        """Return the results for ``finalized_df`` not already emitted at watermark ``since``."""

    @abstractmethod
    def remember(self, finalized_df: DataFrame) -> DataFrame:
        """Compact ``finalized_df`` to the few readings that later batches need as state."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stage_station_status(stream, "received_at").writeStream.foreachBatch(
            self._advance
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("batch_id")

    def progress(self) -> StreamProgress:
        """Return the progress of the last completed batch, with the cumulative late row count."""
        checkpoints = (
            paths.read_json_metadata(self.spark, self._note(name))
            for name in (0, 1, "finished")
        )
        return max(
            (StreamProgress(**checkpoint) for checkpoint in checkpoints),
            key=attrgetter("batch_id", "finished"),
        )

    def finish(self) -> DataFrame:
        """Flush the buffer left by batch n to partition -1 - n, which no batch writes to."""
        latest = self.progress()
        if latest.batch_id >= 0 and not latest.finished:
            buffered_df = self._carried(latest)
            self.output.replace_partition(
                -1 - latest.batch_id, self.conclude(buffered_df, latest.frontier)
            )
            watermark = F.greatest(
                F.unix_micros(F.max("publish_time")) + 1, F.lit(latest.settled_before)
            )
            watermark = self._slot(latest.batch_id).read().agg(watermark).first()[0]
            self._record(replace(latest, settled_before=watermark, finished=True))
        return self.result()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.progress()
        if previous.batch_id == batch_id:
            return
        is_late = arrived_late()
        is_behind_watermark = F.col("publish_time") < previous.frontier
        watermark = F.greatest(
            F.max("received_at") - LATENESS_THRESHOLD, previous.frontier
        )
        observation = Observation()
        on_time_df = batch_df.observe(
            observation,
            F.unix_micros(watermark).alias("settled_before"),
            (F.count_if(is_late) + previous.late_rows).alias("late_rows"),
            (
                F.count_if(~is_late & is_behind_watermark) + previous.overtaken_rows
            ).alias("overtaken_rows"),
        ).filter(~is_late & ~is_behind_watermark)
        buffer_table = self._slot(batch_id)
        readings_df = tracked_readings(on_time_df).union(self._carried(previous))
        readings_df.write.mode("overwrite").parquet(buffer_table.path)

        current = StreamProgress(batch_id, **observation.get)
        if out_of_order_count := current.overtaken_rows - previous.overtaken_rows:
            self.overtaken.replace_partition(
                batch_id, batch_df.filter(~is_late & is_behind_watermark)
            )
            log.warning(
                "%d timely rows came out of order; see %s",
                out_of_order_count,
                self.overtaken.path,
            )
        finalized_df = buffer_table.read().filter(
            F.col("publish_time") < current.frontier
        )
        self.output.replace_partition(
            batch_id, self.conclude(finalized_df, previous.frontier)
        )
        self._record(current)
        log.info(
            "Batch %d done; %d late rows left out so far", batch_id, current.late_rows
        )

    def _carried(self, progress: StreamProgress) -> DataFrame:
        buffered_df = self._slot(progress.batch_id).read()
        is_finalized = F.col("publish_time") < progress.frontier
        return buffered_df.filter(~is_finalized).unionByName(
            self.remember(buffered_df.filter(is_finalized))
        )

    def _slot(self, batch_id: int) -> Table:
        return self._table(f"held/{batch_id % 2}", Layout(READING_FIELDS))

    def _note(self, name: int | str) -> str:
        return f"{self.folder}/held/{name}.progress"

    def _record(self, progress: StreamProgress) -> None:
        """Checkpoint progress, keeping the previous checkpoint in case the write is interrupted."""
        name = "finished" if progress.finished else progress.batch_id % 2
        paths.write_note(self.spark, self._note(name), asdict(progress))
