"""Streaming jobs that maintain tables of typed station readings without dropping late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklane.models.status import stage_station_status
from docklane.sources.feeds import split_status_feeds
from docklane.storage.scratch import Scratch
from docklane.storage.table import Layout
from docklane.storage.upsert import upsert
from docklane.storage.warehouse import COUNT_FIELDS, READING_FIELDS
from docklane.streaming.job import StreamJob

_TYPED_FIELDS = f"""
    station_id string, {COUNT_FIELDS}, is_installed int, is_renting int, is_returning int,
    last_reported bigint"""


def _message_log_layout(fields: str) -> Layout:
    return Layout(
        f"message_id bigint, {fields}, publish_time timestamp,"
        " data_hash binary, publish_date date, batch_id bigint",
        partition_by=("publish_date", "batch_id"),
    )


_FEED_READINGS_LAYOUT = Layout(
    f"fetch_id bigint, item_no int, {_TYPED_FIELDS}, feed_last_updated bigint,"
    " publish_time timestamp"
)
_TYPED_MESSAGES_LAYOUT = _message_log_layout(
    f"{_TYPED_FIELDS}, fetch_ingest_ts_raw string"
)
_REJECTS_LAYOUT = _message_log_layout("data string")
_LATEST_LAYOUT = Layout(f"{READING_FIELDS}, is_installed int, last_reported bigint")


class FeedMessageStream(StreamJob):
    """Splits status feed responses into messages and appends them as typed readings."""

    source = "status_feeds"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.readings = self._table("readings", _FEED_READINGS_LAYOUT)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        messages_df = split_status_feeds(stream)
        parsed_df = stage_station_status(
            messages_df, "fetch_id", "item_no", "feed_last_updated"
        )
        sink = parsed_df.select(*self.readings.columns).writeStream.format("parquet")
        return sink.option("path", self.readings.path)

    def result(self) -> DataFrame:
        return self.readings.read()


class StatusParseStream(StreamJob):
    """Parses and deduplicates status messages, storing those without a station ID as raw rejects.

    Messages can be redelivered at any time, so streaming deduplication would need unbounded state.
    A redelivery keeps its publish time, so it is checked against that date's stored rows instead.
    """

    source = "status_messages"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.typed = self._table("typed", _TYPED_MESSAGES_LAYOUT)
        self.rejects = self._table("rejects", _REJECTS_LAYOUT)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        data_hash = F.unhex(F.coalesce(F.sha2("data", 256), F.lit(""))).alias(
            "data_hash"
        )
        parsed_df = stage_station_status(
            stream, "message_id", "data", data_hash
        ).withColumns(
            {
                "data": F.when(F.isnull("station_id"), F.col("data")),
                "publish_date": F.to_date("publish_time"),
            }
        )
        return parsed_df.writeStream.foreachBatch(self._append_new)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["message_id", "publish_time", "data_hash"]
        has_station = F.isnotnull("station_id")
        with Scratch(self.spark, "status-batch") as scratch:
            batch_df, metrics = scratch.keep_measured(
                batch_df,
                days=F.collect_set("publish_date"),
                earliest=F.min(F.unix_micros("publish_time")),
            )
            in_dedup_range = (F.col("batch_id") < batch_id) & (
                F.col("publish_time")
                >= F.timestamp_micros(F.lit(metrics["earliest"] or 0))
            )
            for table, condition in (
                (self.typed, has_station),
                (self.rejects, ~has_station),
            ):
                existing_df = table.read(metrics["days"]).filter(in_dedup_range)
                new_df = (
                    batch_df.filter(condition)
                    .join(existing_df, dedup_keys, "left_anti")
                    .distinct()
                )
                table.replace_partitions(new_df.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.typed.read().drop("data_hash", "publish_date", "batch_id")


class StationLatestStream(StreamJob):
    """Upserts the latest reading per station; an older reading never overwrites a newer one."""

    source = "status_messages"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.latest = self._table("latest", _LATEST_LAYOUT)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings_df = stage_station_status(stream).filter(F.isnotnull("station_id"))
        return readings_df.writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        key, *order_columns = self.latest.columns
        upsert(self.latest, batch_df, [key], [F.desc(name) for name in order_columns])

    def result(self) -> DataFrame:
        return self.latest.read()
