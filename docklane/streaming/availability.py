"""Bike availability per city in 15-minute windows, updated from the status stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docklane.functions.clock import period_number, period_start
from docklane.models.stations import join_feed_stations
from docklane.models.status import arrived_late, stage_station_status
from docklane.storage.scratch import Scratch
from docklane.storage.table import Layout
from docklane.streaming.job import StreamJob

WINDOW = timedelta(minutes=15)

_READINGS_LAYOUT = Layout(
    "station_id string, publish_time timestamp, num_bikes_available bigint,"
    " window_start timestamp, window_date date",
    partition_by=("window_date",),
    cluster_by=("window_start",),
)
_WINDOWS_LAYOUT = Layout(
    "city string, window_start timestamp, readings bigint, stations bigint,"
    " empty_readings bigint, avg_fill double, window_date date",
    partition_by=("window_date",),
)


def aggregate_city_windows(readings_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by city and window.

    Pre-aggregates by station and window so that hot station keys do not skew the join.
    """
    bikes = F.col("num_bikes_available")
    has_docks = F.col("capacity") > 0
    station_windows_df = readings_df.groupBy(
        "station_id", "window_start", "window_date"
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(bikes == 0).alias("empty_readings"),
        F.sum(bikes.cast("double")).alias("bikes"),
    )
    fill_ratio_sum = F.sum(F.when(has_docks, F.col("bikes") / F.col("capacity")))
    return (
        join_feed_stations(station_windows_df, stations)
        .groupBy("city", "window_start", "window_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("stations"),
            F.sum("empty_readings").alias("empty_readings"),
            (fill_ratio_sum / F.sum(F.when(has_docks, F.col("readings")))).alias(
                "avg_fill"
            ),
        )
    )


class CityAvailability(StreamJob):
    """Stores deduplicated on-time readings and recomputes every window a batch affects.

    Windows are never closed, so batch boundaries do not matter and the current window is visible.
    ``stations`` is called per batch to get each feed station's ``city`` and ``capacity``.
    """

    source = "status_messages"

    def __init__(
        self, spark: SparkSession, job_dir: str, stations: Callable[[], DataFrame]
    ):
        super().__init__(spark, job_dir)
        self.readings = self._table("readings", _READINGS_LAYOUT)
        self.windows = self._table("windows", _WINDOWS_LAYOUT)
        self._stations = stations

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        readings_df = (
            stage_station_status(stream.filter(~arrived_late()))
            .dropna(subset=["station_id", "num_bikes_available"])
            .withColumn(
                "window_start",
                period_start(period_number("publish_time", WINDOW), WINDOW),
            )
            .withColumn("window_date", F.to_date("window_start"))
        )
        return readings_df.select(*self.readings.columns).writeStream.foreachBatch(
            self._apply
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(self.spark, "readings") as scratch:
            batch_df, metrics = scratch.keep_measured(
                batch_df,
                days=F.collect_set("window_date"),
                earliest=F.min(F.unix_micros("window_start")),
            )
            if not (days := metrics["days"]):
                return
            is_recent = F.col("window_start") >= F.timestamp_micros(
                F.lit(metrics["earliest"])
            )
            existing_df = self.readings.read(days).filter(is_recent)
            self.readings.append(batch_df.distinct().subtract(existing_df))

            affected_windows_df = batch_df.select("window_start").distinct()
            recent_df = self.readings.read(days).filter(is_recent)
            recomputed_df = aggregate_city_windows(
                recent_df.join(affected_windows_df, "window_start", "semi"),
                self._stations(),
            )
            unchanged_df = self.windows.read(days).join(
                affected_windows_df, "window_start", "anti"
            )
            self.windows.rewrite(unchanged_df.unionByName(recomputed_df), days)

    def result(self) -> DataFrame:
        return self.windows.read().drop("window_date")
