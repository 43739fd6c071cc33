"""Entry points that replay raw tables from ``data_dir`` through streaming jobs in arrival order.

The input is split into ``batches``; the query stops and resumes from its checkpoint between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.models.stations import feed_stations
from docklane.models.views import Views
from docklane.sources.deliveries import split_evenly
from docklane.sources.raw import ARRIVAL_COLUMNS, read_raw
from docklane.storage.scratch import materialize, new_folder
from docklane.streaming.availability import CityAvailability
from docklane.streaming.job import StreamJob
from docklane.streaming.monitors import EmptyAlerts, StationSilences, StatusChanges
from docklane.streaming.readings import (
    FeedMessageStream,
    StationLatestStream,
    StatusParseStream,
)
from docklane.streaming.trips import HourlyTripsStream

BATCHES = 3


def _replay(job: StreamJob, data_dir: str, batches: int) -> DataFrame:
    raw_df = read_raw(job.spark, data_dir, job.source)
    return job.replay(split_evenly(raw_df, ARRIVAL_COLUMNS[job.source], batches))


def stream_feed_messages(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Split status feed responses into messages and append them as typed readings."""
    return _replay(
        FeedMessageStream(spark, new_folder(spark, "feed-messages")), data_dir, batches
    )


def stream_status_parse(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Parse and deduplicate status messages, quarantining those without a station ID."""
    return _replay(
        StatusParseStream(spark, new_folder(spark, "status-parse")), data_dir, batches
    )


def stream_status_changes(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Detect status changes in event-time order from out-of-order messages."""
    return _replay(
        StatusChanges(spark, new_folder(spark, "status-changes")), data_dir, batches
    )


def stream_station_latest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain a table of each station's current state."""
    return _replay(
        StationLatestStream(spark, new_folder(spark, "station-latest")),
        data_dir,
        batches,
    )


def stream_city_availability(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Aggregate bike availability per city in 15-minute windows."""
    stations_df = materialize(
        feed_stations(Views(spark, data_dir).stage_station_info), "stations"
    )
    job = CityAvailability(
        spark, new_folder(spark, "city-availability"), lambda: stations_df
    )
    return _replay(job, data_dir, batches)


def stream_empty_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Emit one alert whenever a station has had no bikes for 30 minutes."""
    return _replay(
        EmptyAlerts(spark, new_folder(spark, "empty-alerts")), data_dir, batches
    )


def stream_station_silences(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Detect stations that stop reporting for more than three polling periods."""
    return _replay(
        StationSilences(spark, new_folder(spark, "silences")), data_dir, batches
    )


def stream_trips_hourly(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Update hourly activity as trips arrive, deduplicating rides across batches."""
    return _replay(
        HourlyTripsStream(spark, new_folder(spark, "trips-hourly")), data_dir, batches
    )
