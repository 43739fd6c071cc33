"""Ingestion jobs that run on the raw tables in ``data_dir`` against an empty warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.plans import loads
from docklane.sources.archives import FIRST_MONTH, LAST_MONTH, land_archives
from docklane.sources.raw import read_raw
from docklane.sources.trip_files import restore_files
from docklane.storage.scratch import new_folder
from docklane.storage.warehouse import Warehouse


def ingest_trip_archives(
    spark: SparkSession,
    data_dir: str,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH,
    landing_dir: str | None = None,
) -> DataFrame:
    """Extract the monthly archives into each city's landing folder and list their CSV members."""
    archives = read_raw(spark, data_dir, "trip_archives")
    landing_dir = landing_dir or Warehouse.fresh(spark).landing_dir
    return land_archives(archives, landing_dir, first_month, last_month).members


def archive_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archives and report the outcome for each, ordered by archive key."""
    archives = read_raw(spark, data_dir, "trip_archives")
    landing_result = land_archives(archives, Warehouse.fresh(spark).landing_dir)
    return landing_result.by_archive(archives).orderBy("archive_key")


def load_trip_files(
    spark: SparkSession, data_dir: str, input_path: str | None = None
) -> DataFrame:
    """Load trip CSV files with any header layout into the clean trip table.

    If ``input_path`` is omitted, first restore the ``trip_files`` table to the landing folder.
    """
    warehouse = Warehouse.fresh(spark)
    if input_path is None:
        restore_files(read_raw(spark, data_dir, "trip_files"), warehouse.landing_dir)
    return loads.load_trip_files(warehouse, input_path).drop("ingest_ts")


def publish_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split status feed responses into one JSON message per station and write them out."""
    responses = read_raw(spark, data_dir, "status_feeds")
    messages = loads.publish_status_messages(responses, new_folder(spark, "published"))
    return messages.drop("publish_time")


def load_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stations from each feed's latest valid response."""
    warehouse = Warehouse.fresh(spark)
    loads.load_station_info(warehouse, read_raw(spark, data_dir, "station_feeds"))
    return warehouse.station_info.read()


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather responses as typed hourly rows."""
    warehouse = Warehouse.fresh(spark)
    loads.load_weather(warehouse, read_raw(spark, data_dir, "weather_payloads"))
    return warehouse.weather.read()
