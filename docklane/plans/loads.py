"""Raw layer ingestion jobs. Each job fully overwrites its output, so reruns add no duplicates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docklane.models.trips import DEFAULT_RULES, TripRules, clean_trips, sifted_trips
from docklane.sources import feeds
from docklane.sources.trip_files import read_trip_files
from docklane.sources.weather import weather_rows
from docklane.storage.scratch import Scratch, materialize_with_metrics
from docklane.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_trips_with_ingest_ts(
    raw_trips: DataFrame, rules: TripRules = DEFAULT_RULES, read_once: bool = False
) -> DataFrame:
    """Clean ``raw_trips`` and add the same ingestion timestamp to every row.

    Set ``read_once`` when rescanning the source costs more than a shuffle, as with CSV files.
    """
    clean_fn = clean_trips if read_once else sifted_trips
    return clean_fn(raw_trips, rules).withColumn("ingest_ts", F.current_timestamp())


def load_trips(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    read_once: bool = False,
) -> DataFrame:
    """Overwrite the trip table with the output of ``clean_trips_with_ingest_ts``."""
    return warehouse.trips.replace(
        clean_trips_with_ingest_ts(raw_trips, rules, read_once)
    ).read()


def load_trip_files(
    warehouse: Warehouse,
    input_path: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the trip table from CSV files in ``input_path`` (default: landing directory)."""
    raw_trips = read_trip_files(warehouse.spark, input_path or warehouse.landing_dir)
    return load_trips(warehouse, raw_trips, rules, read_once=True)


def load_station_info(warehouse: Warehouse, responses: DataFrame) -> int:
    """Overwrite the station table with each feed's latest snapshot and return the row count."""
    observation = Observation()
    stations = feeds.current_station_info(responses)
    warehouse.station_info.replace(
        stations.observe(observation, F.count("*").alias("stations"))
    )
    log.info(
        "Loaded %d stations into %s",
        observation.get["stations"],
        warehouse.station_info.path,
    )
    return observation.get["stations"]


def load_weather(warehouse: Warehouse, responses: DataFrame) -> dict[str, int]:
    """Overwrite the weather table from ``responses`` and return the row count per city."""
    weather = warehouse.weather.replace(weather_rows(responses)).read()
    city_counts = dict(sorted(weather.groupBy("city").count().collect()))
    log.info(
        "Loaded %d weather rows, by city: %s", sum(city_counts.values()), city_counts
    )
    return city_counts


def publish_status_messages(responses: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON line per station to ``<output_dir>/messages`` and return the messages.

    Also write one record per response to ``<output_dir>/fetches``, with its message count and
    whether it was usable.
    """
    fetch_observation = Observation()
    with Scratch(responses.sparkSession, "envelopes") as scratch:
        envelopes = scratch.keep(feeds.parse_envelopes(responses))
        messages, metrics = materialize_with_metrics(
            feeds.status_messages(envelopes), "status-messages", messages=F.count("*")
        )
        messages.select("data").write.mode("overwrite").text(f"{output_dir}/messages")
        unusable_count = F.count_if(~F.col("usable")).alias("unusable")
        report = feeds.fetch_report(envelopes).observe(
            fetch_observation, unusable_count
        )
        report.write.mode("overwrite").json(f"{output_dir}/fetches")
    log.info(
        "Published %d messages to %s; %d responses were unusable",
        metrics["messages"],
        output_dir,
        fetch_observation.get["unusable"],
    )
    return messages
