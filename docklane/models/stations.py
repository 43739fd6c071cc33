"""Station dimensions derived from trips and from the feed. The two sources use different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.geo import city_of_position
from docklane.models.trips import explode_trip_events
from docklane.operators.rows import max_row_per_key
from docklane.sources.feeds import STATION_DETAILS


def trip_stations(trips: DataFrame) -> DataFrame:
    """Return each station's latest name and location, ignoring trip events without coordinates."""
    events = explode_trip_events(trips).filter("lat is not null and lon is not null")
    latest_events = max_row_per_key(
        events, ["station_id"], ["seen_at", "station_name", "lat", "lon"]
    )
    return latest_events.drop("seen_at").withColumn(
        "station_city", city_of_position(F.col("lat"), F.col("lon"))
    )


def stage_station_info(station_info: DataFrame) -> DataFrame:
    """Derive each feed station's city from its coordinates, since region ids don't identify it."""
    city = city_of_position(F.col("lat"), F.col("lon")).alias("city")
    return station_info.select("station_id", *STATION_DETAILS, city, "ingest_ts")


def feed_stations(staged_info: DataFrame) -> DataFrame:
    """Return one row per station id, with its minimum ``city`` and maximum ``capacity``."""
    return (
        staged_info.filter(F.isnotnull("station_id"))
        .groupBy("station_id")
        .agg(F.min("city").alias("city"), F.max("capacity").alias("capacity"))
    )


def join_feed_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join readings to ``feed_stations``; unmatched stations get the city ``unknown``."""
    return readings.join(stations, "station_id", "left").fillna({"city": "unknown"})
