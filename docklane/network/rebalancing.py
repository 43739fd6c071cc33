"""Plan nightly van moves that offset each station's net bike flow for the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import LOCAL_ZONE
from docklane.functions.geo import distance_m, is_placeholder_position
from docklane.models.status import LATENESS_THRESHOLD
from docklane.models.trips import explode_trip_events
from docklane.operators.matching import match_nearest_first
from docklane.operators.rows import max_row_per_key

VAN_CAPACITY = 20


def _end_of_day_inventory(readings: DataFrame, time_zone: str) -> DataFrame:
    """Return the last reading per feed station and local day, unless it is stale by midnight."""
    local_ts = F.from_utc_timestamp("publish_time", time_zone)
    closing_readings = readings.filter(
        F.to_date(local_ts + LATENESS_THRESHOLD) > F.to_date(local_ts)
    ).withColumns(
        {"feed_station_id": F.col("station_id"), "activity_date": F.to_date(local_ts)}
    )
    order_cols = ["publish_time", "num_bikes_available", "num_docks_available"]
    return max_row_per_key(
        closing_readings, ["feed_station_id", "activity_date"], order_cols
    )


def nightly_needs(
    trips: DataFrame,
    stations: DataFrame,
    station_mapping: DataFrame,
    readings: DataFrame,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute each station's daily bike surplus (``spare``) and deficit (``need``).

    Trip station ids that map to the same feed station are merged under the minimum id. Surplus is
    capped at the bikes available at midnight, and deficit at the docks available. Without a
    reading the cap is the station capacity; if that is also unknown, no cap applies.
    """
    feed_stations = station_mapping.groupBy("feed_station_id").agg(
        F.min("station_id").alias("main_id"), F.max("capacity").alias("capacity")
    )
    daily_net_flow = (
        explode_trip_events(trips)
        .groupBy("station_id", F.to_date("seen_at").alias("activity_date"))
        .agg(F.sum(F.when(F.col("is_departure"), -1).otherwise(1)).alias("gained"))
        .join(
            station_mapping.drop("capacity").join(feed_stations, "feed_station_id"),
            "station_id",
            "left",
        )
        .groupBy(
            F.coalesce("main_id", "station_id").alias("station_id"),
            "feed_station_id",
            "capacity",
            "activity_date",
        )
        .agg(F.sum("gained").alias("gained"))
    )

    def clamp_to_available(bikes: Column, available_col: str) -> Column:
        limit = F.coalesce(
            available_col, F.when(F.col("capacity") > 0, F.col("capacity"))
        )
        return F.greatest(F.least(bikes, limit), F.lit(0))

    return (
        daily_net_flow.join(
            stations.filter(~is_placeholder_position(F.col("lat"), F.col("lon"))),
            "station_id",
        )
        .join(
            _end_of_day_inventory(readings, time_zone),
            ["feed_station_id", "activity_date"],
            "left",
        )
        .select(
            "activity_date",
            F.col("station_city").alias("city"),
            "station_id",
            "lat",
            "lon",
            clamp_to_available(F.col("gained"), "num_bikes_available").alias("spare"),
            clamp_to_available(-F.col("gained"), "num_docks_available").alias("need"),
        )
    )


def plan_moves(imbalances: DataFrame, van_capacity: int = VAN_CAPACITY) -> DataFrame:
    """Match surplus stations to deficit stations per night and city, nearest first.

    The number of bikes moved in a city is the smaller of its total surplus and total deficit.
    """
    stops = imbalances.select(
        F.col("activity_date").alias("night_of"),
        "city",
        F.struct("station_id", "lat", "lon").alias("stop"),
        (F.col("spare") - F.col("need")).alias("surplus"),
    )
    distance = distance_m(
        *map(F.col, ["giver.lat", "giver.lon", "taker.lat", "taker.lon"])
    )
    return match_nearest_first(stops, ["night_of", "city"]).select(
        "night_of",
        "city",
        F.col("giver.station_id").alias("from_station_id"),
        F.col("taker.station_id").alias("to_station_id"),
        F.col("amount").alias("bikes"),
        F.round(distance).cast("long").alias("distance_m"),
        F.ceil(F.col("amount") / van_capacity).alias("van_loads"),
    )
