"""The past of both station lists, and the link between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import period_number
from docklane.models.trips import explode_trip_events
from docklane.operators.rows import first_per_key, stack_rows
from docklane.operators.spatial import join_nearest_within_radius
from docklane.operators.timeline import with_next, with_running_totals
from docklane.sources.feeds import STATION_DETAILS, parse_station_info, usable_envelopes
from docklane.storage.scratch import materialize

MATCH_RADIUS_M = 50.0

_FETCH_BUCKET_SIZE = timedelta(days=1)


def info_history(responses: DataFrame) -> DataFrame:
    """One row per version of each feed station, with the period in which the feed listed it so.

    A listing opens a period at its own response and closes it at the feed's next usable one.
    Where that lists the same details again, closing and opening cancel out, so a plain sum leaves
    exactly the borders of the versions.
    """
    fetch = ["fetched_at", "fetch_id"]
    station = ["feed", "station_id"]
    envelopes = with_next(
        usable_envelopes(responses), ["feed"], fetch, fetch, _FETCH_BUCKET_SIZE
    )
    listings = first_per_key(
        parse_station_info(envelopes).filter(F.isnotnull("station_id")),
        ["fetch_id", "station_id"],
        ["item_no"],
    )
    opening = {**{name: F.col(name) for name in fetch}, "step": F.lit(1)}
    closing = {**{name: F.col(f"next.{name}") for name in fetch}, "step": F.lit(-1)}
    borders = (
        stack_rows(listings, [*station, *STATION_DETAILS], opening, closing)
        .filter(F.isnotnull("fetch_id"))
        .groupBy(*station, *STATION_DETAILS, *fetch)
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    opens = F.col("step") > 0
    day = period_number("fetched_at", _FETCH_BUCKET_SIZE)
    return (
        with_running_totals(
            borders, station, [*fetch, "step"], day, opened=opens.cast("int")
        )
        .groupBy(
            *station,
            F.col("opened_so_far").cast("int").alias("version"),
            *STATION_DETAILS,
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~opens, F.col("fetched_at"))).alias("valid_to"),
        )
    )


def name_history(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Every name that trips give a station, when it was seen, and whether the dimension has it."""
    current = stations.select(
        "station_id", "station_name", F.lit(True).alias("is_current")
    )
    return (
        explode_trip_events(trips)
        .filter(F.isnotnull("station_name"))
        .groupBy("station_id", "station_name")
        .agg(
            F.count("*").alias("sightings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        .join(current, ["station_id", "station_name"], "left")
        .fillna({"is_current": False})
    )


def build_crosswalk(
    stations: DataFrame, staged_info: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Each trip station with the nearest feed station within the radius, and its capacity.

    ``id_in_feed`` watches the assumption behind this: that the two lists share no ids.
    """
    located = staged_info.dropna(subset=["station_id", "lat", "lon"]).select(
        "lat", "lon", F.col("station_id").alias("feed_station_id"), "capacity"
    )
    feed_ids = staged_info.select(
        "station_id", F.lit(True).alias("id_in_feed")
    ).distinct()
    return (
        join_nearest_within_radius(
            stations, located, radius_m, ["feed_station_id", F.desc("capacity")]
        )
        .withColumn("distance_m", F.round("distance_m", 2))
        .select("station_id", "feed_station_id", "capacity", "distance_m")
        .join(feed_ids, "station_id", "left")
        .fillna({"id_in_feed": False})
    )


def feed_links(stations: DataFrame, staged_info: DataFrame) -> DataFrame:
    """The ``crosswalk`` matches, stored so that joins to trips can tell how small they are."""
    matches = build_crosswalk(stations, staged_info).filter(
        F.isnotnull("feed_station_id")
    )
    return materialize(
        matches.select("station_id", "feed_station_id", "capacity"), "feed-links"
    )
