"""Match trips to dock status readings by station and time.

Trips use local time and their own station ids; readings use UTC and feed station ids.
``crosswalk`` maps between the two sets of ids, and ``zone`` is the trips' time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from docklane.functions.clock import LOCAL_ZONE
from docklane.models.status import LATENESS_THRESHOLD
from docklane.models.trips import DEFAULT_RULES, explode_trip_events
from docklane.operators.rows import union_all
from docklane.operators.timeline import (
    join_as_of,
    cumulative_window,
    apply_bounded_window,
)
from docklane.storage.scratch import materialize_with_metrics

MIN_REBALANCE_BIKES = 5

# Covers any time zone offset plus the age of a reading.
_CLOCK_MARGIN_DAYS = 2


def _prune_to_overlapping_dates(
    trips: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter trips to the readings' date range and materialize the readings to parse them once.

    Trips span years and readings only days, so this prunes most of the trip table.
    """
    publish_date = F.to_date("publish_time")
    readings, bounds = materialize_with_metrics(
        readings,
        "readings",
        first=F.date_sub(
            F.min(publish_date), _CLOCK_MARGIN_DAYS + DEFAULT_RULES.reach_days
        ),
        last=F.date_add(F.max(publish_date), _CLOCK_MARGIN_DAYS),
    )
    return (
        trips.filter(F.col("start_date").between(bounds["first"], bounds["last"])),
        readings,
    )


def trips_with_dock_state(
    trips: DataFrame,
    readings: DataFrame,
    crosswalk: DataFrame,
    zone: str = LOCAL_ZONE,
    max_age: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """As-of join trips to their start station's latest fresh reading, dropping unmatched trips."""
    status_cols = [
        "publish_time",
        "num_bikes_available",
        "num_ebikes_available",
        "is_renting",
    ]
    trips, statuses = _prune_to_overlapping_dates(
        trips,
        readings.select(F.col("station_id").alias("feed_station_id"), *status_cols),
    )
    departures = trips.join(
        crosswalk, F.col("start_station_id") == F.col("station_id")
    ).select(
        "ride_id",
        "rideable_type",
        "feed_station_id",
        F.to_utc_timestamp("started_at", zone).alias("started_utc"),
    )
    matched = join_as_of(
        departures,
        statuses,
        ["feed_station_id"],
        "started_utc",
        "publish_time",
        max_age,
    )
    return matched.select(*departures.columns, *status_cols)


def inferred_rebalancing(
    trips: DataFrame,
    readings: DataFrame,
    crosswalk: DataFrame,
    zone: str = LOCAL_ZONE,
    max_age: timedelta = LATENESS_THRESHOLD,
    min_bikes: int = MIN_REBALANCE_BIKES,
) -> DataFrame:
    """Find bike count changes not explained by trips between readings at most ``max_age`` apart.

    Trip events and readings are unioned into one timeline. Differencing the running trip counts
    at consecutive readings gives the number of trips between them without a range join.
    """
    bike_counts = readings.filter(F.isnotnull("num_bikes_available")).select(
        F.col("station_id").alias("feed_station_id"),
        "publish_time",
        F.col("num_bikes_available").alias("bikes"),
    )
    trips, bike_counts = _prune_to_overlapping_dates(trips, bike_counts)
    trip_counts = (
        explode_trip_events(trips)
        .join(crosswalk, "station_id")
        .groupBy(
            "feed_station_id", F.to_utc_timestamp("seen_at", zone).alias("publish_time")
        )
        .agg(
            F.count_if("is_departure").alias("left"),
            F.count_if(~F.col("is_departure")).alias("came"),
        )
    )
    timeline = union_all(
        [bike_counts.join(crosswalk, "feed_station_id", "left_semi"), trip_counts]
    )

    def add_deltas(df: DataFrame, window: WindowSpec) -> DataFrame:
        def diff_from_previous(name: str) -> Column:
            return F.col(name) - F.lag(name).over(window)

        return (
            df.fillna(0, ["left", "came"])
            .withColumns(
                {
                    name: F.sum(name).over(cumulative_window(window))
                    for name in ("left", "came")
                }
            )
            .filter(F.isnotnull("bikes"))
            .withColumns(
                {
                    "from_time": F.lag("publish_time").over(window),
                    "bike_change": diff_from_previous("bikes"),
                    "departures": diff_from_previous("left"),
                    "arrivals": diff_from_previous("came"),
                }
            )
        )

    # Trip rows have a null bike count, so they sort before a reading with the same timestamp.
    order_cols = ["publish_time", "bikes"]
    return (
        apply_bounded_window(
            timeline, ["feed_station_id"], order_cols, add_deltas, before=max_age
        )
        .filter(F.col("from_time") >= F.col("publish_time") - max_age)
        .select(
            "feed_station_id",
            "from_time",
            F.col("publish_time").alias("to_time"),
            "bike_change",
            "departures",
            "arrivals",
            F.expr("bike_change + departures - arrivals as unexplained"),
        )
        .filter(F.abs("unexplained") >= min_bikes)
    )
