"""Hourly station activity and the two marts built from it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import hour_start, is_in_dates, is_weekend
from docklane.functions.numbers import divide_round_half_up, sum_where
from docklane.models.trips import (
    DEFAULT_RULES,
    TripRules,
    duration_centiminutes,
    stage_trips,
    explode_trip_events,
)
from docklane.models.weather import MEASURES

GRAIN = ("city", "station_id", "activity_hour")
ACTIVITY = (
    "departures",
    "arrivals",
    "avg_departure_duration_min",
    "member_departures",
    "casual_departures",
)

_STATION_HOUR_COLUMNS = (
    "city",
    "station_id",
    "station_name",
    "lat",
    "lon",
    "activity_hour",
    "activity_date",
)
_CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "is_weekend")


def trips_hourly(staged_trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per city, station and hour.

    Departures also get a mean duration and counts by rider type. Durations are summed as integer
    hundredths of a minute, so the mean does not depend on how the rows are partitioned.
    """
    with_duration = staged_trips.withColumn("centiminutes", duration_centiminutes())
    is_departure = F.col("is_departure")
    is_member = F.col("is_member")
    totals = (
        explode_trip_events(with_duration, "city", "centiminutes", "is_member")
        .groupBy("city", "station_id", hour_start("seen_at").alias("activity_hour"))
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(~is_departure).alias("arrivals"),
            sum_where(is_departure, F.col("centiminutes")).alias("centiminutes"),
            F.count_if(is_departure & is_member).alias("member_departures"),
            F.count_if(is_departure & ~is_member).alias("casual_departures"),
        )
    )
    departures = F.col("departures")
    avg_duration = F.when(
        departures > 0, divide_round_half_up(F.col("centiminutes"), departures) / 100
    )
    return totals.withColumns(
        {
            "activity_date": F.to_date("activity_hour"),
            "avg_departure_duration_min": avg_duration,
        }
    ).select(*GRAIN, "activity_date", *ACTIVITY)


def hourly_activity_for_days(
    trips: DataFrame, days: Collection[date], rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute hourly activity for ``days``, reading only the clean trips that can overlap them."""
    start_dates = {
        day - timedelta(days=lag) for day in days for lag in range(rules.reach_days + 1)
    }
    staged_trips = stage_trips(trips.filter(is_in_dates("start_date", start_dates)))
    return trips_hourly(staged_trips).filter(is_in_dates("activity_date", days))


def with_calendar(hourly: DataFrame) -> DataFrame:
    """Add hour of day, day of week (1 for Sunday) and a weekend flag from ``activity_hour``."""
    return hourly.withColumns(
        {
            "hour_of_day": F.hour("activity_hour"),
            "day_of_week": F.dayofweek("activity_hour"),
            "is_weekend": is_weekend("activity_hour"),
        }
    )


def station_hourly(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Enrich hourly activity with calendar columns and, if known, station name and coordinates."""
    joined = with_calendar(hourly).join(stations, "station_id", "left")
    return joined.select(*_STATION_HOUR_COLUMNS, *ACTIVITY, *_CALENDAR_COLUMNS)


def demand_weather(station_hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the station mart to ``hourly_weather``, keeping hours without weather data."""
    joined = station_hours.join(weather, ["city", "activity_hour"], "left")
    return joined.select(
        *_STATION_HOUR_COLUMNS, *_CALENDAR_COLUMNS, *ACTIVITY, *MEASURES
    )
