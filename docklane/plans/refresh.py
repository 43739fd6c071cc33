"""Daily incremental refresh: overwrite only the recent date partitions of the hourly tables.

A table that was never fully built gets a full load. Partitions with no new rows keep their
existing data. Refreshed partitions are computed only from the trips, so an interrupted refresh is
safe to rerun.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import is_in_dates
from docklane.models import activity
from docklane.models.stations import trip_stations
from docklane.models.trips import DEFAULT_RULES, TripRules, stage_trips
from docklane.models.weather import hourly_weather
from docklane.storage.table import Table
from docklane.storage.warehouse import Warehouse

LOOKBACK_DAYS = 3


def hourly_activity_since(
    trips: DataFrame, first_day: date, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute hourly activity from ``first_day`` onwards.

    The read window is extended back by the maximum trip duration to include trips that start
    before ``first_day`` and arrive on it.
    """
    recent_trips = trips.filter(
        F.col("start_date") >= first_day - timedelta(days=rules.reach_days)
    )
    return activity.trips_hourly(stage_trips(recent_trips)).filter(
        F.col("activity_date") >= first_day
    )


def refresh_trips_hourly(
    warehouse: Warehouse,
    trips: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    rules: TripRules = DEFAULT_RULES,
) -> Column:
    """Refresh hourly activity from clean trips and return a predicate for the refreshed days."""
    table = warehouse.trips_hourly
    first_day = as_of - timedelta(days=lookback_days)
    if not table.is_built():
        table.replace(activity.trips_hourly(stage_trips(trips)))
        return F.col("activity_date") >= first_day
    refreshed_days = table.replace_partitions(
        hourly_activity_since(trips, first_day, rules)
    )
    return is_in_dates("activity_date", refreshed_days)


def _refresh_mart(table: Table, df: DataFrame, partition_filter: Column) -> None:
    if table.is_built():
        table.replace_partitions(df.filter(partition_filter))
    else:
        table.replace(df)


def refresh_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    staged_weather: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    rules: TripRules = DEFAULT_RULES,
) -> None:
    """Rebuild the station dimension, then refresh the same days in all three hourly tables."""
    station_dim = warehouse.trip_stations.replace(trip_stations(trips)).read()
    partition_filter = refresh_trips_hourly(
        warehouse, trips, as_of, lookback_days, rules
    )
    station_activity = activity.station_hourly(
        warehouse.trips_hourly.read(), station_dim
    )
    _refresh_mart(warehouse.station_hourly, station_activity, partition_filter)
    demand = activity.demand_weather(station_activity, hourly_weather(staged_weather))
    _refresh_mart(warehouse.demand_weather, demand, partition_filter)
