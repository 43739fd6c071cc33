"""Report entry points. ``source`` is either a directory of raw tables or ``StoredViews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.analytics import (
    availability,
    demand,
    docks,
    ridership,
    sketches,
    stations,
)
from docklane.functions.clock import LOCAL_ZONE
from docklane.models.stations import feed_stations
from docklane.models.trips import service_dates
from docklane.models.views import Source, resolve_views


def station_info_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return one validity interval per version of each feed station (SCD Type 2)."""
    return stations.info_history(resolve_views(spark, source).raw("station_feeds"))


def station_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every name recorded for each trip station."""
    views = resolve_views(spark, source)
    return stations.name_history(views.trips, views.trip_stations)


def station_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Match trip stations to feed stations by location and add their capacity."""
    views = resolve_views(spark, source)
    return stations.build_crosswalk(views.trip_stations, views.stage_station_info)


def status_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return contiguous status intervals per station for point-in-time lookups."""
    return availability.build_status_intervals(
        resolve_views(spark, source).tracked_readings
    )


def station_hourly_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time-weighted bike count and time spent empty or full per station and hour."""
    return availability.hourly_availability(resolve_views(spark, source).readings)


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals when a station had no bikes or no free docks."""
    return availability.stockout_episodes(resolve_views(spark, source).readings)


def hourly_fleet_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return a snapshot of each city's docked fleet at the top of every hour."""
    views = resolve_views(spark, source)
    station_dim = feed_stations(views.stage_station_info)
    return availability.fleet_snapshots(views.tracked_readings, station_dim)


def trips_with_dock_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return trips with the status of their start station as of departure."""
    views = resolve_views(spark, source, keep_trips=True)
    crosswalk = stations.feed_links(views.trip_stations, views.stage_station_info)
    return docks.trips_with_dock_state(views.trips, views.readings, crosswalk)


def inferred_rebalancing(spark: SparkSession, source: Source) -> DataFrame:
    """Infer staff rebalancing from changes in a station's bike count that trips do not explain."""
    views = resolve_views(spark, source, keep_trips=True)
    crosswalk = stations.feed_links(views.trip_stations, views.stage_station_info)
    return docks.inferred_rebalancing(views.trips, views.readings, crosswalk)


def route_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly origin-destination table."""
    views = resolve_views(spark, source)
    return ridership.route_flows(views.stage_trips, views.trip_stations)


def top_stations_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's ten busiest stations per month, with their previous month's rank."""
    views = resolve_views(spark, source, keep_trips=True)
    return ridership.top_stations(views.trips, views.trip_stations)


def station_weekly_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's mean departures and arrivals by day of week and hour."""
    views = resolve_views(spark, source)
    return ridership.weekly_profile(views.trips_hourly, service_dates(views.trips))


def ridership_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate trips by city, month, rider type and bike type, with subtotals."""
    return ridership.rollup(resolve_views(spark, source).stage_trips)


def daily_demand_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily departures per city with rolling totals and year-over-year growth."""
    return ridership.daily_trend(resolve_views(spark, source).trips)


def station_daily_imbalance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net flow and the inventory required at midnight per station and day."""
    return ridership.daily_imbalance(resolve_views(spark, source).trips)


def peak_bikes_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrent trips per city and day, for fleet sizing."""
    return ridership.peak_concurrent_trips(resolve_views(spark, source).trips)


def demand_weather_local_time(
    spark: SparkSession, source: Source, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Join demand to weather after converting the weather from UTC to the trips' time zone."""
    views = resolve_views(spark, source)
    return demand.join_local_weather(views.trips_hourly, views.weather, zone)


def demand_by_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate hourly city demand by temperature band and weather condition."""
    views = resolve_views(spark, source)
    return demand.aggregate_demand_by_weather(
        views.stage_trips, views.weather, service_dates(views.trips)
    )


def demand_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find outliers in daily station demand, which can signal events, closures or missing data."""
    return demand.detect_demand_anomalies(resolve_views(spark, source).trips)


def demand_lag_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the forecasting feature table with zero-filled idle hours, demand lags and weather."""
    views = resolve_views(spark, source)
    return demand.build_lag_features(
        views.trips_hourly, views.weather, service_dates(views.trips)
    )


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate trip duration percentiles per city, month and rider type."""
    return sketches.duration_quantiles(resolve_views(spark, source).stage_trips)


def approx_distinct_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct routes per city, daily and over a rolling 28-day window."""
    return sketches.distinct_routes(resolve_views(spark, source).trips)


def approx_heavy_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's heavy-hitter routes with estimated trip counts."""
    return sketches.heavy_routes(resolve_views(spark, source).trips)
