"""Queries that run the models on a ``source``: a directory of raw tables, or ``StoredViews``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docklane.analytics.availability import hourly_availability
from docklane.analytics.stations import feed_links
from docklane.functions.clock import LOCAL_ZONE
from docklane.learning import demand, stations, stockouts, trips
from docklane.models.views import Source, resolve_views
from docklane.models.weather import to_local_time

HOLDOUT_START_DATE = date(2026, 5, 18)


def demand_forecast(
    spark: SparkSession, source: Source, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast two weeks of hourly station departures from history, calendar and weather."""
    views = resolve_views(spark, source)
    return demand.forecast(views.trips_hourly, views.weather, held_out_from)


def lost_demand_estimate(
    spark: SparkSession, source: Source, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the departures lost to stockouts per station and hour."""
    views = resolve_views(spark, source, keep_trips=True)
    return demand.estimate_lost_demand(
        views.trips_hourly,
        to_local_time(views.weather, zone),
        hourly_availability(views.readings),
        feed_links(views.trip_stations, views.stage_station_info),
        zone,
    )


def weather_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effects of temperature, rain and weekends on each station's daily departures."""
    views = resolve_views(spark, source)
    return stations.weather_sensitivity(views.trips, views.weather)


def station_usage_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group stations into four clusters by hourly departure profile."""
    return stations.usage_clusters(resolve_views(spark, source).trips)


def stockout_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that a non-empty station runs out of bikes within 30 minutes."""
    return stockouts.stockout_risk(resolve_views(spark, source).readings)


def trip_duration_model(
    spark: SparkSession, source: Source, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each held-out trip's duration from features known at the start of the trip."""
    staged = resolve_views(spark, source, keep_trips=True).stage_trips
    return trips.predict_durations(staged, held_out_from)


def rider_type_model(
    spark: SparkSession, source: Source, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that the rider is a member, for held-out and unlabelled trips."""
    staged = resolve_views(spark, source, keep_trips=True).stage_trips
    return trips.predict_riders(staged, held_out_from)
