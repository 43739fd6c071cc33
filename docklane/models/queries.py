"""Standalone queries that build each model from the raw tables in ``data_dir``.

Staging models are views. The others are written to an empty warehouse and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.models.expectations import CHECKS
from docklane.models.views import Views
from docklane.operators.checks import enforce_checks
from docklane.plans.build import build_demand_mart
from docklane.plans.loads import load_trips
from docklane.sources.raw import read_raw
from docklane.storage.warehouse import Warehouse


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate, deduplicate and filter raw trip records into the trip table."""
    raw_trips = read_raw(spark, data_dir, "raw_trips")
    return load_trips(Warehouse.fresh(spark), raw_trips).drop("ingest_ts")


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with duration in minutes, start hour, weekday, weekend and member flags."""
    return Views(spark, data_dir).stage_trips


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored weather with a parsed hour and units in the column names."""
    return Views(spark, data_dir).stage_weather


def stage_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status messages parsed into typed counts and flags."""
    return Views(spark, data_dir).stage_station_status


def stage_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's current stations, each with a city derived from its coordinates."""
    return Views(spark, data_dir).stage_station_info


def trip_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from trips, with the latest name and coordinates for each id."""
    return (
        Warehouse.fresh(spark)
        .trip_stations.replace(Views(spark, data_dir).trip_stations)
        .read()
    )


def station_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the status stream to each station's first reading and subsequent changes."""
    changes = Views(spark, data_dir).station_status_changes
    return Warehouse.fresh(spark).status_changes.replace(changes).read()


def trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per city, station and hour."""
    return (
        Warehouse.fresh(spark)
        .trips_hourly.replace(Views(spark, data_dir).trips_hourly)
        .read()
    )


def mart_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard mart: hourly activity with station name, location and calendar columns."""
    mart = enforce_checks(
        Views(spark, data_dir).mart_station_hourly, CHECKS["mart_station_hourly"]
    )
    return Warehouse.fresh(spark).station_hourly.replace(mart).read()


def mart_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main output: hourly station demand joined with hourly weather."""
    views = Views(spark, data_dir)
    return build_demand_mart(Warehouse.fresh(spark), views.trips, views.stage_weather)
