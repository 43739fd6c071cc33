"""Lazy views that wire each model to its inputs. Nothing is computed or stored until used."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docklane.models import activity, stations, status, trips, weather
from docklane.sources.feeds import current_station_info
from docklane.sources.raw import read_raw
from docklane.storage.descriptions import DESCRIPTIONS
from docklane.storage.scratch import materialize
from docklane.storage.warehouse import Warehouse

# The layer of each warehouse model, in dependency order.
LAYERS = {
    "stage_trips": "staging",
    "stage_weather": "staging",
    "stage_station_status": "staging",
    "stage_station_info": "staging",
    "trip_stations": "intermediate",
    "station_status_changes": "intermediate",
    "trips_hourly": "intermediate",
    "mart_station_hourly": "marts",
    "mart_demand_weather": "marts",
}


def view_name(model_name: str, prefix: str = "") -> str:
    """A model's name in SQL, by layer: ``staging_trips``, ``marts_demand_weather`` and so on."""
    base_name = model_name.removeprefix("stage_").removeprefix("mart_")
    return f"{prefix}{LAYERS[model_name]}_{base_name}"


def register_sql_views(models: Mapping[str, DataFrame], prefix: str = "") -> None:
    """Register models as temp views with descriptions; ``prefix`` namespaces each warehouse."""
    for model_name, df in models.items():
        DESCRIPTIONS[model_name].attach(df).createOrReplaceTempView(
            view_name(model_name, prefix)
        )


def read_stored_trips(warehouse: Warehouse) -> DataFrame:
    """Read the loaded and merged trips; merged rows take precedence for the same ``ride_id``."""
    loaded = warehouse.trips.read()
    if not warehouse.merged_trips.is_built():
        return loaded
    merged = warehouse.merged_trips.read().withColumnRenamed("landed_at", "ingest_ts")
    return loaded.join(merged, "ride_id", "left_anti").unionByName(merged)


class Views:
    """Exposes each model as a lazy DataFrame over the raw tables in ``data_dir``.

    A single query plan cleans the trips once, however often it references them. For work that
    spans several Spark jobs, set ``keep_trips`` to materialize the cleaned trips on first use.
    """

    def __init__(self, spark: SparkSession, data_dir: str, keep_trips: bool = False):
        self._spark = spark
        self._data_dir = data_dir
        self._keep_trips = keep_trips

    def raw(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_raw(self._spark, self._data_dir, name)

    def models(self, names: Iterable[str] = LAYERS) -> dict[str, DataFrame]:
        """Return the requested models keyed by name, defaulting to all models in ``LAYERS``."""
        return {name: getattr(self, name) for name in names}

    @cached_property
    def trips(self) -> DataFrame:
        cleaned = trips.clean_trips(self.raw("raw_trips"))
        return materialize(cleaned, "clean-trips") if self._keep_trips else cleaned

    @cached_property
    def stage_trips(self) -> DataFrame:
        return trips.stage_trips(self.trips)

    @cached_property
    def trip_stations(self) -> DataFrame:
        return stations.trip_stations(self.trips)

    @cached_property
    def trips_hourly(self) -> DataFrame:
        return activity.trips_hourly(self.stage_trips)

    @cached_property
    def mart_station_hourly(self) -> DataFrame:
        return activity.station_hourly(self.trips_hourly, self.trip_stations)

    @cached_property
    def stage_weather(self) -> DataFrame:
        return weather.stage_weather(self.raw("raw_weather"))

    @cached_property
    def weather(self) -> DataFrame:
        return weather.hourly_weather(self.stage_weather)

    @cached_property
    def mart_demand_weather(self) -> DataFrame:
        return activity.demand_weather(self.mart_station_hourly, self.weather)

    @cached_property
    def stage_station_status(self) -> DataFrame:
        return status.stage_station_status(self.raw("status_messages"))

    @cached_property
    def tracked_readings(self) -> DataFrame:
        return status.tracked_readings(self.stage_station_status)

    @cached_property
    def station_status_changes(self) -> DataFrame:
        return status.status_changes(self.tracked_readings)

    @cached_property
    def readings(self) -> DataFrame:
        return status.station_readings(self.tracked_readings)

    @cached_property
    def station_info(self) -> DataFrame:
        return current_station_info(self.raw("station_feeds"))

    @cached_property
    def stage_station_info(self) -> DataFrame:
        return stations.stage_station_info(self.station_info)


class StoredViews(Views):
    """Reads models from ``warehouse`` where available, falling back to computing them.

    Reports normally use these views: they scan only the columns and dates they need from the
    stored tables, and avoid cleaning trips or parsing messages again.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse.spark, data_dir)
        self._warehouse = warehouse

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, using the warehouse table for status messages once it is built."""
        table = self._warehouse.status_messages
        if name == "status_messages" and table.is_built():
            return table.read().drop("fetch_id", "item_no", "publish_date")
        return super().raw(name)

    @cached_property
    def trips(self) -> DataFrame:
        return (
            read_stored_trips(self._warehouse)
            if self._warehouse.has_trips()
            else super().trips
        )

    @cached_property
    def trip_stations(self) -> DataFrame:
        table = self._warehouse.trip_stations
        return table.read() if table.is_built() else super().trip_stations

    @cached_property
    def tracked_readings(self) -> DataFrame:
        table = self._warehouse.status_readings
        return (
            table.read().drop("publish_date")
            if table.is_built()
            else super().tracked_readings
        )

    @cached_property
    def station_status_changes(self) -> DataFrame:
        """Status changes from the incremental history if available, else from the last build."""
        for table in (self._warehouse.status_history, self._warehouse.status_changes):
            if table.is_built():
                return table.read().drop("publish_date")
        return super().station_status_changes

    @cached_property
    def trips_hourly(self) -> DataFrame:
        table = self._warehouse.trips_hourly
        return table.read() if table.is_built() else super().trips_hourly

    @cached_property
    def mart_station_hourly(self) -> DataFrame:
        table = self._warehouse.station_hourly
        return table.read() if table.is_built() else super().mart_station_hourly

    @cached_property
    def mart_demand_weather(self) -> DataFrame:
        table = self._warehouse.demand_weather
        return table.read() if table.is_built() else super().mart_demand_weather

    @cached_property
    def station_info(self) -> DataFrame:
        table = self._warehouse.station_info
        return table.read() if table.is_built() else super().station_info

    @cached_property
    def unrevised_weather(self) -> DataFrame:
        """Weather rows from the warehouse, falling back to the raw table."""
        table = self._warehouse.weather
        return table.read() if table.is_built() else self.raw("raw_weather")

    @cached_property
    def stage_weather(self) -> DataFrame:
        staged = weather.stage_weather(self.unrevised_weather)
        revisions = self._warehouse.weather_hours
        return (
            weather.apply_revisions(staged, revisions.read())
            if revisions.is_built()
            else staged
        )


Source = str | Views


def resolve_views(
    spark: SparkSession, source: Source, keep_trips: bool = False
) -> Views:
    """Return the views for ``source``, a raw data directory or an existing ``Views`` instance."""
    return source if isinstance(source, Views) else Views(spark, source, keep_trips)
