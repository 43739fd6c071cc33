"""Warehouse table definitions: schemas, layouts and layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from docklane.session import configure
from docklane.sources.raw import SCHEMAS
from docklane.storage.descriptions import DESCRIPTIONS
from docklane.storage.scratch import new_folder
from docklane.storage.table import Layout, Table

TRIP_FIELDS = """
    ride_id string, rideable_type string, started_at timestamp, ended_at timestamp,
    start_station_name string, start_station_id string, end_station_name string,
    end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double,
    member_casual string, city string, trip_duration_sec bigint, start_date date"""
COUNT_FIELDS = """
    num_bikes_available bigint, num_ebikes_available bigint, num_docks_available bigint,
    num_bikes_disabled bigint, num_docks_disabled bigint"""
READING_FIELDS = f"""
    station_id string, publish_time timestamp, {COUNT_FIELDS}, is_renting int, is_returning int"""
_STATION_FIELDS = "station_id string, station_name string, lat double, lon double"
_HOUR_FIELDS = "activity_hour timestamp, activity_date date"
_CALENDAR_FIELDS = "hour_of_day int, day_of_week int, is_weekend boolean"
_ACTIVITY_FIELDS = """
    departures bigint, arrivals bigint, avg_departure_duration_min double,
    member_departures bigint, casual_departures bigint"""
_WEATHER_FIELDS = "temp_c double, humidity_pct double, precip_mm double, wind_kmh double, snow_cm double"


def _start_date_layout(schema: str) -> Layout:
    return Layout(schema, ("start_date",), ("start_station_id",))


def _activity_date_layout(schema: str) -> Layout:
    return Layout(schema, ("activity_date",), ("city", "station_id"))


TRIPS = _start_date_layout(f"{TRIP_FIELDS}, ingest_ts timestamp")
MERGED_TRIPS = _start_date_layout(f"{TRIP_FIELDS}, landed_at timestamp")
WEATHER = Layout(f"fetch_id bigint, item_no int, {SCHEMAS['raw_weather']}")
WEATHER_HOURS = Layout(
    f"city string, weather_hour timestamp, {_WEATHER_FIELDS}, ingest_ts timestamp, month date",
    ("month",),
    ("city", "weather_hour"),
)
STATION_INFO = Layout("""
    feed string, item_no int, station_id string, name string, lat double, lon double,
    capacity bigint, region_id string, ingest_ts timestamp""")
STATUS_MESSAGES = Layout(
    f"{SCHEMAS['status_messages']}, fetch_id bigint, item_no int, publish_date date",
    ("publish_date",),
    ("publish_time",),
)
STATUS_FETCHES = Layout(
    "fetch_id bigint, feed string, fetched_at timestamp, usable boolean, messages int,"
    " feed_last_updated bigint, fetch_date date",
    ("fetch_date",),
    ("fetched_at",),
)
TRIP_STATIONS = Layout(f"{_STATION_FIELDS}, station_city string")
STATUS_CHANGES = Layout(READING_FIELDS)
READINGS_BY_DAY = Layout(
    f"{READING_FIELDS}, publish_date date",
    ("publish_date",),
    ("station_id", "publish_time"),
)
TRIPS_HOURLY = _activity_date_layout(
    f"city string, station_id string, {_HOUR_FIELDS}, {_ACTIVITY_FIELDS}"
)
STATION_HOURLY = _activity_date_layout(
    f"city string, {_STATION_FIELDS}, {_HOUR_FIELDS}, {_ACTIVITY_FIELDS}, {_CALENDAR_FIELDS}"
)
DEMAND_WEATHER = _activity_date_layout(
    f"city string, {_STATION_FIELDS}, {_HOUR_FIELDS}, {_CALENDAR_FIELDS}, {_ACTIVITY_FIELDS}, {_WEATHER_FIELDS}"
)
QUARANTINE = Layout(f"{SCHEMAS['raw_trips']}, reason string", cluster_by=("reason",))
CHECK_RESULTS = Layout("""
    relation string, column_name string, check_name string, failures bigint, passed boolean,
    row_count bigint""")


class Warehouse:
    """The tables under one root directory, with a subdirectory for each layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.landing_dir = f"{self.root}/landing"

        self.trips = self._table("raw/clean_trips", TRIPS)
        self.merged_trips = self._table("raw/merged_trips", MERGED_TRIPS)
        self.weather = self._table("raw/weather", WEATHER)
        self.station_info = self._table("raw/station_info", STATION_INFO)
        self.status_messages = self._table("raw/status_messages", STATUS_MESSAGES)
        self.status_readings = self._table("raw/status_readings", READINGS_BY_DAY)

        self.trip_stations = self._table("intermediate/trip_stations", TRIP_STATIONS)
        self.trips_hourly = self._table("intermediate/trips_hourly", TRIPS_HOURLY)
        self.status_changes = self._table(
            "intermediate/station_status_changes", STATUS_CHANGES
        )
        self.status_history = self._table(
            "intermediate/status_history", READINGS_BY_DAY
        )
        self.weather_hours = self._table("intermediate/weather_hours", WEATHER_HOURS)

        self.station_hourly = self._table("marts/mart_station_hourly", STATION_HOURLY)
        self.demand_weather = self._table("marts/mart_demand_weather", DEMAND_WEATHER)

        self.quarantine = self._table("audit/quarantined_trips", QUARANTINE)
        self.status_fetches = self._table("audit/status_fetches", STATUS_FETCHES)
        self.check_results = self._table("audit/check_results", CHECK_RESULTS)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse in the session's shared directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    def has_trips(self) -> bool:
        """Return whether trips have been loaded or merged."""
        return self.trips.is_built() or self.merged_trips.is_built()

    def _table(self, name: str, layout: Layout) -> Table:
        layout_with_description = replace(
            layout, description=DESCRIPTIONS.get(name.partition("/")[2])
        )
        return Table(self.spark, f"{self.root}/{name}", layout_with_description)
