"""Table and column descriptions for the nine exposed relations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Description:
    """A relation's grain (``row``) and column descriptions (``columns``)."""

    row: str
    columns: Mapping[str, str]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the descriptions to ``df`` as schema metadata, which Spark stores in every file.

        Each column gets a ``comment``. The first column also carries the full description, since
        data files store neither the table comment nor the partition column.
        """
        metadata = {name: {"comment": self.columns[name]} for name in df.columns}
        metadata[df.columns[0]]["relation"] = asdict(self)
        return df.select(
            *(F.col(name).alias(name, metadata=meta) for name, meta in metadata.items())
        )

    @classmethod
    def of(cls, df: DataFrame) -> Description:
        """Read the description from the schema metadata of a view or stored table."""
        return cls(**df.schema[0].metadata["relation"])


_TRIP_STATION_ID = (
    "A trip station id, such as 11047.10. Trip ids match no id of the station feeds."
)
_FEED_STATION_ID = "A feed station id, a UUID. Feed ids match no id in the rides."
_CITY_BY_FOLDER = "nyc or jc, by the folder in which the trip's file landed."
_CITY_BY_POSITION = "nyc or jc, by the station's position."
_DAY_OF_WEEK = "The day of the week, from 1 for Sunday to 7 for Saturday."
_IS_WEEKEND = "Whether the day is a Saturday or Sunday."

_TRIP = {
    "ride_id": "Identifies a trip; no two rows share one.",
    "rideable_type": "The kind of bike, mostly classic_bike or electric_bike.",
    "started_at": "When the bike was taken, on the local clock.",
    "ended_at": "When the bike was returned, on the local clock.",
    "start_station_name": "The name of the start station, as this record spells it.",
    "start_station_id": f"Where the bike was taken. {_TRIP_STATION_ID}",
    "end_station_name": "The name of the end station, as this record spells it.",
    "end_station_id": f"Where the bike was returned. {_TRIP_STATION_ID}",
    "start_lat": "The latitude of the start, in degrees.",
    "start_lng": "The longitude of the start, in degrees.",
    "end_lat": "The latitude of the end, in degrees, if known.",
    "end_lng": "The longitude of the end, in degrees, if known.",
    "member_casual": "The rider type as written, mostly member or casual.",
    "city": _CITY_BY_FOLDER,
    "trip_duration_sec": "The length of the trip in whole seconds.",
    "start_date": "The date of started_at. Stored trips are partitioned by it.",
    "ingest_ts": "When the stored row was loaded, or its correction landed.",
    "trip_duration_min": "The length of the trip in minutes, to two decimals.",
    "start_hour": "The start of the hour in which the trip began.",
    "day_of_week": _DAY_OF_WEEK,
    "is_weekend": _IS_WEEKEND,
    "is_member": "Whether the rider type is exactly member; null if there is none.",
}
_MEASURES = {
    "temp_c": "The air temperature at 2 m, in degrees Celsius.",
    "humidity_pct": "The relative humidity at 2 m, in percent.",
    "precip_mm": "The hour's precipitation, in millimetres.",
    "wind_kmh": "The wind speed at 10 m, in kilometres per hour.",
    "snow_cm": "The hour's snowfall, in centimetres.",
}
_WEATHER = _MEASURES | {
    "city": "The city for which the weather was fetched.",
    "latitude": "The latitude of the place asked for, in degrees.",
    "longitude": "The longitude of the place asked for, in degrees.",
    "weather_hour": "The start of the hour, in UTC. With city, it joins weather to trips.",
    "ingest_ts": "When the row was loaded; of several rows for an hour, the latest stands.",
}
_READING = {
    "station_id": _FEED_STATION_ID,
    "publish_time": "The event time of the reading, in UTC, which orders a station's changes.",
    "num_bikes_available": "Bikes that can be rented, e-bikes included.",
    "num_ebikes_available": "E-bikes that can be rented.",
    "num_docks_available": "Free docks that can take a bike.",
    "num_bikes_disabled": "Docked bikes that are out of order.",
    "num_docks_disabled": "Docks that are out of order.",
    "is_renting": "1 if the station hands out bikes, 0 if not, null if unreadable.",
    "is_returning": "1 if the station takes bikes back, 0 if not, null if unreadable.",
}
_MESSAGE = _READING | {
    "is_installed": "1 if the station stands on the street, 0 if not, null if unreadable.",
    "last_reported": "When the station last reported to the feed, in epoch seconds.",
    "fetch_ingest_ts_raw": "When the feed was polled, as the message writes it.",
}
_LISTING = {
    "station_id": _FEED_STATION_ID,
    "name": "The station's public name.",
    "lat": "The station's latitude, in degrees.",
    "lon": "The station's longitude, in degrees.",
    "capacity": "The number of docks.",
    "region_id": "The operator's region. It says nothing about the city.",
    "city": _CITY_BY_POSITION,
    "ingest_ts": "When the station list was fetched.",
}
_STATION = {
    "station_id": _TRIP_STATION_ID,
    "station_name": "The newest name under which trips show the station.",
    "lat": "The newest latitude at which trips show the station, in degrees.",
    "lon": "The newest longitude at which trips show the station, in degrees.",
}
_ACTIVITY = {
    "city": _CITY_BY_FOLDER,
    "station_id": _TRIP_STATION_ID,
    "activity_hour": "The start of the hour, on the local clock.",
    "activity_date": "The date of activity_hour. The table is partitioned by it.",
    "departures": "Trips that began at the station in this hour.",
    "arrivals": "Trips that ended at the station in this hour.",
    "avg_departure_duration_min": "The mean length of the departures in minutes; null without any.",
    "member_departures": "Departures of members.",
    "casual_departures": "Departures of riders whose type is given and is not member.",
}
_STATION_HOUR = {
    **_ACTIVITY,
    **_STATION,
    "hour_of_day": "The hour of the day, from 0 to 23.",
    "day_of_week": _DAY_OF_WEEK,
    "is_weekend": _IS_WEEKEND,
}
_DEMAND = {
    **_STATION_HOUR,
    **_MEASURES,
    "departures": "Trips that began at the station in this hour: the forecast target.",
}

DESCRIPTIONS = {
    "stage_trips": Description(
        "One row per clean trip, with its calendar and rider flags.", _TRIP
    ),
    "stage_weather": Description(
        "One row per stored reading of a city's weather.", _WEATHER
    ),
    "stage_station_status": Description(
        "One row per delivered status message, with typed counts and flags.", _MESSAGE
    ),
    "stage_station_info": Description(
        "One row per station in each feed's newest usable station list.", _LISTING
    ),
    "trip_stations": Description(
        "One row per station seen in the trips, with its newest name and position.",
        _STATION | {"station_city": _CITY_BY_POSITION},
    ),
    "station_status_changes": Description(
        "One row per change of a station's status, and one for its first reading.",
        _READING,
    ),
    "trips_hourly": Description(
        "One row per city, station and hour with a departure or an arrival.", _ACTIVITY
    ),
    "mart_station_hourly": Description(
        "One row per city, station and active hour, with name and calendar, for dashboards.",
        _STATION_HOUR,
    ),
    "mart_demand_weather": Description(
        "One row per city, station and active hour, with that hour's weather, for forecasts.",
        _DEMAND,
    ),
}
