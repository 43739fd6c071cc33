"""The raw input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.session import configure, core_count

# The columns of a published trip record, in the publisher's order.
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

# The hourly measures, as named by the weather API.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "snowfall",
)

_TRIP_STRING_FIELDS = ", ".join(f"{name} string" for name in TRIP_COLUMNS)
_MEASURE_FIELDS = ", ".join(f"{name} double" for name in WEATHER_MEASURES)
_LOCATION_FIELDS = "city string, latitude double, longitude double"
_FEED_RESPONSE_SCHEMA = (
    "fetch_id bigint, feed string, fetched_at timestamp, payload string"
)

SCHEMAS = {
    "raw_trips": f"{_TRIP_STRING_FIELDS}, source_path string, landed_at timestamp",
    "trip_files": "file_path string, landed_at timestamp, body string",
    "trip_archives": "archive_key string, modified_at timestamp, zip_bytes binary",
    "status_messages": (
        "message_id bigint, data string, publish_time timestamp, received_at timestamp"
    ),
    "status_feeds": _FEED_RESPONSE_SCHEMA,
    "station_feeds": _FEED_RESPONSE_SCHEMA,
    "raw_weather": f"{_LOCATION_FIELDS}, time string, {_MEASURE_FIELDS}, ingest_ts timestamp",
    "weather_payloads": f"fetch_id bigint, {_LOCATION_FIELDS}, fetched_at timestamp, payload string",
}

# The arrival timestamp column of each incrementally loaded table.
ARRIVAL_COLUMNS = {
    "raw_trips": "landed_at",
    "status_messages": "received_at",
    "status_feeds": "fetched_at",
    "weather_payloads": "fetched_at",
}

# Tables of JSON payloads or whole files, which take far longer to parse than their size suggests.
_DOCUMENT_TABLES = SCHEMAS.keys() - {"raw_trips", "raw_weather"}
_TASKS_PER_SPLIT = 8


def _repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition only if there are so few input splits that most cores would be idle."""
    num_splits = df.rdd.getNumPartitions()
    num_cores = core_count(df.sparkSession)
    if not 0 < 2 * num_splits < num_cores:
        return df
    return df.repartition(min(num_cores, num_splits * _TASKS_PER_SPLIT), df.columns[0])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, treating timestamps as UTC."""
    df = (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
    return _repartition_if_few_splits(df) if name in _DOCUMENT_TABLES else df
