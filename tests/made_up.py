"""Factories for raw test records. All generated data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docklane.models.trips import clean_trips
from docklane.sources.raw import SCHEMAS, TRIP_COLUMNS
from docklane.storage.table import Table

NOON = datetime(2026, 5, 20, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}
_ids = count(1)


def minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after ``NOON``, which is on an ordinary Wednesday."""
    return NOON + timedelta(minutes=offset)


def _make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a flat DDL string or a raw table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_tables(
    output_dir: Path, on_top_of: str | None = None, **tables: list[dict]
) -> str:
    """Write every raw table as Parquet, appending the given rows to those in ``on_top_of`` if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = _make_arrow_table(schema, tables.get(name, []))
        if on_top_of:
            base_table = pq.read_table(Path(on_top_of, f"{name}.parquet"))
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_trip(
    ride_id: str | None, start: datetime | str = NOON, seconds: float = 600, **fields
) -> dict:
    """Build a valid raw trip record from station A to station B, with ``fields`` as overrides."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": str(start),
        "ended_at": str(start + timedelta(seconds=seconds)),
        "start_station_name": "Alder St",
        "start_station_id": "A",
        "end_station_name": "Birch St",
        "end_station_id": "B",
        "start_lat": "40.70",
        "start_lng": "-74.00",
        "end_lat": "40.71",
        "end_lng": "-74.01",
        "member_casual": "member",
        "source_path": "/landing/trips/nyc/made-up.csv",
        "landed_at": start + timedelta(days=1),
    } | fields


def make_clean_trips(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of cleaned trips from raw records."""
    return clean_trips(make_df(spark, "raw_trips", records))


def message(
    station: str | None,
    at: datetime | float,
    bikes: object = 5,
    delay: float = 0,
    **fields,
) -> dict:
    """Build a status message published ``at`` a time or minute offset, received ``delay`` minutes later."""
    at = at if isinstance(at, datetime) else minute(at)
    body = {
        "station_id": station,
        "num_bikes_available": bikes,
        "num_docks_available": 9,
    }
    return {
        "message_id": next(_ids),
        "data": json.dumps(body | {"is_renting": 1} | fields),
        "publish_time": at,
        "received_at": at + timedelta(minutes=delay),
    }


def make_feed_response(
    stations: list | str | None, at: float = 0, feed: str = "north", **envelope
) -> dict:
    """Build a feed response listing ``stations``; a string or None is used as the raw payload."""
    if isinstance(stations, list):
        stations = json.dumps(envelope | {"data": {"stations": stations}})
    return {
        "fetch_id": next(_ids),
        "feed": feed,
        "fetched_at": minute(at),
        "payload": stations,
    }


def weather_hour(time: str | None, temperature: float | None = 20.0, **fields) -> dict:
    """Build a raw hourly weather record."""
    location = {"city": "nyc", "latitude": 40.7, "longitude": -74.0}
    return (
        location
        | {"time": time, "temperature_2m": temperature, "ingest_ts": NOON}
        | fields
    )


def make_weather_response(hourly: dict | str | None, at: datetime = NOON) -> dict:
    """Build a weather response from ``hourly`` arrays; a string or None is used as the raw payload."""
    payload = json.dumps({"hourly": hourly}) if isinstance(hourly, dict) else hourly
    location = {"city": "nyc", "latitude": 40.7, "longitude": -74.0}
    return location | {"fetch_id": next(_ids), "fetched_at": at, "payload": payload}


def make_csv_text(
    trips: Iterable[Mapping], columns: Sequence[str] = TRIP_COLUMNS, **dialect: object
) -> str:
    """Serialize trip records as CSV with ``columns`` as the header, matched case-insensitively."""
    buffer = io.StringIO()
    rows = [[record.get(name.lower()) for name in columns] for record in trips]
    csv.writer(buffer, **{"lineterminator": "\n"} | dialect).writerows([columns, *rows])
    return buffer.getvalue()


def make_trip_file(name: str, body: str, folder: str = "nyc") -> dict:
    """Build a record for a trip file in the landing zone."""
    return {
        "file_path": f"/landing/trips/{folder}/{name}",
        "landed_at": NOON,
        "body": body,
    }


def make_archive(key: str, members: Mapping[str, str]) -> dict:
    """Build a record for a zip archive containing the given text files."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return {"archive_key": key, "modified_at": NOON, "zip_bytes": buffer.getvalue()}


def list_data_files(table_dir: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. File names change on every rewrite."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("*.parquet")
    }


def rewritten_days(table: Table, before: set[str]) -> set[date]:
    """Return the partition dates whose files changed since ``before``, a ``list_data_files`` snapshot."""
    partition_dirs = {
        file.split("/")[0] for file in before ^ list_data_files(table.path)
    }
    return {
        date.fromisoformat(partition_dir.split("=")[1])
        for partition_dir in partition_dirs
    }
