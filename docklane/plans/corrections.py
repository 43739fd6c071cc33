"""Incrementally propagate trip corrections and weather revisions of any age to the marts.

There is no lookback window. Each run compares the trip and weather table files with the last
successful run's checkpoint, recomputes the affected days, and rewrites only the partitions that
changed. The checkpoint is written last, so the next run completes an interrupted one.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docklane.functions.clock import is_in_dates
from docklane.models.activity import (
    hourly_activity_for_days,
    demand_weather,
    station_hourly,
)
from docklane.models.stations import trip_stations
from docklane.models.trips import DEFAULT_RULES, TripRules, stage_trips
from docklane.models.views import read_stored_trips
from docklane.models.weather import hourly_weather
from docklane.operators.rows import broadcast_if_small
from docklane.plans.build import build_trip_models
from docklane.plans.merges import merge_trips, merge_weather
from docklane.storage import paths
from docklane.storage.scratch import Scratch
from docklane.storage.table import Table
from docklane.storage.warehouse import Warehouse

_STATION_COLUMNS = ("station_id", "station_name", "lat", "lon")

_PartitionVersions = dict[str, dict[str, int]]


def _note(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/audit/corrections.seen"


def has_run(warehouse: Warehouse) -> bool:
    """Return whether a corrections run has ever completed."""
    return bool(paths.read_json_metadata(warehouse.spark, _note(warehouse)))


def _get_partition_versions(warehouse: Warehouse) -> _PartitionVersions:
    source_tables = {
        "loaded": warehouse.trips,
        "merged": warehouse.merged_trips,
        "weather": warehouse.weather_hours,
    }
    return {
        name: {
            str(day): partition_files.stamp
            for day, partition_files in table.files().items()
        }
        for name, table in source_tables.items()
    }


def _get_changed_days(
    previous: _PartitionVersions, current: _PartitionVersions, source: str
) -> set[date]:
    return {
        date.fromisoformat(day)
        for day, _ in previous[source].items() ^ current[source].items()
    }


def _collect_days(df: DataFrame, date_col: str) -> set[date]:
    return set(df.agg(F.collect_set(date_col)).first()[0])


def _daily_checksums(table: Table, df: DataFrame) -> set[Row]:
    """Return the row count and an order-independent 128-bit checksum for each day."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in table.columns for expr in (F.isnull(name), F.col(name))
    ]
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20)"))
        for seed in range(2)
    )
    return set(df.groupBy(table.day_column).agg(F.count("*"), *checksums).collect())


def _rewrite_changed_partitions(
    table: Table,
    days: Collection[date],
    expected_df: DataFrame,
    is_partitioned_by_day: bool = False,
) -> None:
    """Overwrite the partitions in ``days`` whose contents differ from ``expected_df``.

    If ``is_partitioned_by_day`` is set, computing ``expected_df`` needs no shuffle, so it is
    evaluated twice rather than materialized.
    """
    if not days:
        return
    with Scratch(table.spark, "corrected") as scratch:
        expected_df = (
            expected_df
            if is_partitioned_by_day
            else scratch.keep(expected_df.select(*table.columns))
        )
        mismatched_checksums = _daily_checksums(table, expected_df) ^ _daily_checksums(
            table, table.read(days)
        )
        if changed_days := {day for day, *_ in mismatched_checksums}:
            replacement_df = expected_df.filter(
                is_in_dates(table.day_column, changed_days)
            )
            table.replace_days(changed_days, replacement_df, is_partitioned_by_day)


def _update_models(
    warehouse: Warehouse,
    previous: _PartitionVersions,
    current: _PartitionVersions,
    rules: TripRules,
) -> None:
    trips = read_stored_trips(warehouse)
    merged_days = _get_changed_days(previous, current, "merged")
    corrected_trips = warehouse.merged_trips.read(merged_days)
    superseded_trips = warehouse.trips.read().join(
        corrected_trips, "ride_id", "left_semi"
    )
    start_dates = (
        merged_days
        | _get_changed_days(previous, current, "loaded")
        | _collect_days(superseded_trips, "start_date")
    )
    if affected_days := rules.days_reached(start_dates):
        _rewrite_changed_partitions(
            warehouse.trips_hourly,
            affected_days,
            hourly_activity_for_days(trips, affected_days, rules),
        )
        station_dim = warehouse.trip_stations.replace(trip_stations(trips)).read()

        stored = (
            warehouse.station_hourly.read()
            .select(*_STATION_COLUMNS, "activity_date")
            .distinct()
        )
        expected = stored.select("station_id", "activity_date").join(
            station_dim, "station_id", "left"
        )
        affected_days |= _collect_days(
            stored.subtract(expected.select(*stored.columns)), "activity_date"
        )
        stations, is_partitioned_by_day = broadcast_if_small(station_dim)
        station_activity = station_hourly(
            warehouse.trips_hourly.read(affected_days), stations
        )
        _rewrite_changed_partitions(
            warehouse.station_hourly,
            affected_days,
            station_activity,
            is_partitioned_by_day,
        )

    for month in _get_changed_days(previous, current, "weather"):
        affected_days |= {
            month.replace(day=n + 1)
            for n in range(monthrange(month.year, month.month)[1])
        }
    weather = hourly_weather(
        warehouse.weather_hours.read({day.replace(day=1) for day in affected_days})
    )
    weather, is_partitioned_by_day = broadcast_if_small(weather)
    demand = demand_weather(warehouse.station_hourly.read(affected_days), weather)
    _rewrite_changed_partitions(
        warehouse.demand_weather, affected_days, demand, is_partitioned_by_day
    )


def apply_corrections(
    warehouse: Warehouse,
    trip_records: DataFrame,
    raw_weather: DataFrame,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge trip records and weather rows, update the four trip models, and return the demand mart.

    Changes merged by other jobs since the last run are also propagated. The first run performs a
    full refresh.
    """
    merge_trips(warehouse, trip_records, rules)
    merge_weather(warehouse, raw_weather)
    previous_versions = paths.read_json_metadata(warehouse.spark, _note(warehouse))
    current_versions = _get_partition_versions(warehouse)
    if previous_versions:
        _update_models(warehouse, previous_versions, current_versions, rules)
    else:
        trips = stage_trips(read_stored_trips(warehouse))
        build_trip_models(warehouse, trips, warehouse.weather_hours.read())
    paths.write_note(warehouse.spark, _note(warehouse), current_versions)
    return warehouse.demand_weather.read()
