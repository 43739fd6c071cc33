"""Tests for incremental jobs: which partitions they rewrite and how they recover from crashes."""

from datetime import date, datetime
from pathlib import Path

import pytest

from docklane.models.activity import trips_hourly
from docklane.models.status import stage_station_status, status_changes
from docklane.models.trips import stage_trips
from docklane.models.weather import stage_weather
from docklane.plans import build, loads, merges, refresh, repair
from docklane.plans.history import extend_status_history
from docklane.storage.scratch import materialize
from tests.comparison import assert_same_rows, values
from tests.made_up import (
    make_clean_trips,
    list_data_files,
    make_df,
    message,
    minute,
    rewritten_days,
    make_trip,
    weather_hour,
)
from tests.stopping import run_with_crashes

AS_OF = date(2026, 6, 1)
MINUTES_PER_DAY = 24 * 60

INITIAL_TRIPS = [
    make_trip("old", "2026-05-10 08:00"),
    make_trip("over midnight", "2026-05-28 23:50", 1800),
    make_trip("displaced", "2026-05-30 09:00"),
]
INCREMENTAL_TRIPS = [
    make_trip("too late", "2026-05-10 08:05"),
    make_trip("displaced", "2024-05-30 09:00"),
    make_trip("old", "2026-05-28 10:00"),
    make_trip("renamed", "2026-05-31 09:00", start_station_name="Alder Street"),
]


def make_may_date(day: int) -> date:
    return date(2026, 5, day)


@pytest.fixture(scope="module")
def weather(spark):
    return stage_weather(
        make_df(spark, "raw_weather", [weather_hour("2026-05-31T09:00")])
    )


@pytest.fixture(scope="module")
def earlier_trips(spark):
    return materialize(make_clean_trips(spark, INITIAL_TRIPS), "trips")


@pytest.fixture(scope="module")
def all_trips(spark):
    return materialize(
        make_clean_trips(spark, INITIAL_TRIPS + INCREMENTAL_TRIPS), "trips"
    )


def test_load_trips_overwrites_table_with_single_ingest_timestamp(spark, warehouse):
    loads.load_trips(warehouse, make_df(spark, "raw_trips", INCREMENTAL_TRIPS))
    loaded_df = loads.load_trips(warehouse, make_df(spark, "raw_trips", INITIAL_TRIPS))
    assert values(loaded_df, "start_date") == [
        make_may_date(10),
        make_may_date(28),
        make_may_date(30),
    ]
    assert len(set(values(loaded_df, "ingest_ts")) - {None}) == 1


def test_refresh_overwrites_only_recent_partitions_with_source_rows(
    warehouse, earlier_trips, all_trips, weather
):
    refresh.refresh_marts(warehouse, earlier_trips, weather, make_may_date(31))
    tables = [
        warehouse.trips_hourly,
        warehouse.station_hourly,
        warehouse.demand_weather,
    ]
    files_before = [list_data_files(table.path) for table in tables]

    assert (
        run_with_crashes(
            lambda: refresh.refresh_marts(warehouse, all_trips, weather, AS_OF)
        )
        == 7
    )

    assert (
        list(map(rewritten_days, tables, files_before))
        == [{make_may_date(29), make_may_date(31)}] * 3
    )
    demand_df = warehouse.demand_weather.read()
    assert values(
        demand_df, "activity_date", "station_name", "departures", "arrivals", "temp_c"
    ) == [
        (make_may_date(10), "Alder St", 1, 0, None),
        (make_may_date(10), "Birch St", 0, 1, None),
        (make_may_date(28), "Alder St", 1, 0, None),
        (make_may_date(29), "Birch St", 0, 1, None),
        (make_may_date(30), "Alder St", 1, 0, None),
        (make_may_date(30), "Birch St", 0, 1, None),
        (make_may_date(31), "Alder Street", 1, 0, 20.0),
        (make_may_date(31), "Birch St", 0, 1, 20.0),
    ]


def test_refresh_fully_builds_missing_mart(warehouse, earlier_trips, weather):
    refresh.refresh_trips_hourly(warehouse, earlier_trips, AS_OF)
    refresh.refresh_marts(warehouse, earlier_trips, weather, AS_OF, lookback_days=0)
    hourly_df = warehouse.trips_hourly.read()
    assert_same_rows(
        warehouse.demand_weather.read().select(*hourly_df.columns), hourly_df
    )
    assert hourly_df.count() == 6


def test_repair_matches_full_rebuild_and_rewrites_only_changed_partitions(
    spark, warehouse, earlier_trips, all_trips, weather
):
    build.build_trip_models(warehouse, stage_trips(earlier_trips), weather)
    tables = [
        warehouse.trips_hourly,
        warehouse.station_hourly,
        warehouse.demand_weather,
    ]
    files_before = [list_data_files(table.path) for table in tables]
    affected_days = repair.find_affected_days(
        *(
            make_df(spark, "raw_trips", rows)
            for rows in (INITIAL_TRIPS + INCREMENTAL_TRIPS, INCREMENTAL_TRIPS)
        )
    )
    assert set(affected_days) == {
        make_may_date(10),
        make_may_date(28),
        make_may_date(30),
        make_may_date(31),
    }

    run_with_crashes(
        lambda: repair.repair_marts(warehouse, all_trips, weather, affected_days)
    )

    assert (
        list(map(rewritten_days, tables, files_before))
        == [{make_may_date(10), make_may_date(30), make_may_date(31)}] * 3
    )
    expected_df = trips_hourly(stage_trips(all_trips))
    for table in tables:
        assert_same_rows(table.read().select(*expected_df.columns), expected_df)


def test_repair_drops_empty_partition_despite_crashes(
    warehouse, earlier_trips, all_trips
):
    hourly_table = warehouse.trips_hourly.replace(
        trips_hourly(stage_trips(earlier_trips))
    )
    affected_days = [
        make_may_date(10),
        make_may_date(28),
        make_may_date(30),
        make_may_date(31),
    ]
    assert (
        run_with_crashes(
            lambda: repair.repair_trips_hourly(warehouse, all_trips, affected_days)
        )
        == 3
    )
    assert_same_rows(hourly_table.read(), trips_hourly(stage_trips(all_trips)))
    assert not Path(hourly_table.path, f"activity_date={make_may_date(30)}").exists()


def test_merge_trips_upserts_valid_corrections_and_ignores_invalid_ones(
    spark, warehouse
):
    merges.merge_trips(warehouse, make_df(spark, "raw_trips", INITIAL_TRIPS))
    files_before = list_data_files(warehouse.merged_trips.path)
    corrections = [
        make_trip("displaced", "2026-05-31 09:00"),
        make_trip("old", "2026-05-11 08:00", seconds=1),
        make_trip("old", "2026-06-11 08:00"),
        make_trip("over midnight", "2026-05-27 08:00"),
    ]

    run_with_crashes(
        lambda: merges.merge_trips(warehouse, make_df(spark, "raw_trips", corrections))
    )

    actual = values(warehouse.merged_trips.read(), "ride_id", "start_date")
    assert actual == [
        ("displaced", make_may_date(31)),
        ("old", make_may_date(10)),
        ("over midnight", make_may_date(28)),
    ]
    assert rewritten_days(warehouse.merged_trips, files_before) == {
        make_may_date(30),
        make_may_date(31),
    }


def test_merge_weather_keeps_latest_revision_by_ingest_timestamp(spark, warehouse):
    initial_rows = [weather_hour(f"2026-0{month}-01T00:00", 1.0) for month in (3, 4, 5)]
    merges.merge_weather(warehouse, make_df(spark, "raw_weather", initial_rows))
    files_before = list_data_files(warehouse.weather_hours.path)
    updates = [
        weather_hour("2026-04-01T00:00", 2.0, ingest_ts=minute(-1)),
        weather_hour("2026-05-01T00:30", None, ingest_ts=minute(1)),
        weather_hour("2026-05-01T01:00", 3.0),
        weather_hour(None),
    ]

    run_with_crashes(
        lambda: merges.merge_weather(warehouse, make_df(spark, "raw_weather", updates))
    )

    assert values(warehouse.weather_hours.read(), "weather_hour", "temp_c") == [
        (datetime(2026, 3, 1, 0), 1.0),
        (datetime(2026, 4, 1, 0), 1.0),
        (datetime(2026, 5, 1, 0), None),
        (datetime(2026, 5, 1, 1), 3.0),
    ]
    assert date(2026, 3, 1) not in rewritten_days(warehouse.weather_hours, files_before)


def test_status_history_matches_full_rebuild_after_each_batch(spark, warehouse):
    initial_batch = [
        message("bystander", -20 * MINUTES_PER_DAY, 1),
        message("long silent", -9 * MINUTES_PER_DAY, 4),
        *(
            message("busy", offset, bikes)
            for offset, bikes in [(0, 1), (10, 1), (20, 1), (MINUTES_PER_DAY, 2)]
        ),
    ]
    unchanged_batch = [
        message("long silent", MINUTES_PER_DAY, 4),
        message("busy", MINUTES_PER_DAY + 5, 2),
        message("new", MINUTES_PER_DAY),
    ]
    late_batch = [message("busy", 5, 7), message("busy", 30, 2), initial_batch[2]]
    applied_messages = []

    def apply_batch(batch):
        extend_status_history(warehouse, make_df(spark, "status_messages", batch))

    def assert_matches_rebuild_after(batch):
        applied_messages.extend(batch)
        expected_df = status_changes(
            stage_station_status(make_df(spark, "status_messages", applied_messages))
        )
        assert_same_rows(
            warehouse.status_history.read().drop("publish_date"), expected_df
        )

    for batch in (initial_batch, unchanged_batch):
        apply_batch(batch)
        assert_matches_rebuild_after(batch)
    files_before = list_data_files(warehouse.status_history.path)
    run_with_crashes(lambda: apply_batch(late_batch))
    assert_matches_rebuild_after(late_batch)
    assert rewritten_days(warehouse.status_history, files_before) == {
        make_may_date(20),
        make_may_date(21),
    }
