"""Tests for raw layer and mart maintenance: polls, corrections, reloads and descriptions."""

from datetime import date
from pathlib import Path

from docklane.models.dictionary import data_dictionary
from docklane.models.views import LAYERS, StoredViews, Views, register_sql_views
from docklane.plans import build, loads, merges, polls, queries, refresh, reload
from docklane.plans.corrections import apply_corrections
from docklane.storage.descriptions import DESCRIPTIONS, Description
from tests.comparison import values
from tests.made_up import (
    list_data_files,
    make_df,
    message,
    minute,
    make_feed_response,
    rewritten_days,
    make_trip,
    weather_hour,
    make_weather_response,
    write_tables,
)
from tests.stopping import run_with_crashes

THIRTY_DAYS_LATER = minute(60 * 24 * 30)


def test_publishing_saved_polls_to_change_history_is_idempotent(spark, warehouse):
    def make_poll(offset: float, **bikes_by_station: int) -> dict:
        defaults = {"num_docks_available": 9, "is_renting": 1}
        stations = [
            {"station_id": s, "num_bikes_available": n} | defaults
            for s, n in bikes_by_station.items()
        ]
        return make_feed_response(stations, offset)

    def publish(*saved_polls: dict) -> None:
        polls.polls_to_status_changes(
            warehouse, make_df(spark, "status_feeds", saved_polls), existing_df
        )

    existing_df = make_df(spark, "status_messages", [message("a", 0, 1)])
    first = make_poll(5, a=1, b=4)
    second = make_poll(10, a=2, b=4)
    malformed = make_feed_response("<html>", 15)
    publish(first)
    run_with_crashes(lambda: publish(first, second, malformed))

    views = StoredViews(warehouse, "not read")
    assert views.stage_station_status.count() == 5
    assert values(views.station_status_changes, "station_id", "publish_time") == [
        ("a", minute(0)),
        ("a", minute(10)),
        ("b", minute(5)),
    ]
    assert values(warehouse.status_fetches.read(), "usable", "messages") == [
        (False, 0),
        (True, 2),
        (True, 2),
    ]


def test_corrections_rewrite_exactly_the_affected_dates(spark, warehouse):
    def run_corrections(trips: list[dict], weather: list[dict]) -> None:
        trips_df = make_df(spark, "raw_trips", trips)
        apply_corrections(warehouse, trips_df, make_df(spark, "raw_weather", weather))

    def make_round_trip(
        ride_id: str, day: str, station_id: str, name: str = "Old", **fields
    ) -> dict:
        station_ids = dict.fromkeys(["start_station_id", "end_station_id"], station_id)
        return make_trip(ride_id, day, end_station_name=name, **station_ids, **fields)

    ride_dates = {"named": "01-01", "rainy": "02-01", "calm": "02-02", "wrong": "03-01"}
    ride_dates = {ride_id: f"2025-{day}" for ride_id, day in ride_dates.items()}
    weather_rows = [weather_hour(f"{day}T00:00", 1.0) for day in ride_dates.values()]
    run_corrections(
        [make_round_trip(ride_id, day, ride_id) for ride_id, day in ride_dates.items()],
        weather_rows,
    )
    tables = [
        warehouse.trips_hourly,
        warehouse.station_hourly,
        warehouse.demand_weather,
    ]
    files_before = [list_data_files(table.path) for table in tables]

    revised_trip = make_round_trip(
        "wrong", "2025-03-05", "named", "New", landed_at=THIRTY_DAYS_LATER
    )
    revised_weather = weather_hour("2025-02-01T00:00", 2.0, ingest_ts=THIRTY_DAYS_LATER)
    run_with_crashes(
        lambda: run_corrections([revised_trip], [revised_weather]), stride=3
    )

    assert values(
        tables[-1].read(), "activity_date", "station_name", "departures", "temp_c"
    ) == [
        (date(2025, 1, 1), "New", 1, 1.0),
        (date(2025, 2, 1), "Old", 1, 2.0),
        (date(2025, 2, 2), "Old", 1, 1.0),
        (date(2025, 3, 5), "New", 1, None),
    ]
    trips_hourly_dates = {date(2025, 3, 1), date(2025, 3, 5)}
    station_hourly_dates = trips_hourly_dates | {date(2025, 1, 1)}
    demand_weather_dates = station_hourly_dates | {date(2025, 2, 1)}
    assert list(map(rewritten_days, tables, files_before)) == [
        trips_hourly_dates,
        station_hourly_dates,
        demand_weather_dates,
    ]

    files_before = [list_data_files(table.path) for table in tables]
    run_corrections([revised_trip], [revised_weather])
    assert [list_data_files(table.path) for table in tables] == files_before


def test_merged_trip_supersedes_loaded_version(spark, warehouse):
    empty_weather_df = make_df(spark, "raw_weather", [])
    loads.load_trips(
        warehouse,
        make_df(spark, "raw_trips", [make_trip("1", "2026-05-10"), make_trip("2")]),
    )
    apply_corrections(warehouse, make_df(spark, "raw_trips", []), empty_weather_df)
    merges.merge_trips(
        warehouse, make_df(spark, "raw_trips", [make_trip("1", "2026-05-15")])
    )
    expected_dates = [date(2026, 5, 15), date(2026, 5, 20)]
    assert (
        values(StoredViews(warehouse, "not read").trips, "start_date") == expected_dates
    )
    mart_df = apply_corrections(
        warehouse, make_df(spark, "raw_trips", []), empty_weather_df
    )
    assert values(mart_df.filter("departures > 0"), "activity_date") == expected_dates


def test_revised_weather_hour_is_staged_once_and_keeps_its_coordinates(
    spark, warehouse, tmp_path
):
    stored = [weather_hour(f"2026-05-20T{hour}:00", 1.0) for hour in (10, 11, 12)]
    fetched = [
        weather_hour("2026-05-20T11:00", 2.0, ingest_ts=minute(-1)),
        weather_hour("2026-05-20T12:00", 2.0, ingest_ts=minute(1)),
        weather_hour("2026-05-20T13:00", 2.0),
    ]
    merges.merge_weather(warehouse, make_df(spark, "raw_weather", fetched))
    staged_df = StoredViews(
        warehouse, write_tables(tmp_path, raw_weather=stored)
    ).stage_weather
    assert values(staged_df, "weather_hour", "temp_c", "latitude") == [
        (minute(offset), temp, 40.7)
        for offset, temp in [(-120, 1.0), (-60, 1.0), (0, 2.0), (60, 2.0)]
    ]


def test_failed_load_is_reported_without_blocking_other_tables(
    spark, warehouse, tmp_path
):
    def write_source_tables(dir_name: str, num_rows: int) -> str:
        return write_tables(
            tmp_path / dir_name,
            raw_trips=[make_trip(str(n)) for n in range(num_rows)],
            station_feeds=[make_feed_response([{}] * num_rows)],
            weather_payloads=[make_weather_response({"time": [None] * num_rows})],
        )

    reload.reload_raw_tables(
        warehouse, Views(spark, write_source_tables("first", 1)).raw
    )
    second_dir = write_source_tables("second", 2)
    # Simulate a corrupt source file.
    Path(second_dir, "station_feeds.parquet").write_text("no Parquet")
    results = reload.reload_raw_tables(warehouse, Views(spark, second_dir).raw)
    assert [
        (result.error is None, result.table.read().count()) for result in results
    ] == [
        (True, 2),
        (False, 1),
        (True, 2),
    ]
    assert "station_feeds.parquet" in results[1].error


def test_data_dictionary_lists_types_checks_null_counts_and_descriptions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_trips=[make_trip("1"), make_trip("2", member_casual=None)],
        station_feeds=[make_feed_response([{}] * 3)],
    )
    catalog = {
        row[:2]: row for row in queries.warehouse_catalog(spark, data_dir).collect()
    }
    models = Views(spark, data_dir).models()
    assert {key: row.data_type for key, row in catalog.items()} == {
        (name, column): dtype
        for name, df in models.items()
        for column, dtype in df.dtypes
    }
    station_id_entry = catalog["stage_station_info", "station_id"]
    assert station_id_entry[2:6] == ("staging", "string", "not_null,unique", 3)
    assert catalog["stage_trips", "is_member"][4:6] == ("", 1)
    assert catalog["mart_demand_weather", "temp_c"][2:6] == ("marts", "double", "", 2)
    assert catalog["station_status_changes", "publish_time"].null_rows == 0
    assert (
        "forecast target"
        in catalog["mart_demand_weather", "departures"].column_description
    )
    assert len({row.relation_description for row in catalog.values()}) == len(LAYERS)


def test_refresh_preserves_table_and_view_descriptions(spark, warehouse, tmp_path):
    views = Views(spark, write_tables(tmp_path, raw_trips=[make_trip("1")]))
    trips = loads.load_trips(warehouse, views.raw("raw_trips"))
    build.build_demand_mart(warehouse, trips, views.stage_weather)
    refresh.refresh_marts(warehouse, trips, views.stage_weather, date(2026, 5, 21))

    expected = DESCRIPTIONS["mart_demand_weather"]
    stored_df = spark.read.parquet(warehouse.demand_weather.path)
    assert Description.of(stored_df) == expected
    register_sql_views(StoredViews(warehouse, str(tmp_path)).models())
    assert Description.of(spark.table("marts_demand_weather")) == expected
    describe_df = spark.sql("describe marts_demand_weather")
    assert dict(values(describe_df, "col_name", "comment")) == expected.columns
    assert all(values(data_dictionary(spark), "column_description"))
