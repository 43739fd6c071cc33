"""Tests for warehouse models, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from docklane.audits.trips import rejected_records
from docklane.models import activity, stations, status, weather
from docklane.models.trips import TripRules, clean_trips, stage_trips
from docklane.models.views import Views
from docklane.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, collect_as_arrow, values
from tests.made_up import (
    NOON,
    make_clean_trips,
    make_df,
    message,
    minute,
    make_trip,
    weather_hour,
)


class TestCleanTrips:
    def test_duration_and_date_range_bounds_are_inclusive(self, spark):
        duration_cases = [
            make_trip(f"{seconds}s", seconds=seconds)
            for seconds in (59, 60, 86_400, 86_401)
        ]
        date_cases = [
            make_trip(day, day)
            for day in ("2024-05-31", "2024-06-01", "2026-05-31", "2026-06-01")
        ]
        valid_ride_ids = values(
            make_clean_trips(spark, duration_cases + date_cases), "ride_id"
        )
        assert valid_ride_ids == ["2024-06-01", "2026-05-31", "60s", "86400s"]

    def test_duration_uses_timestamps_truncated_to_seconds(self, spark):
        rides = [
            make_trip("a", "2026-05-20 10:00:00.123", 1859.876),
            make_trip("b", "2026-05-20 10:00:00.900", 59.2),
        ]
        assert values(make_clean_trips(spark, rides), "trip_duration_sec") == [60, 1859]

    def test_deduplicates_after_validation_and_before_date_filter(self, spark):
        records = [
            make_trip("invalid first", minute(0), seconds=5),
            make_trip("invalid first", minute(1)),
            make_trip("early first", "2023-05-20"),
            make_trip("early first", minute(1)),
        ]
        actual = values(make_clean_trips(spark, records), "ride_id", "started_at")
        assert actual == [("invalid first", minute(1))]

    def test_output_is_unaffected_by_duplicates_and_input_order(self, spark):
        records = generate_edge_case_tables()["raw_trips"]
        shuffled = Random(2).sample(records * 2, 2 * len(records))
        assert_same_rows(
            make_clean_trips(spark, shuffled), make_clean_trips(spark, records)
        )

    def test_rules_are_configurable(self, spark):
        raw_df = make_df(
            spark,
            "raw_trips",
            [make_trip("short", "2020-01-01", 10), make_trip("usual")],
        )
        rules = TripRules(1, 100, date(2020, 1, 1), date(2030, 1, 1))
        assert values(clean_trips(raw_df, rules), "ride_id") == ["short"]

    def test_rejected_records_are_quarantined_unchanged(self, spark):
        rejected_by_reason = {
            "bad_duration": make_trip("a", seconds=-60),
            "bad_position": make_trip("b", start_lat="xx"),
            "bad_time": make_trip("c", started_at="bad", start_station_id=None),
            "duplicate": make_trip("kept"),
            "no_ride_id": make_trip(None, ended_at=None),
            "no_station": make_trip("d", end_station_id=None),
            "out_of_scope": make_trip("e", "2024-01-01"),
        }
        raw_df = make_df(
            spark, "raw_trips", [make_trip("kept"), *rejected_by_reason.values()]
        ).repartition(3)
        actual = [
            row.asDict() for row in rejected_records(raw_df).orderBy("reason").collect()
        ]
        assert actual == [
            record | {"reason": reason} for reason, record in rejected_by_reason.items()
        ]


def test_stage_trips_day_of_week_starts_on_sunday(spark):
    rides = [
        make_trip("sat", "2026-05-23 23:59:59", 100, member_casual="Member"),
        make_trip("sun", "2026-05-24 00:00:00", 61, member_casual=None),
        make_trip("mon", "2026-05-25 08:30:00", 600),
    ]
    columns = [
        "day_of_week",
        "is_weekend",
        "is_member",
        "trip_duration_min",
        "start_hour",
    ]
    assert values(stage_trips(make_clean_trips(spark, rides)), *columns) == [
        (1, True, None, 1.02, datetime(2026, 5, 24, 0)),
        (2, False, True, 10.0, datetime(2026, 5, 25, 8)),
        (7, True, False, 1.67, datetime(2026, 5, 23, 23)),
    ]


def test_station_dimension_uses_latest_record_with_coordinates(spark):
    rides = [
        make_trip("old", minute(0), end_station_name="Birch Avenue"),
        make_trip("tie", minute(0), end_station_name="Birch Street"),
        make_trip(
            "new", minute(5), start_station_name=None, start_lng="-74.05", end_lat=None
        ),
    ]
    assert values(stations.trip_stations(make_clean_trips(spark, rides))) == [
        ("A", None, 40.70, -74.05, "jc"),
        ("B", "Birch Street", 40.71, -74.01, "nyc"),
    ]


def test_trips_hourly_rounds_after_averaging_and_counts_arrivals_by_end_hour(spark):
    rides = [
        make_trip("a", "2026-05-31 23:59:30", 60, member_casual=None),
        make_trip("b", "2026-05-31 23:59:30", 62, member_casual="casual"),
    ]
    assert values(
        activity.trips_hourly(stage_trips(make_clean_trips(spark, rides)))
    ) == [
        ("nyc", "A", datetime(2026, 5, 31, 23), date(2026, 5, 31), 2, 0, 1.02, 0, 1),
        ("nyc", "B", datetime(2026, 6, 1, 0), date(2026, 6, 1), 0, 2, None, 0, 0),
    ]


def test_mart_joins_do_not_drop_or_duplicate_rows(spark):
    trips_df = make_clean_trips(spark, [make_trip("a", NOON, 3600, end_lat=None)])
    weather_rows = [
        weather_hour("2026-05-20T12:00", 30.0),
        weather_hour("2026-05-20T12:30", 11.0, ingest_ts=minute(1)),
        weather_hour("2026-05-20T13:00", 12.0, city="jc"),
        weather_hour("2026-05-20 13:00", 13.0),
    ]
    hourly_weather_df = weather.hourly_weather(
        weather.stage_weather(make_df(spark, "raw_weather", weather_rows))
    )
    trips_hourly_df = activity.trips_hourly(stage_trips(trips_df))
    station_hourly_df = activity.station_hourly(
        trips_hourly_df, stations.trip_stations(trips_df)
    )
    mart_df = activity.demand_weather(station_hourly_df, hourly_weather_df)
    assert values(mart_df, "station_id", "station_name", "hour_of_day", "temp_c") == [
        ("A", "Alder St", 12, 11.0),
        ("B", None, 13, None),
    ]


def test_models_are_unique_at_their_grain_and_count_each_trip_once(spark, mixed_dir):
    views = Views(spark, mixed_dir, keep_trips=True)
    model_dfs = views.trips, views.weather, views.mart_demand_weather
    trips, hourly_weather, mart = (collect_as_arrow(df).to_pandas() for df in model_dfs)
    assert trips.ride_id.is_unique
    assert not hourly_weather.duplicated(["city", "activity_hour"]).any()
    assert not mart.duplicated(list(activity.GRAIN)).any()
    assert mart.departures.sum() == mart.arrivals.sum() == len(trips)
    unknown_rider_counts = (
        mart.departures - mart.member_departures - mart.casual_departures
    )
    assert (
        unknown_rider_counts.min() == 0
        and unknown_rider_counts.sum() == trips.member_casual.isna().sum()
    )


def test_local_weather_has_one_row_per_hour_across_dst_transitions(spark):
    utc_times = [
        "2025-11-02T05:00",
        "2025-11-02T06:00",
        "2026-03-08T06:00",
        "2026-03-08T07:00",
    ]
    raw_df = make_df(
        spark,
        "raw_weather",
        [weather_hour(t, float(n)) for n, t in enumerate(utc_times)],
    )
    hourly_weather_df = weather.hourly_weather(weather.stage_weather(raw_df))
    assert values(
        weather.to_local_time(hourly_weather_df, "America/New_York"),
        "activity_hour",
        "temp_c",
    ) == [
        (datetime(2025, 11, 2, 1), 0.0),
        (datetime(2026, 3, 8, 1), 2.0),
        (datetime(2026, 3, 8, 3), 3.0),
    ]


def test_status_changes_compares_only_tracked_fields(spark):
    null_fields = {"num_docks_available": None, "is_renting": None}
    messages = [
        *(
            message("back and forth", 55 + 5 * n, bikes)
            for n, bikes in enumerate([1, 1, 2, 1])
        ),
        *(
            message("nulls", n, bikes, **null_fields)
            for n, bikes in enumerate([None, None, 3, None])
        ),
        *(
            message("untracked", n, is_installed=n % 2, last_reported=n)
            for n in range(3)
        ),
        *(
            message("respelled", n, is_renting=flag)
            for n, flag in enumerate([1, True, "TRUE"])
        ),
        message(None, 0),
    ]
    staged_df = status.stage_station_status(
        make_df(spark, "status_messages", messages[::-1] * 2)
    )
    assert values(status.status_changes(staged_df), "station_id", "publish_time") == [
        *(("back and forth", minute(n)) for n in (55, 65, 70)),
        *(("nulls", minute(n)) for n in (0, 2, 3)),
        ("respelled", minute(0)),
        ("untracked", minute(0)),
    ]


@pytest.mark.parametrize(
    ("cities", "failures"),
    [
        ([None, None, "jc", "jc", "jc", "JC", "x", "x"], [2, 2, 2]),
        (["jc"], [0] * 3),
        ([], [0] * 3),
    ],
)
def test_quality_checks_count_null_rows_and_distinct_failing_values(
    spark, cities, failures
):
    checks = [AcceptedValues("city", ("nyc", "jc")), NotNull("city"), Unique("city")]
    results_df = run_checks(
        make_df(spark, "city string", [(city,) for city in cities]), checks
    )
    actual_df = results_df.orderBy(F.col("check_name")).select(
        "failures", "passed", "row_count"
    )
    assert actual_df.collect() == [
        (count, count == 0, len(cities)) for count in failures
    ]
