"""Tests for audit reports using small synthetic datasets and hand-computed expected results."""

from datetime import UTC, date, datetime

from tests.made_up import (
    NOON,
    make_archive,
    message,
    minute,
    make_feed_response,
    make_trip,
    weather_hour,
    make_weather_response,
)

JC_FILE = "/landing/trips/jc/made-up.csv"


def test_weather_joins_on_city_and_unshifted_hour_even_with_null_measurements(answer):
    trips = [
        make_trip("both ends match", "2026-05-20 12:00"),
        make_trip("only leaves in a known hour", "2026-05-20 12:55"),
        make_trip("neither matches", "2026-05-20 13:10"),
        make_trip("other city", "2026-05-20 12:00", source_path=JC_FILE),
        make_trip("into the next month", "2026-04-30 23:55"),
    ]
    weather = [
        weather_hour("2026-05-20T12:00", None),
        weather_hour("2026-05-20T12:30", None),
        weather_hour("2026-05-20T17:00"),
        weather_hour("2026-04-30T23:00"),
    ]
    assert answer("weather_match_rate", raw_trips=trips, raw_weather=weather) == [
        ("jc", date(2026, 5, 1), 2, 0, 0.0, 1, 1),
        ("nyc", date(2026, 4, 1), 1, 1, 1.0, 0, 0),
        ("nyc", date(2026, 5, 1), 5, 2, 0.4, 2, 1),
    ]


def test_month_is_covered_by_any_archive_with_matching_name(answer):
    def make_sized_archive(key: str, size_bytes: int, offset: float = 0) -> dict:
        return make_archive(key, {}) | {
            "zip_bytes": bytes(size_bytes),
            "modified_at": minute(offset),
        }

    archives = [
        make_sized_archive("202406-city-tripdata.zip", 3, offset=5),
        make_sized_archive("202406-city-tripdata.csv.zip", 4),
        make_sized_archive("JC-202605-city-tripdata.zip", 0),
        *(
            make_sized_archive(key, 9)
            for key in ("jc-202605-city-tripdata.zip", "202405-city-tripdata.zip")
        ),
    ]
    months = answer("archive_month_coverage", trip_archives=archives)
    assert len(months) == 48 and months[0] == ("jc", 202406, 0, 0, None, None)
    assert [month for month in months if month[2]] == [
        ("jc", 202605, 1, 0, "JC-202605-city-tripdata.zip", NOON),
        ("nyc", 202406, 2, 7, "202406-city-tripdata.csv.zip", minute(5)),
    ]


def test_each_record_in_source_file_is_counted_once(answer):
    trips = [
        make_trip("third day", landed_at=datetime(2026, 5, 23, 23, 59)),
        make_trip("fourth day", landed_at=datetime(2026, 5, 24)),
        make_trip("too short", seconds=59),
        make_trip("too early", "2024-05-31 12:00"),
        make_trip(
            "third day", minute(1), source_path=JC_FILE, landed_at=datetime(2026, 6, 9)
        ),
    ]
    assert answer("trip_load_counts", raw_trips=trips) == [
        (JC_FILE, "jc", 1, 0, 0, 1, 0, 0),
        (trips[0]["source_path"], "nyc", 4, 2, 1, 0, 1, 1),
    ]


def test_grain_violations_distinguish_duplicates_from_conflicting_versions(answer):
    trips = [
        make_trip("same"),
        make_trip("same", source_path=JC_FILE),
        make_trip(None),
        make_trip(None),
    ]
    trips += [
        make_trip("respelled"),
        make_trip("respelled", start_lat="40.7"),
        make_trip("alone"),
    ]
    weather = [
        weather_hour(f"2026-05-20T12:{offset:02}", ingest_ts=minute(offset))
        for offset in (0, 30)
    ]
    assert answer(
        "grain_violations",
        raw_trips=trips,
        raw_weather=weather,
        status_messages=[
            message("a", 0, 1),
            message("a", 0, "1"),
            message("a", 0, None),
        ],
        station_feeds=[
            make_feed_response(
                [{"station_id": "a"}, {"station_id": "a", "name": ""}, {}, {}]
            )
        ],
    ) == [
        ("raw_trips", "respelled", None, 2, 2),
        ("raw_trips", "same", None, 2, 1),
        ("stage_station_info", "a", None, 2, 2),
        ("stage_station_status", "a", NOON, 3, 2),
        ("stage_weather", "nyc", NOON, 2, 1),
    ]


def test_fields_are_classified_as_parsed_missing_unparseable_or_malformed_json(answer):
    messages = [message("a", 0, bikes) for bikes in (3, " 4", None, 2.5, [1], "n/a")]
    messages += [
        message("a", 0) | {"data": data} for data in (None, "[]", "{", "{} {}")
    ]
    counts_by_field = {
        row[1]: row[2:]
        for row in answer("status_field_audit", status_messages=messages)
    }
    assert len(counts_by_field) == 10
    assert counts_by_field["num_bikes_available"] == (2, 1, 3, 4)
    assert counts_by_field["is_renting"] == (6, 0, 0, 4)
    assert counts_by_field["last_reported"] == (0, 6, 0, 4)


def test_messages_are_late_or_stale_only_above_thresholds(answer):
    noon_epoch = int(NOON.replace(tzinfo=UTC).timestamp())
    on_time = message("a", 0, delay=15, last_reported=noon_epoch - 3600)
    messages = [
        on_time,
        on_time | {"received_at": minute(15.025)},
        message("b", 0, last_reported=noon_epoch - 3601),
        message(None, 59.9, last_reported=0),
        message("a", 60, delay=-1),
    ]
    assert answer("status_delivery_audit", status_messages=messages) == [
        (NOON, 4, 1, 1, 901.5, 2, 1),
        (minute(60), 1, 0, 0, -60.0, 1, 0),
    ]


def test_each_weather_array_gets_first_matching_status(answer):
    hourly_arrays = {
        "time": ["2026-05-20T12:00", None],
        "temperature_2m": [None, 1],
        "relative_humidity_2m": [],
        "precipitation": [0],
        "wind_speed_10m": [1, 2, 3],
    }
    payloads = [
        make_weather_response(hourly_arrays),
        make_weather_response({"snowfall": [0]}),
    ]
    actual = [
        row[1:] for row in answer("weather_payload_audit", weather_payloads=payloads)
    ]
    assert actual[:5] == [
        ("precipitation", "nyc", 2, 1, "short"),
        ("relative_humidity_2m", "nyc", 2, 0, "empty"),
        ("snowfall", "nyc", 2, None, "absent"),
        ("temperature_2m", "nyc", 2, 2, "ok"),
        ("wind_speed_10m", "nyc", 2, 3, "long"),
    ]
    assert len(actual) == 10 and ("snowfall", "nyc", None, 1, "unusable") in actual


def test_city_mismatch_or_missing_coordinates_is_reported_as_conflict(answer):
    trips = [make_trip("1"), make_trip("2"), make_trip("3", source_path=JC_FILE)]
    trips.append(make_trip("4", end_station_id="C", end_lat=None))
    assert answer("city_rule_conflicts", raw_trips=trips) == [
        ("jc", "A", "Alder St", "nyc", 1, 0, 1 / 4),
        ("jc", "B", "Birch St", "nyc", 0, 1, 1 / 3),
        ("nyc", "C", None, None, 0, 1, 1.0),
    ]
