"""Tests for station reports using small synthetic datasets and hand-computed expected results."""

from datetime import datetime

from tests.made_up import NOON, message, minute, make_feed_response, make_trip

# Feed station "a" corresponds to station "A" in the trip data.
STATION_A_RESPONSES = [
    make_feed_response([{"station_id": "a", "lat": 40.70, "lon": -74.00}])
]


def test_station_removed_and_restored_unchanged_starts_new_version(answer):
    original, expanded = (
        {"station_id": "a", "name": "Alder", "capacity": n} for n in (10, 12)
    )
    snapshots = [
        [original],
        [original, expanded],
        "cut off {",
        [original, {}],
        [],
        [original],
        [expanded],
    ]
    feeds = [
        make_feed_response(stations, offset)
        for offset, stations in enumerate(snapshots)
    ]
    assert answer("station_info_history", station_feeds=feeds) == [
        ("north", "a", 1, "Alder", None, None, 10, None, minute(0), minute(4)),
        ("north", "a", 2, "Alder", None, None, 10, None, minute(5), minute(6)),
        ("north", "a", 3, "Alder", None, None, 12, None, minute(6), None),
    ]


def test_current_station_name_comes_from_latest_record_with_coordinates(answer):
    round_trip_fields = {"end_station_id": "A"}
    trips = [
        make_trip("round", minute(0), end_station_name="Alder St", **round_trip_fields),
        make_trip(
            "shouted", minute(20), start_station_name="ALDER ST", end_station_name=None
        ),
        make_trip(
            "unplaced",
            minute(15),
            end_station_name="Alder Street",
            end_lat=None,
            **round_trip_fields,
        ),
    ]
    assert answer("station_name_history", raw_trips=trips) == [
        ("A", "ALDER ST", 1, minute(20), minute(20), True),
        ("A", "Alder St", 3, minute(0), minute(15), False),
        ("A", "Alder Street", 1, minute(25), minute(25), False),
    ]


def test_reading_is_valid_for_at_most_15_minutes_and_splits_at_hour_boundary(answer):
    messages = [
        *(message("a", 0, bikes) for bikes in (0, 4, 4)),
        message("a", 30, None, num_docks_available=0),
        message("a", 40, 1),
        message("a", 50, 0),
    ]
    assert answer("station_hourly_availability", status_messages=messages) == [
        ("a", NOON, 2700.0, 600.0, 600.0, (4 * 15 + 1 * 10) / 35),
        ("a", minute(60), 300.0, 300.0, 0.0, 0.0),
    ]


def test_stockout_continues_through_reporting_gaps_and_null_counts(answer):
    readings = [
        (0, 0),
        (5, None),
        (500, 0),
        (500, 0),
        (505.025, 0),
        (505.025, 2),
        (510, 0),
    ]
    messages = [message("a", offset, bikes) for offset, bikes in readings]
    messages.append(message("b", 0, num_docks_available=0))
    assert answer("stockout_episodes", status_messages=messages) == [
        ("a", "empty", minute(0), minute(505.025), 505 * 60 + 1, 2),
        ("a", "empty", minute(510), None, None, 1),
        ("b", "full", minute(0), None, None, 1),
    ]


def test_snapshot_uses_latest_reading_per_station_from_last_15_minutes(answer):
    messages = [
        message("a", -10, 9),
        message("a", 0, 1, num_ebikes_available=1),
        message("a", 0.01, 7),
        message("just fresh", -15, 2, is_renting=0),
        message("unreadable", -1, None, is_renting=None, num_bikes_disabled=3),
        message("stale", -15.01, 50),
    ]
    assert answer(
        "hourly_fleet_snapshot",
        status_messages=messages,
        station_feeds=STATION_A_RESPONSES,
    ) == [
        ("nyc", NOON, 1, 0, 1, 1, 0, 9),
        ("unknown", NOON, 2, 1, 2, 0, 3, 18),
    ]


def test_trip_joins_latest_fresh_reading_even_across_dst_transitions(answer):
    start_times = {
        "at the reading": "2026-05-20 08:00",
        "just fresh": "2026-05-20 08:15",
        "stale": "2026-05-20 08:15:01",
        "too early": "2026-05-20 07:59:59",
        "repeated hour": "2025-11-02 01:30",
        "skipped hour": "2026-03-08 02:30",
    }
    autumn_ts = datetime(2025, 11, 2, 5, 30)
    spring_ts = datetime(2026, 3, 8, 7, 30)
    reading_times = [
        NOON,
        autumn_ts,
        autumn_ts.replace(hour=6),
        spring_ts,
        spring_ts.replace(hour=6),
    ]
    actual = answer(
        "trips_with_dock_state",
        raw_trips=[make_trip(*ride) for ride in start_times.items()],
        status_messages=[
            message("a", ts, bikes) for bikes, ts in enumerate(reading_times)
        ],
        station_feeds=STATION_A_RESPONSES,
    )
    assert actual == [
        ("at the reading", "classic_bike", "a", NOON, NOON, 0, None, 1),
        ("just fresh", "classic_bike", "a", minute(15), NOON, 0, None, 1),
        ("repeated hour", "classic_bike", "a", autumn_ts, autumn_ts, 1, None, 1),
        ("skipped hour", "classic_bike", "a", spring_ts, spring_ts, 3, None, 1),
    ]


def test_unexplained_change_of_five_bikes_is_inferred_as_rebalancing(answer):
    readings = [(0, 10), (15, 14), (20, 9), (25, 4), (40.01, 30)]
    start_times = ["08:00:00", "08:15:00", "08:15:01"]
    assert answer(
        "inferred_rebalancing",
        raw_trips=[make_trip(start, f"2026-05-20 {start}") for start in start_times],
        status_messages=[
            message(s, offset, n) for s in ("a", "unmatched") for offset, n in readings
        ],
        station_feeds=STATION_A_RESPONSES,
    ) == [
        ("a", minute(0), minute(15), 4, 1, 0, 5),
        ("a", minute(20), minute(25), -5, 0, 0, -5),
    ]
