"""Tests for demand reports using small synthetic datasets and hand-computed expected results."""

from datetime import date, datetime
from itertools import count

import pytest

from tests.made_up import minute, make_trip, weather_hour

_id_counter = count()


def rides(num_trips: int, start: str, **fields) -> list[dict]:
    return [
        make_trip(str(next(_id_counter)), start, **fields) for _ in range(num_trips)
    ]


def test_top_stations_break_ties_by_id_and_report_previous_rank_outside_top_ten(answer):
    def make_departures(station_id: str, num_trips: int, month: int) -> list[dict]:
        return rides(
            num_trips,
            f"2026-0{month}-10",
            start_station_id=station_id,
            start_station_name=None,
        )

    trips = [ride for n in range(1, 12) for ride in make_departures(str(n), 1, month=2)]
    trips += (
        make_departures("9", 3, month=3)
        + make_departures("new", 1, month=3)
        + make_departures("9", 1, month=5)
    )
    actual = answer("top_stations_monthly", raw_trips=trips)
    assert [row[3] for row in actual[:10]] == [
        "1",
        "10",
        "11",
        "2",
        "3",
        "4",
        "5",
        "6",
        "7",
        "8",
    ]
    assert actual[10:] == [
        ("nyc", date(2026, 3, 1), 1, "9", None, 3, 0.75, 11),
        ("nyc", date(2026, 3, 1), 2, "new", None, 1, 0.25, None),
        ("nyc", date(2026, 5, 1), 1, "9", None, 1, 1.0, None),
    ]


def test_weekly_profile_zero_fills_service_dates_and_excludes_other_dates(answer):
    trips = rides(3, "2026-04-29 08:00") + rides(1, "2026-05-13 08:00")
    trips += rides(1, "2026-05-20 23:55")
    assert answer("station_weekly_profile", raw_trips=trips) == [
        ("nyc", "A", 4, 8, 3, 4 / 3, 0.0, 3),
        ("nyc", "A", 4, 23, 3, 1 / 3, 0.0, 1),
        ("nyc", "B", 4, 8, 3, 0.0, 4 / 3, 0),
    ]


def test_each_rollup_level_includes_all_trips(answer):
    overrides = {"member_casual": None, "rideable_type": None, "start_station_id": "C"}
    trips = rides(1, "2026-05-20") + rides(1, "2026-05-23", seconds=1200, **overrides)
    trips += rides(1, "2026-04-05", seconds=1800, member_casual="Member")
    assert answer("ridership_rollup", raw_trips=trips) == [
        (0, None, None, None, None, 3, 2, 2, 20.0),
        (1, "nyc", None, None, None, 3, 2, 2, 20.0),
        (2, "nyc", "2026-04", None, None, 1, 1, 1, 30.0),
        (2, "nyc", "2026-05", None, None, 2, 1, 2, 15.0),
        (3, "nyc", "2026-04", "casual", None, 1, 1, 1, 30.0),
        (3, "nyc", "2026-05", "member", None, 1, 0, 1, 10.0),
        (3, "nyc", "2026-05", "unknown", None, 1, 1, 1, 20.0),
        (4, "nyc", "2026-04", "casual", "classic_bike", 1, 1, 1, 30.0),
        (4, "nyc", "2026-05", "member", "classic_bike", 1, 0, 1, 10.0),
        (4, "nyc", "2026-05", "unknown", "unknown", 1, 1, 1, 20.0),
    ]


def test_daily_trend_uses_calendar_days_across_gaps(answer):
    daily_counts = {"2025-05-02": 4, "2026-04-25": 2, "2026-05-01": 1, "2026-05-02": 3}
    trips = [
        ride
        for day, num_trips in daily_counts.items()
        for ride in rides(num_trips, day)
    ]
    assert answer("daily_demand_trend", raw_trips=trips) == [
        ("nyc", date(2025, 5, 2), 4, 1, 4, 4, None, None),
        ("nyc", date(2026, 4, 25), 2, 1, 2, 2, None, None),
        ("nyc", date(2026, 5, 1), 1, 1, 3, 1, 4, -0.75),
        ("nyc", date(2026, 5, 2), 3, 1, 4, 4, None, None),
    ]


def test_simultaneous_events_are_netted_in_running_balance(answer):
    return_route = {"start_station_id": "B", "end_station_id": "A"}
    trips = [
        make_trip("1", minute(0)),
        make_trip("2", minute(10), **return_route),
        make_trip("3", minute(20)),
    ]
    trips += [
        make_trip("4", minute(40), **return_route),
        make_trip("5", "2026-05-20 23:55"),
    ]
    assert answer("station_daily_imbalance", raw_trips=trips) == [
        ("A", date(2026, 5, 20), 3, 2, -1, 1, 0, minute(0)),
        ("B", date(2026, 5, 20), 2, 2, 0, 0, 1, None),
        ("B", date(2026, 5, 21), 0, 1, 1, 0, 1, None),
    ]


def test_back_to_back_trips_do_not_overlap_and_peak_can_occur_at_midnight(answer):
    trips = [make_trip("1", "2026-05-19 08:00"), make_trip("2", "2026-05-19 08:10")]
    trips += [
        make_trip("to midnight", "2026-05-20 23:50"),
        *rides(2, "2026-05-20 23:59:59.500"),
    ]
    assert answer("peak_bikes_in_use", raw_trips=trips) == [
        ("nyc", date(2026, 5, 19), 1, datetime(2026, 5, 19, 8), 2),
        ("nyc", date(2026, 5, 20), 3, datetime(2026, 5, 20, 23, 59, 59, 500_000), 3),
        ("nyc", date(2026, 5, 21), 2, datetime(2026, 5, 21), 2),
    ]


def test_weather_buckets_include_zero_trip_hours_and_prioritize_snow_over_rain(answer):
    def make_weather(
        day_hour: str, temp: float, rain: float | None = 0, snow: float = 0
    ) -> dict:
        return weather_hour(
            f"2026-05-{day_hour}:00", temp, precipitation=rain, snowfall=snow
        )

    weather = [
        make_weather("20T08", 5.0),
        make_weather("20T09", 9.9),
        make_weather("20T10", -0.1, 1, 1),
    ]
    weather += [
        make_weather("20T11", 4.9, 0.1),
        make_weather("20T12", 5.0, None),
        make_weather("21T08", 5.0),
    ]
    trips = rides(3, "2026-05-20 08:00") + rides(
        1, "2026-05-20 08:30", member_casual="casual"
    )
    trips += rides(1, "2026-05-20 11:00") + rides(1, "2026-05-20 12:00")
    assert answer("demand_by_weather", raw_trips=trips, raw_weather=weather) == [
        ("nyc", -5, "snow", 1, 0, 0.0, None),
        ("nyc", 0, "rain", 1, 1, 1.0, 0.0),
        ("nyc", 5, "dry", 2, 4, 2.0, 0.25),
    ]


def test_zero_demand_service_date_is_an_anomaly_but_data_gap_is_not(answer):
    trips = [
        ride for day in range(1, 15) for ride in rides(4 + day % 2, f"2026-05-{day:02}")
    ]
    trips += rides(1, "2026-05-29", start_station_id="C")
    stddev = (14 * 0.25 / 13) ** 0.5
    [anomaly] = answer("demand_anomalies", raw_trips=trips)
    assert anomaly[:4] == ("A", date(2026, 5, 29), 0, 14)
    assert anomaly[4:] == pytest.approx((4.5, stddev, -4.5 / stddev))


def test_lag_features_use_time_offsets_and_skip_dates_without_service(answer):
    daily_counts = {13: 2, 19: 1, 20: 3}
    trips = [
        ride
        for day, num_trips in daily_counts.items()
        for ride in rides(num_trips, f"2026-05-{day} 22:00")
    ]
    weather = [weather_hour("2026-05-19T00:00", 7.0, precipitation=0.5)]
    actual = answer("demand_lag_features", raw_trips=trips, raw_weather=weather)
    station_a_features = {
        row[2].strftime("%d %H"): row[3:] for row in actual if row[1] == "A"
    }
    assert len(station_a_features) == 2 + 24 + 23
    assert station_a_features["13 22"] == (2, None, None, None, None, None, None)
    assert station_a_features["13 23"] == (0, 2, None, None, 2.0, None, None)
    assert station_a_features["19 00"] == (0, None, None, None, 1.0, 7.0, 0.5)
    assert station_a_features["20 22"] == (3, 0, 1, 2, 3 / 48, None, None)
