"""Synthetic raw rows sampled from small value sets, so that ties and boundary values are common.

Real data seldom has two events at one instant, a gap of exactly 15 minutes or a trip that ends at
midnight. Here most rows do, and both trips and readings cover the DST transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.made_up import (
    make_archive,
    message,
    make_feed_response,
    make_trip,
    weather_hour,
    make_weather_response,
)

# Three stations in a chain of near neighbours, one on the city boundary, one inside Jersey City,
# two without valid coordinates and two on either side of the date line.
_POSITIONS = {
    "7.1": (40.60000, -73.9),
    "7.10": (40.60020, -73.9),
    "Ä7": (40.60040, -73.9),
    "edge": (40.66, -74.02),
    "west": (40.80, -74.10),
    "zero": (0.0, 0.0),
    "": (0.0, 0.0),
    "east-of-line": (10.0, -179.9999),
    "west-of-line": (10.0, 179.9999),
}
_NIGHT_START_TIMES = [
    datetime(2025, 4, 30, 22),
    datetime(2025, 5, 1, 22),
    datetime(2025, 11, 1, 22),
    datetime(2026, 3, 7, 22),
    datetime(2026, 4, 30, 22),
    datetime(2026, 5, 28, 22),
    datetime(2026, 5, 30, 22),
    datetime(2026, 5, 31, 22),
]
_LANDING_TIMES = [
    datetime(2026, month, day) for month, day in [(4, 30), (5, 1), (5, 31), (6, 9)]
]


def _steps(count: int) -> timedelta:
    return timedelta(minutes=5 * count)


def _generate_trips(rng: Random) -> list[dict]:
    def make_endpoint(side: str) -> dict:
        station = rng.choice(list(_POSITIONS))
        lat, lon = _POSITIONS[station]
        return {
            f"{side}_station_id": station,
            f"{side}_station_name": rng.choice(
                ["Elm", "elm", "Elm ", "Élm", "😀", "￮", None]
            ),
            f"{side}_lat": rng.choice([str(lat)] * 12 + [f" {lat} ", "NaN", None]),
            f"{side}_lng": str(lon),
        }

    rows = [
        make_trip(
            f"ride-{rng.randrange(700)}",
            rng.choice([*_NIGHT_START_TIMES, datetime(2024, 5, 31, 22)])
            + _steps(rng.randrange(66)),
            rng.choice(
                [59, 59.5, 60, 300, 300, 600, 601.5, 3600, 86_400, 86_400.5, 86_401]
            ),
            member_casual=rng.choice(["member", "casual", "Member", None]),
            rideable_type=rng.choice(["classic_bike", "unknown", None]),
            source_path=f"/landing/trips/{rng.choice(['nyc', 'jc', 'JC'])}/made-up.csv",
            landed_at=rng.choice(_LANDING_TIMES),
            **make_endpoint("start"),
            **make_endpoint("end"),
        )
        for _ in range(1100)
    ]
    overrides = [{}, {"member_casual": None}, {"source_path": "/trips/jc/again.csv"}]
    return rows + [
        row | rng.choice(overrides) | {"landed_at": rng.choice(_LANDING_TIMES)}
        for row in rng.choices(rows, k=200)
    ]


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for station in ["feed-7.1", "feed-edge", "feed-west", "feed-zero", "unlisted"]:
        for night in (
            _NIGHT_START_TIMES[2],
            _NIGHT_START_TIMES[3],
            _NIGHT_START_TIMES[6],
        ):
            publish_time = night + timedelta(hours=4)
            bikes = 0
            while publish_time < night + timedelta(hours=10):
                publish_time += _steps(
                    rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 3, 3, 4, 13])
                )
                bikes = rng.choice([bikes] * 9 + [0, 0, 0, 1, 8, -1])
                rows.append(
                    message(
                        station,
                        publish_time
                        + timedelta(microseconds=rng.choice([0] * 9 + [1])),
                        rng.choice([bikes] * 9 + [None, str(bikes)]),
                        delay=rng.choice([0] * 8 + [4, 14, 15, 15.001, 400, -40]),
                        num_docks_available=0 if bikes == 8 else 9,
                        is_renting=rng.choice([1] * 9 + ["FALSE", None]),
                        is_installed=rng.choice([0, 1]),
                    )
                )
    redeliveries = [
        row | {"received_at": row["received_at"] + _steps(rng.choice([0, 1, 70_000]))}
        for row in rng.choices(rows, k=60)
    ]
    return rows + redeliveries


def _generate_station_feeds(rng: Random) -> list[dict]:
    def make_station_entry(station: str) -> dict:
        lat, lon = _POSITIONS[station]
        capacity = rng.choice([10] * 5 + ["10", 0, None])
        return {
            "station_id": f"feed-{station}",
            "lat": lat,
            "lon": lon,
            "capacity": capacity,
        }

    stations = ["7.1", "edge", "west", "zero", "east-of-line"]
    rows = [
        make_feed_response(
            rng.choice(
                [[make_station_entry(s) for s in rng.choices(stations, k=9)]] * 6
                + [[], "{", None]
            ),
            at=rng.randrange(12) * 720,
            feed=feed,
        )
        for feed in ("north", "south")
        for _ in range(25)
    ]
    latest_entries = [
        *map(make_station_entry, stations),
        make_station_entry("west"),
        7,
        {"station_id": "edge"},
    ]
    return [
        *rows,
        make_feed_response(latest_entries, at=9000),
        make_feed_response(None, at=9001),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for the raw tables, keyed by table name."""
    rng = Random(seed)
    ingest_ts = datetime(2026, 7, 1)
    times = [
        "2026-05-28T23:00",
        "2026-05-28T23:30",
        "2026-02-30T01:00",
        "2026-05-28T24:00",
    ]
    return {
        "raw_trips": _generate_trips(rng),
        "trip_archives": [make_archive("202413-nomonth-tripdata.zip", {})],
        "status_messages": _generate_messages(rng),
        "station_feeds": _generate_station_feeds(rng),
        "status_feeds": [
            make_feed_response(
                [{}, "{}", {"station_id": 7, "num_bikes_available": 3.0}],
                last_updated="1",
            )
        ],
        "raw_weather": [
            weather_hour(time, temp, ingest_ts=ingest_ts)
            for time in times
            for temp in (None, -5.0)
        ],
        "weather_payloads": [
            make_weather_response(
                {"time": times, "temperature_2m": ["9", -6], "snowfall": 3}, ingest_ts
            )
        ],
    }
