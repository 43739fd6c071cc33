"""Tests for sketch error bounds on synthetic trips whose cardinality is too high for exact counts."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from docklane.analytics import sketches

NUM_TRIPS = 150_000
ROUTE_KEYS = ["start_station_id", "end_station_id"]


@pytest.fixture(scope="module")
def rides() -> pd.DataFrame:
    """Generate trips with a few popular routes, a long tail, and IDs that collide when concatenated."""
    rng = np.random.default_rng(1)
    is_popular = rng.random(NUM_TRIPS) < 0.4
    station_ids = np.array(
        ["", "1", "11", "1:1", ":", "é", *map(str, range(100, 1000))]
    )

    def sample_stations() -> np.ndarray:
        zipf_indices = rng.zipf(1.6, NUM_TRIPS) % 50
        uniform_indices = rng.integers(len(station_ids), size=NUM_TRIPS)
        return station_ids[np.where(is_popular, zipf_indices, uniform_indices)]

    days = [date(2026, 4, 1) + timedelta(days=n) for n in (0, 1, 2, 27, 28, 29, 30, 60)]
    return pd.DataFrame(
        {
            "city": rng.choice(["nyc", "jc"], NUM_TRIPS, p=[0.99, 0.01]),
            "start_date": rng.choice(days, NUM_TRIPS),
            "start_station_id": sample_stations(),
            "end_station_id": sample_stations(),
            "trip_duration_sec": 60 + rng.exponential(600, NUM_TRIPS).astype("int64"),
            "is_member": rng.choice(
                [True, False, None], NUM_TRIPS, p=[0.8, 0.198, 0.002]
            ),
        }
    )


@pytest.fixture(scope="module")
def trips(spark, rides, tmp_path_factory):
    path = tmp_path_factory.mktemp("rides") / "rides.parquet"
    rides.to_parquet(path)
    return spark.read.parquet(str(path)).repartition(2)


def test_duration_quantiles_have_expected_ranks(trips, rides):
    labelled_rides = rides.assign(
        month=[day.replace(day=1) for day in rides.start_date],
        rider=[
            {True: "member", False: "casual", None: "unknown"}[m]
            for m in rides.is_member
        ],
    )
    groups = labelled_rides.groupby(["city", "month", "rider"]).trip_duration_sec
    actual = sketches.duration_quantiles(trips).collect()
    assert len(actual) == groups.ngroups
    for *key, count, p50, p90, p99 in actual:
        durations = groups.get_group(tuple(key))
        assert count == len(durations)
        for quantile, estimate in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert (
                (durations < estimate).sum()
                < quantile * count
                <= (durations <= estimate).sum()
            )


def test_distinct_routes_are_within_five_percent(trips, rides):
    actual = sketches.distinct_routes(trips).collect()
    assert len(actual) == rides.groupby(["city", "start_date"]).ngroups
    for city, day, count, routes_day, routes_28d in actual:
        city_rides = rides[rides.city == city]
        day_rides = city_rides[city_rides.start_date == day]
        window_rides = city_rides[
            city_rides.start_date.between(day - timedelta(days=27), day)
        ]
        assert count == len(day_rides)
        for estimate, rows in [(routes_day, day_rides), (routes_28d, window_rides)]:
            assert estimate == pytest.approx(
                len(rows.drop_duplicates(ROUTE_KEYS)), rel=0.05, abs=2
            )


def test_heavy_routes_finds_all_heavy_hitters_within_error_bounds(trips, rides):
    exact_counts = rides.groupby(["city", *ROUTE_KEYS]).size()
    city_totals = rides.groupby("city").size()
    actual = {tuple(row[:3]): row[3:] for row in sketches.heavy_routes(trips).collect()}
    heavy_hitters = {
        route
        for route, count in exact_counts.items()
        if count >= 0.001 * city_totals[route[0]]
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for route, (estimate, city_trips) in actual.items():
        assert city_trips == city_totals[route[0]]
        assert exact_counts[route] >= 0.0005 * city_trips
        assert abs(estimate - exact_counts[route]) <= 0.0005 * city_trips
