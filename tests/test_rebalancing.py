"""Test the nightly bike rebalancing plan."""

from collections import Counter
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from docklane.network.queries import rebalancing_plan
from docklane.network.rebalancing import VAN_CAPACITY, plan_moves
from docklane.operators.matching import match_nearest_first
from tests import brute_force
from tests.comparison import values
from tests.made_up import make_df, message, make_feed_response, make_trip, write_tables

NEEDS_SCHEMA = """
    activity_date date, city string, station_id string, lat double, lon double,
    spare bigint, need bigint"""


def test_rebalancing_reverses_daily_net_flow_within_bike_and_dock_limits(
    spark, tmp_path
):
    rides = [
        make_trip(f"{day}-{n}", f"2026-05-{day} 08:00")
        for day in (18, 19, 20)
        for n in range(9)
    ]
    stations = [
        {"station_id": "feed A", "lat": 40.70, "lon": -74.00, "capacity": 7},
        {"station_id": "feed B", "lat": 40.71, "lon": -74.01, "capacity": None},
    ]
    # Local midnight is 04:00 UTC.
    end_of_day_status = [
        message("feed B", datetime(2026, 5, 20, 3, 55), 4),
        message("feed A", datetime(2026, 5, 21, 3, 55), num_docks_available=2),
        message("feed B", datetime(2026, 5, 21, 3, 0), 0),
    ]
    bad_records = [
        make_trip("nowhere", end_station_id="C", end_lat="0", end_lng="0"),
        make_trip(None),
        rides[0],
    ]
    data_dir = write_tables(
        tmp_path,
        raw_trips=rides + bad_records,
        station_feeds=[make_feed_response(stations)],
        status_messages=end_of_day_status,
    )
    metres = round(brute_force.distance_m((40.70, -74.00), (40.71, -74.01)))
    assert values(rebalancing_plan(spark, data_dir)) == [
        (date(2026, 5, day), "nyc", "B", "A", bikes, metres, 1)
        for day, bikes in [(18, 7), (19, 4), (20, 2)]
    ]


def test_plan_maximizes_bikes_moved_per_city_and_prefers_short_distances(spark):
    rng = Random(1)
    stations = {}
    for i in range(400):
        surplus = rng.choice([*range(-9, 10), 70, -70])
        position = rng.uniform(40.6, 40.8), rng.uniform(-74.1, -73.9)
        city = rng.choice(["nyc", "nyc", "jc"])
        stations[str(i)] = city, position, max(surplus, 0), max(-surplus, 0)
    needs = [
        (date(2026, 5, 20), city, station_id, *position, supply, demand)
        for station_id, (city, position, supply, demand) in stations.items()
    ]
    moves = plan_moves(make_df(spark, NEEDS_SCHEMA, needs)).collect()

    sent = Counter()
    received = Counter()
    moved = Counter()
    for move in moves:
        assert (
            0 < move.bikes <= move.van_loads * VAN_CAPACITY < move.bikes + VAN_CAPACITY
        )
        assert (
            stations[move.from_station_id][0]
            == stations[move.to_station_id][0]
            == move.city
        )
        sent[move.from_station_id] += move.bikes
        received[move.to_station_id] += move.bikes
        moved[move.city] += move.bikes
    supply_by_city = Counter()
    demand_by_city = Counter()
    for station_id, (city, _, supply, demand) in stations.items():
        assert sent[station_id] <= supply and received[station_id] <= demand
        supply_by_city[city] += supply
        demand_by_city[city] += demand
    assert moved == supply_by_city & demand_by_city

    positions = [position for _, position, *_ in stations.values()]
    random_baseline_m = sum(
        map(brute_force.distance_m, positions, positions[::-1])
    ) / len(positions)
    assert (
        sum(move.bikes * move.distance_m for move in moves) / moved.total()
        < 0.3 * random_baseline_m
    )


@pytest.fixture(scope="module")
def large_city() -> tuple[list[tuple], list[tuple]]:
    """Return 2,200 stations (some co-located) and their brute-force nearest-first transfers."""
    rng = Random(2)
    positions = [
        (rng.uniform(40.6, 40.85), rng.uniform(-74.05, -73.85)) for _ in range(2_150)
    ]
    positions += positions[:25] * 2
    surplus = [rng.randint(-9, 9) + (3 if lat > 40.75 else -2) for lat, _ in positions]
    surplus[0] = 900
    stations = [(i, *position, surplus[i]) for i, position in enumerate(positions)]

    sources = [i for i, bikes in enumerate(surplus) if bikes > 0]
    targets = [i for i, bikes in enumerate(surplus) if bikes < 0]
    distance_m = brute_force.distance_m
    pairs = (
        (distance_m(positions[s], positions[t]), s, t) for s in sources for t in targets
    )
    transfers = []
    for _, source, target in sorted(pairs):
        if amount := min(surplus[source], -surplus[target]):
            surplus[source] -= amount
            surplus[target] += amount
            transfers.append((source, target, amount))
    return stations, sorted(transfers)


@pytest.mark.parametrize("first_cell_m", [2_500, 100_000])
def test_large_city_is_matched_nearest_first_regardless_of_cell_size(
    spark, large_city, first_cell_m
):
    stations, expected = large_city
    df = make_df(
        spark, "number int, lat double, lon double, surplus bigint", stations
    ).select(
        F.lit("nyc").alias("city"),
        F.struct("number", "lat", "lon").alias("stop"),
        "surplus",
    )
    transfers_df = match_nearest_first(df, ["city"], first_cell_m)
    assert values(transfers_df, "giver.number", "taker.number", "amount") == expected
