"""Test graph and spatial algorithms on synthetic networks against brute-force references."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from statistics import median_low

import pytest

from docklane.network import flows, queries
from docklane.operators import graph, spatial
from docklane.operators.communities import modularity_gain_per_set
from tests import brute_force
from tests.comparison import run_reference_query, values
from tests.made_up import make_df, make_trip, write_tables


def generate_rides() -> list[tuple[str, str, int]]:
    """Generate rides for four sparsely linked districts, a long directed path, and edge cases."""
    rng = Random(1)
    districts = [[f"{name}{i}" for i in range(9)] for name in "abcÄ"]
    all_stations = [station for district in districts for station in district]
    path = ["a0", *(f"road{i}" for i in range(12))]
    routes = [
        *(
            tuple(rng.choices(district, k=2))
            for district in districts
            for _ in range(160)
        ),
        *(tuple(rng.choices(all_stations, k=2)) for _ in range(90)),
        *list(pairwise(path)) * 3,
        *[("a0", "a0")] * 40,
        *[("a0", "b0")] * 3,
        ("only loops", "only loops"),
        ("", "dead end"),
    ]
    return [(*route, rng.choice([100, 200, 300])) for route in routes]


RIDES = generate_rides()


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    records = [
        make_trip(str(i), seconds=seconds, start_station_id=start, end_station_id=end)
        for i, (start, end, seconds) in enumerate(RIDES)
    ]
    bad_records = [make_trip("no end", end_station_id=None), *records[:50]]
    return write_tables(
        tmp_path_factory.mktemp("network"), raw_trips=records + bad_records
    )


def count_trips_by_route(data_dir: str) -> Counter:
    trips = run_reference_query("clean_trips", data_dir).to_pydict()
    return Counter(zip(trips["start_station_id"], trips["end_station_id"]))


def test_flow_rank_matches_reference_pagerank_within_tolerance(spark, network_dir):
    ranked = values(queries.station_flow_rank(spark, network_dir))
    scores = {station: score for station, score, *_ in ranked}
    assert scores == pytest.approx(
        brute_force.page_rank(count_trips_by_route(network_dir)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)
    starts, ends, _ = map(Counter, zip(*RIDES))
    assert [row[2:] for row in ranked] == [
        (starts[station], ends[station]) for station in scores
    ]


def test_hub_travel_times_use_shortest_paths_over_frequent_routes(spark, network_dir):
    costs = {
        route: median_low(
            seconds for *endpoints, seconds in RIDES if tuple(endpoints) == route
        )
        for route, trip_count in count_trips_by_route(network_dir).items()
        if trip_count >= 3
    }
    shortest_paths = brute_force.shortest_paths(costs, "a0")
    stations = sorted({station for ride in RIDES for station in ride[:2]})
    assert shortest_paths["road11"][1] == 12
    assert values(queries.hub_travel_times(spark, network_dir)) == [
        (station, "a0", *shortest_paths.get(station, (None, None)))
        for station in stations
    ]


def test_communities_are_connected_converged_and_at_least_as_modular_as_regions(
    spark, network_dir
):
    actual = values(queries.station_communities(spark, network_dir))
    routes = count_trips_by_route(network_dir)
    community = {station: key for station, key, _ in actual}
    regions = run_reference_query("dominant_flow_regions", network_dir).to_pydict()
    assert community.keys() == set(regions["station_id"])

    internal_edges = [
        (src, dst) for src, dst in routes if community[src] == community[dst]
    ]
    assert community == brute_force.components(community, internal_edges)
    sizes = Counter(community.values())
    assert all(size == sizes[key] for _, key, size in actual)

    modularity = brute_force.compute_modularity(routes, community)
    region = dict(zip(regions["station_id"], regions["region_key"]))
    assert modularity >= brute_force.compute_modularity(routes, region)
    assert (
        modularity
        >= brute_force.compute_modularity(routes, {s: s[:1] for s in community}) - 0.01
    )
    unconverged_stations = [
        station
        for station in community
        if max(
            brute_force.compute_modularity(routes, community | {station: key})
            for key in sizes
        )
        > modularity + 1e-12
    ]
    assert len(unconverged_stations) <= 0.05 * len(community)

    reordered_df = make_df(
        spark, "start_station_id string, end_station_id string", RIDES[::-1]
    )
    assert values(flows.communities(reordered_df.repartition(5))) == actual


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 300)),
        *(tuple(rng.choices(range(300, 500), k=2)) for _ in range(120)),
    ]
    nodes_df = make_df(spark, "node int", [(node,) for node in range(500)])
    result_df = graph.with_component(
        nodes_df, "node", make_df(spark, "src int, dst int", edges)
    )
    assert dict(values(result_df)) == brute_force.components(range(500), edges)


def generate_positions(seed: int) -> list[tuple[float, float]]:
    """Generate sparse points, two clusters over cell capacity, and antimeridian and polar cases."""
    rng = Random(seed)

    def sample_near(
        lat: float, lon: float, degrees: float, count: int
    ) -> list[tuple[float, float]]:
        return [
            (lat + rng.uniform(-degrees, degrees), lon + rng.uniform(-degrees, degrees))
            for _ in range(count)
        ]

    return [
        *sample_near(40.7, -74.0, 0.002, 120),
        *sample_near(40.7, -74.0, 0.00004, 4 * spatial.CELL_CAPACITY),
        *sample_near(40.70034, -74.0, 0.00004, 4 * spatial.CELL_CAPACITY),
        *sample_near(10.0, 179.9999, 0.0001, 3),
        *sample_near(10.0, -179.9999, 0.0001, 3),
        *((89.9999, rng.uniform(-180, 180)) for _ in range(3)),
        *[(40.701, -74.001)] * 3,
        (seed, seed),
    ]


def test_spatial_join_finds_nearest_target_within_radius(spark):
    points = generate_positions(1)
    targets = generate_positions(2)

    def find_nearest(point):
        metres, index = min(
            (brute_force.distance_m(point, t), n) for n, t in enumerate(targets)
        )
        return index if metres <= 50 else None

    result_df = spatial.join_nearest_within_radius(
        make_df(
            spark,
            "id int, lat double, lon double",
            [(n, *p) for n, p in enumerate(points)],
        ),
        make_df(
            spark,
            "no int, lat double, lon double",
            [(n, *p) for n, p in enumerate(targets)],
        ),
        radius_m=50,
        tie_order=["no"],
    )
    assert values(result_df, "id", "no") == list(enumerate(map(find_nearest, points)))


def test_clusters_are_connected_components_of_points_within_radius(spark):
    points = dict(enumerate(generate_positions(3)))
    edges = [
        (src, dst)
        for src, dst in combinations(points, 2)
        if brute_force.distance_m(points[src], points[dst]) <= 30
    ]
    df = make_df(
        spark, "id int, lat double, lon double", [(n, *p) for n, p in points.items()]
    )
    min_id_by_cluster = {}
    actual = {
        point_id: min_id_by_cluster.setdefault(cluster, point_id)
        for point_id, cluster in values(spatial.with_cluster(df, 30), "id", "cluster")
    }
    assert actual == brute_force.components(points, edges)


def test_gain_per_move_set_equals_modularity_change(spark):
    rng, nodes = Random(3), "abcdefghij"
    weights = {
        pair: rng.randint(1, 9) for pair in combinations(nodes, 2) if rng.random() < 0.6
    }
    edges = [
        (*pair[::step], weight) for pair, weight in weights.items() for step in (1, -1)
    ]
    degree = {
        node: sum(weight for src, _, weight in edges if src == node) for node in nodes
    }
    transitions = {node: rng.sample("XYZ", 2) for node in nodes}
    total_degree = sum(degree.values())
    candidates = nodes[:6]

    def compute_gain(moved_nodes: str) -> int:
        before, after = (
            {n: transitions[n][n in moved] for n in nodes}
            for moved in ("", moved_nodes)
        )
        delta = brute_force.compute_modularity(
            weights, after
        ) - brute_force.compute_modularity(weights, before)
        return round(delta * total_degree**2)

    moves = [
        (n, degree[n], *transitions[n], compute_gain(n) // 2, i)
        for i, n in enumerate(candidates)
    ]
    schema = "node string, degree int, community string, target string, gain bigint, last_set int"
    edges_df = make_df(spark, "src string, dst string, weight bigint", edges)
    result_df = modularity_gain_per_set(
        edges_df, make_df(spark, schema, moves), total_degree
    )
    assert values(result_df) == [(i, compute_gain(candidates[i:])) for i in range(6)]
