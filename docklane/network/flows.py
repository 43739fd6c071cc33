"""Analyses of the trip graph, where each trip is an edge from its start to its end station.

Trips are aggregated by route once, so the iterative algorithms run on routes instead of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.operators.communities import find_communities
from docklane.operators.graph import (
    get_nodes,
    page_rank,
    shortest_paths,
    with_component,
)
from docklane.operators.percentiles import percentiles
from docklane.operators.rows import (
    first_per_key,
    literal_rows,
    stack_rows,
    with_group_aggregates,
)
from docklane.storage.scratch import materialize

MIN_TRIPS_PER_LEG = 3


def _to_edges(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed(
        {"start_station_id": "src", "end_station_id": "dst"}
    )


def _aggregate_routes(trips: DataFrame) -> DataFrame:
    route_counts = (
        _to_edges(trips).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    return materialize(route_counts, "routes")


def flow_rank(trips: DataFrame) -> DataFrame:
    """Return each station's trip-weighted PageRank score with its departure and arrival counts."""
    routes = _aggregate_routes(trips)
    weight = F.col("weight")
    zero = F.lit(0).cast("bigint")
    departure_cols = {"node": F.col("src"), "departures": weight, "arrivals": zero}
    arrival_cols = {"node": F.col("dst"), "departures": zero, "arrivals": weight}
    traffic = (
        stack_rows(routes, [], departure_cols, arrival_cols)
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return (
        page_rank(routes).join(traffic, "node").withColumnRenamed("node", "station_id")
    )


def _assign_regions(routes: DataFrame) -> DataFrame:
    top_routes = first_per_key(
        routes.filter("src != dst"), ["src"], [F.desc("weight"), "dst"]
    )
    top_destinations = top_routes.select(
        F.col("src").alias("node"), F.col("dst").alias("top_destination")
    )
    return with_component(
        get_nodes(routes).join(top_destinations, "node", "left"), "node", top_routes
    )


def _with_key_and_size(nodes: DataFrame, group_col: str, prefix: str) -> DataFrame:
    key = F.min("node").alias(f"{prefix}_key")
    size = F.count("*").alias(f"{prefix}_size")
    with_aggregates = with_group_aggregates(nodes, [group_col], key, size)
    return with_aggregates.drop(group_col).withColumnRenamed("node", "station_id")


def dominant_regions(trips: DataFrame) -> DataFrame:
    """Find the connected components formed by linking each station to its top destination."""
    return _with_key_and_size(
        _assign_regions(_aggregate_routes(trips)), "component", "region"
    )


def communities(trips: DataFrame) -> DataFrame:
    """Detect connected communities of stations that mostly exchange bikes among themselves.

    The search is initialized with the dominant regions and never decreases their modularity.
    """
    routes = _aggregate_routes(trips)
    initial = _assign_regions(routes).select(
        "node", F.col("component").alias("community")
    )
    return _with_key_and_size(
        find_communities(routes, initial), "community", "community"
    )


def hub_travel_times(trips: DataFrame, min_trips: int = MIN_TRIPS_PER_LEG) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every station.

    Only routes with at least ``min_trips`` trips are used, each weighted by its median trip
    duration. Unreachable stations have nulls.
    """
    route_medians = percentiles(
        _to_edges(trips), ["src", "dst"], "trip_duration_sec", {"cost": 50}
    )
    routes = materialize(route_medians, "timed-routes")
    departures = routes.groupBy("src").agg(F.sum("rows").alias("departures"))
    hub_rows = departures.orderBy(F.desc("departures"), "src").select("src").head(1)
    frequent_routes = routes.filter(F.col("rows") >= min_trips)
    paths = shortest_paths(
        frequent_routes, literal_rows(trips.sparkSession, "node string", hub_rows)
    )
    return (
        get_nodes(routes)
        .join(paths, "node", "left")
        .select(
            F.col("node").alias("station_id"),
            F.lit(hub_rows[0].src if hub_rows else None).cast("string").alias("hub_id"),
            F.col("cost").alias("travel_sec"),
            "legs",
        )
    )
