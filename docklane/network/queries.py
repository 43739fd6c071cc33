"""Network analysis queries over a ``source``: a raw data directory or ``StoredViews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklane.analytics.stations import feed_links
from docklane.models.views import Source, resolve_views
from docklane.network import flows, rebalancing, sites


def station_flow_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score stations with PageRank to show where bikes tend to end up."""
    return flows.flow_rank(resolve_views(spark, source).trips)


def dominant_flow_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Divide the network into regions based on each station's most frequent destination."""
    return flows.dominant_regions(resolve_views(spark, source).trips)


def station_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect service zones: groups of stations that mostly exchange bikes among themselves."""
    return flows.communities(resolve_views(spark, source).trips)


def hub_travel_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every station."""
    return flows.hub_travel_times(resolve_views(spark, source).trips)


def station_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster trip station ids into physical sites."""
    views = resolve_views(spark, source)
    return sites.station_sites(views.trips, views.trip_stations)


def rebalancing_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan nightly van moves from stations that gained bikes to stations that lost them."""
    views = resolve_views(spark, source, keep_trips=True)
    station_mapping = feed_links(views.trip_stations, views.stage_station_info)
    imbalances = rebalancing.nightly_needs(
        views.trips, views.trip_stations, station_mapping, views.readings
    )
    return rebalancing.plan_moves(imbalances)
