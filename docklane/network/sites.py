"""Group station ids that differ due to renumbering, small moves or dropped zeros into sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.geo import is_placeholder_position
from docklane.operators.rows import with_group_aggregates
from docklane.operators.spatial import with_cluster
from docklane.storage.scratch import materialize

SITE_RADIUS_M = 30.0


def station_sites(
    trips: DataFrame, stations: DataFrame, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Return each station with its site's key (minimum id), station count and total departures.

    A site is a connected component of stations, where stations within ``radius_m`` are linked.
    Each station with placeholder coordinates forms its own site.
    """
    departures = trips.groupBy(F.col("start_station_id").alias("station_id")).count()
    stations = materialize(
        stations.select("station_id", "lat", "lon").join(
            departures, "station_id", "left"
        ),
        "trip-stations",
    )
    is_placeholder = is_placeholder_position(F.col("lat"), F.col("lon"))
    singleton_cluster = F.concat(F.lit("station "), "station_id")
    clustered = with_cluster(stations.filter(~is_placeholder), radius_m).unionByName(
        stations.filter(is_placeholder).withColumn("cluster", singleton_cluster)
    )
    return with_group_aggregates(
        clustered,
        ["cluster"],
        F.min("station_id").alias("site_key"),
        F.count("*").alias("site_size"),
        F.sum(F.coalesce("count", F.lit(0))).alias("site_departures"),
    ).drop("cluster", "lat", "lon", "count")
