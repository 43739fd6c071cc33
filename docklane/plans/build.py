"""Full-refresh builds. Each step overwrites its table, so an interrupted build is safe to rerun."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.models import activity
from docklane.models.expectations import CHECKS, check_relations
from docklane.models.stations import trip_stations
from docklane.models.status import status_changes
from docklane.models.trips import stage_trips
from docklane.models.views import LAYERS, Views, register_sql_views
from docklane.models.weather import hourly_weather
from docklane.operators.checks import enforce_checks
from docklane.operators.rows import broadcast_if_small, union_all
from docklane.plans.loads import load_trip_files
from docklane.sources.archives import FIRST_MONTH, LAST_MONTH, land_archives
from docklane.storage.warehouse import Warehouse


def build_demand_mart(
    warehouse: Warehouse, trips: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build the demand and weather mart directly from cleaned trips, validating it on write."""
    station_activity = activity.station_hourly(
        activity.trips_hourly(stage_trips(trips)), trip_stations(trips)
    )
    demand = activity.demand_weather(station_activity, hourly_weather(staged_weather))
    return warehouse.demand_weather.replace(
        enforce_checks(demand, CHECKS["mart_demand_weather"])
    ).read()


def build_trip_models(
    warehouse: Warehouse, staged_trips: DataFrame, staged_weather: DataFrame
) -> dict[str, DataFrame]:
    """Write the station dimension, hourly activity and both marts, and return them by name."""
    station_dim = warehouse.trip_stations.replace(trip_stations(staged_trips)).read()
    hourly_trips = warehouse.trips_hourly.replace(
        activity.trips_hourly(staged_trips)
    ).read()

    stations, is_partitioned_by_day = broadcast_if_small(station_dim)
    station_activity = activity.station_hourly(hourly_trips, stations)
    station_activity = warehouse.station_hourly.replace(
        station_activity, is_partitioned_by_day
    ).read()

    weather, is_partitioned_by_day = broadcast_if_small(hourly_weather(staged_weather))
    demand = activity.demand_weather(station_activity, weather)
    demand = warehouse.demand_weather.replace(demand, is_partitioned_by_day).read()
    return {
        "trip_stations": station_dim,
        "trips_hourly": hourly_trips,
        "mart_station_hourly": station_activity,
        "mart_demand_weather": demand,
    }


def _summarize_relations(
    relations: Mapping[str, DataFrame], check_results: DataFrame
) -> DataFrame:
    """Return each relation's layer, row count and number of failed checks.

    Row counts are reused from ``check_results`` where available.
    """
    unchecked_counts = [
        df.agg(F.lit(name).alias("relation"), F.count("*").alias("row_count"))
        for name, df in relations.items()
        if name not in CHECKS
    ]
    layer = F.create_map(*map(F.lit, chain(*LAYERS.items())))[F.col("relation")]
    return (
        union_all([check_results, *unchecked_counts])
        .groupBy("relation", layer.alias("layer"))
        .agg(
            F.max("row_count").alias("row_count"),
            F.count_if(~F.col("passed")).alias("failed_checks"),
        )
    )


def build_models(
    warehouse: Warehouse, views: Views, trip_date: date | None = None
) -> dict[str, DataFrame]:
    """Build all nine models and return them by name.

    The staging layer comes from ``views``; the other two layers are written to the warehouse. If
    ``trip_date`` is set, only trips starting on that date are read.
    """
    models = views.models(name for name, layer in LAYERS.items() if layer == "staging")
    models["stage_trips"] = stage_trips(views.trips, trip_date)
    changes = status_changes(models["stage_station_status"])
    models["station_status_changes"] = warehouse.status_changes.replace(changes).read()
    return models | build_trip_models(
        warehouse, models["stage_trips"], models["stage_weather"]
    )


def build_warehouse(
    warehouse: Warehouse, views: Views, trip_date: date | None = None
) -> DataFrame:
    """Build and validate all nine models, returning each one's layer, row count and failed checks.

    All three layers are registered as SQL views. Failed checks are recorded in the audit directory
    and do not stop the build.
    """
    models = build_models(warehouse, views, trip_date)
    register_sql_views(models)
    return _summarize_relations(
        models, warehouse.check_results.replace(check_relations(models)).read()
    )


def archives_to_demand(
    warehouse: Warehouse,
    archives: DataFrame,
    staged_weather: DataFrame,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Extract archives to the landing directory, load the trip files and build the demand mart."""
    land_archives(archives, warehouse.landing_dir, first_month, last_month)
    return build_demand_mart(warehouse, load_trip_files(warehouse), staged_weather)
