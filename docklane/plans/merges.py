"""Idempotent, order-independent upserts of trip corrections and weather revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import month_start
from docklane.models.trips import (
    DEFAULT_RULES,
    VERSION_ORDER,
    TripRules,
    get_valid_versions,
)
from docklane.models.weather import REVISION_ORDER, stage_weather
from docklane.storage.upsert import upsert, upsert_across_partitions
from docklane.storage.warehouse import Warehouse


def merge_trips(
    warehouse: Warehouse, raw_trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> None:
    """Upsert raw trips by ride ID, keeping the most recently landed valid version."""
    versions = get_valid_versions(raw_trips, rules, carry=("landed_at",)).filter(
        rules.in_scope()
    )
    latest_first = [F.desc("landed_at"), *VERSION_ORDER]
    upsert_across_partitions(
        warehouse.merged_trips, versions, ["ride_id"], latest_first
    )


def merge_weather(warehouse: Warehouse, raw_weather: DataFrame) -> None:
    """Upsert raw weather by city and hour, keeping the most recently loaded row."""
    staged_weather = stage_weather(raw_weather).filter(F.isnotnull("weather_hour"))
    upsert(
        warehouse.weather_hours,
        staged_weather.withColumn("month", month_start("weather_hour")),
        ["city", "weather_hour"],
        [F.desc(name) for name in REVISION_ORDER],
    )
