"""Data quality checks declared for each relation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.geo import CITIES
from docklane.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from docklane.operators.rows import union_all

_KNOWN_CITY = AcceptedValues("city", CITIES)

CHECKS = {
    "stage_trips": (NotNull("ride_id"), _KNOWN_CITY),
    "stage_weather": (NotNull("weather_hour"),),
    "stage_station_status": (NotNull("station_id"), NotNull("publish_time")),
    "stage_station_info": (NotNull("station_id"), Unique("station_id"), _KNOWN_CITY),
    "mart_station_hourly": (NotNull("station_id"), NotNull("departures")),
    "mart_demand_weather": (NotNull("departures"), _KNOWN_CITY),
}


def check_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks declared for the given ``relations`` and return the results."""
    return union_all(
        run_checks(df, CHECKS[name]).select(F.lit(name).alias("relation"), "*")
        for name, df in relations.items()
        if name in CHECKS
    )
