"""Hourly weather models with parsed timestamps and unit-suffixed measure columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import hour_start
from docklane.functions.parsing import parse_minute
from docklane.operators.rows import first_per_key, max_row_per_key, union_all
from docklane.sources.raw import WEATHER_MEASURES

MEASURES = ("temp_c", "humidity_pct", "precip_mm", "wind_kmh", "snow_cm")

# Deduplication keeps the latest load per city and hour; the highest measures break ties.
REVISION_ORDER = ("ingest_ts", *MEASURES)


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Stage every weather row; ``weather_hour`` is null where ``time`` cannot be parsed."""
    return raw_weather.select(
        "city",
        "latitude",
        "longitude",
        hour_start(parse_minute(F.col("time"))).alias("weather_hour"),
        *(
            F.col(raw_name).alias(name)
            for raw_name, name in zip(WEATHER_MEASURES, MEASURES)
        ),
        "ingest_ts",
    )


def hourly_weather(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per ``city`` and ``activity_hour``, without time zone conversion.

    The join key is therefore unique, so a join cannot fan out demand rows.
    """
    valid_rows = staged.filter(F.isnotnull("weather_hour"))
    return max_row_per_key(valid_rows, ["city", "weather_hour"], REVISION_ORDER).select(
        "city", F.col("weather_hour").alias("activity_hour"), *MEASURES
    )


def apply_revisions(staged: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into staged weather, keeping the latest load for each revised hour."""
    keys = ["city", "weather_hour"]
    versions = union_all([staged.join(revisions, keys, "left_semi"), revisions])
    city_coords = max_row_per_key(
        staged, ["city"], ["ingest_ts", "latitude", "longitude"]
    )
    latest = max_row_per_key(versions, keys, REVISION_ORDER)
    revised = latest.join(city_coords.drop("ingest_ts"), "city", "left")
    return (
        staged.join(revisions, keys, "left_anti")
        .unionByName(revised)
        .select(*staged.columns)
    )


def to_local_time(weather: DataFrame, time_zone: str) -> DataFrame:
    """Convert ``activity_hour`` from UTC to ``time_zone``, keeping UTC as ``weather_hour_utc``.

    When daylight saving time ends, two UTC hours map to one local hour; the earlier one is used.
    """
    localized = weather.withColumns(
        {
            "weather_hour_utc": F.col("activity_hour"),
            "activity_hour": F.from_utc_timestamp("activity_hour", time_zone),
        }
    )
    return first_per_key(localized, ["city", "activity_hour"], ["weather_hour_utc"])
