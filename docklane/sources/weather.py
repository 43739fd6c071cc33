"""Parse weather responses, which hold an array of timestamps and a parallel array per measure."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.functions.json_text import parse_object
from docklane.operators.rows import literal_rows
from docklane.sources.raw import WEATHER_MEASURES


class Location(NamedTuple):
    """The coordinates used to request a city's weather."""

    city: str
    latitude: float
    longitude: float


# The centres of the two cities.
LOCATIONS = (Location("nyc", 40.7128, -74.0060), Location("jc", 40.7178, -74.0431))


def create_locations_df(
    spark: SparkSession, locations: Sequence[Location]
) -> DataFrame:
    """Create a DataFrame with one row per location."""
    return literal_rows(
        spark, "city string, latitude double, longitude double", locations
    )


def parse_hourly_arrays(payload: Column) -> Column:
    """Parse the payload's hourly arrays into a struct. Missing or non-array fields are null.

    Measures are parsed as variants so that one malformed element does not null the whole array.
    """
    measures = ", ".join(f"{name} array<variant>" for name in WEATHER_MEASURES)
    return parse_object(payload, f"hourly struct<time array<string>, {measures}>")[
        "hourly"
    ]


def _variant_to_number(variant: Column) -> Column:
    """Cast a numeric variant via JSON text; a direct cast also accepts ``"1"`` and ``true``."""
    return F.to_json(variant).try_cast("double")


def weather_rows(responses: DataFrame) -> DataFrame:
    """Explode each response to one row per timestamp, padding short measure arrays with nulls."""
    location_cols = Location._fields
    hourly = F.col("hourly")
    measure_arrays = [
        F.coalesce(hourly[name], F.array()).alias(name) for name in WEATHER_MEASURES
    ]
    hours = F.slice(
        F.arrays_zip(hourly["time"].alias("time"), *measure_arrays),
        1,
        F.array_size(hourly["time"]),
    )
    return (
        responses.withColumn("hourly", parse_hourly_arrays(F.col("payload")))
        .select(
            "fetch_id",
            *location_cols,
            "fetched_at",
            F.posexplode(hours).alias("item_no", "hour"),
        )
        .select(
            "fetch_id",
            "item_no",
            *location_cols,
            "hour.time",
            *(
                _variant_to_number(F.col("hour")[name]).alias(name)
                for name in WEATHER_MEASURES
            ),
            F.col("fetched_at").alias("ingest_ts"),
        )
    )
