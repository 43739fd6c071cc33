"""Read JSON response files saved by a fetcher into the raw response table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.sources.weather import LOCATIONS, Location, create_locations_df


def read_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<feed>/*.json``, using each file's modification time as ``fetched_at``."""
    path = F.col("_metadata.file_path")
    files = spark.read.text(f"{folder}/*", wholetext=True, pathGlobFilter="*.json")
    return files.select(
        F.xxhash64(F.substring_index(path, "/", -2)).alias("fetch_id"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("feed"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"),
    )


def read_weather_responses(
    spark: SparkSession, folder: str, places: Sequence[Location] = LOCATIONS
) -> DataFrame:
    """Read ``<folder>/<city>/*.json`` and add each city's request coordinates."""
    return (
        read_feed_responses(spark, folder)
        .withColumnRenamed("feed", "city")
        .join(create_locations_df(spark, places), "city", "left")
        .select("fetch_id", *Location._fields, "fetched_at", "payload")
    )
