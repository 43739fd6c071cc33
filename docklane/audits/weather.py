"""Weather audits: payload consistency, coverage gaps and their impact on demand data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.clock import month_start
from docklane.functions.numbers import sum_where
from docklane.models.weather import MEASURES
from docklane.operators.rows import stack_rows
from docklane.sources.raw import WEATHER_MEASURES
from docklane.sources.weather import (
    LOCATIONS,
    Location,
    parse_hourly_arrays,
    create_locations_df,
)


def audit_payloads(responses: DataFrame) -> DataFrame:
    """Check that each measure array in each response has the same length as the time array."""
    measure_lengths = [
        {"measure": F.lit(name), "value_count": F.array_size(f"hourly.{name}")}
        for name in WEATHER_MEASURES
    ]
    parsed = responses.withColumn(
        "hourly", parse_hourly_arrays(F.col("payload"))
    ).withColumn("time_count", F.array_size("hourly.time"))
    time_count = F.col("time_count")
    value_count = F.col("value_count")
    verdict = (
        F.when(time_count.isNull(), "unusable")
        .when(value_count.isNull(), "absent")
        .when(value_count == 0, "empty")
        .when(value_count < time_count, "short")
        .when(value_count > time_count, "long")
        .otherwise("ok")
    )
    return stack_rows(
        parsed, ["fetch_id", "city", "time_count"], *measure_lengths
    ).select(
        "fetch_id",
        "measure",
        "city",
        "time_count",
        "value_count",
        verdict.alias("verdict"),
    )


def match_rate(hourly_activity: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Compute the share of hourly activity rows with matching weather, per city and month."""
    join_keys = ["city", "activity_hour"]
    weather_hours = staged_weather.select(
        "city",
        F.col("weather_hour").alias("activity_hour"),
        F.lit(True).alias("covered"),
    ).distinct()
    is_unmatched = F.isnull("covered")
    matched_rows = sum_where(~is_unmatched, F.col("rows"))
    return (
        hourly_activity.groupBy(*join_keys)
        .agg(F.count("*").alias("rows"), F.sum("departures").alias("departures"))
        .join(weather_hours, join_keys, "left")
        .groupBy("city", month_start("activity_hour").alias("month"))
        .agg(
            F.sum("rows").alias("demand_rows"),
            matched_rows.alias("matched_rows"),
            (matched_rows / F.sum("rows")).alias("match_rate"),
            F.count_if(is_unmatched).alias("missing_hours"),
            sum_where(is_unmatched, F.col("departures")).alias("unmatched_departures"),
        )
    )


def build_fetch_plan(
    weather: DataFrame,
    first_day: date,
    last_day: date,
    locations: Sequence[Location] = LOCATIONS,
) -> DataFrame:
    """Return the requests (location and date range) needed to backfill hourly ``weather``.

    An hour counts as missing unless it has all five measures. Consecutive dates with missing
    hours are grouped into one request.
    """
    complete_hours = weather.dropna(subset=list(MEASURES))
    hours_per_day = complete_hours.groupBy(
        "city", F.to_date("activity_hour").alias("day")
    ).count()
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("city").orderBy("day")
    )
    return (
        create_locations_df(weather.sparkSession, locations)
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .join(hours_per_day, ["city", "day"], "left")
        .withColumn("missing", 24 - F.coalesce("count", F.lit(0)))
        .filter("missing > 0")
        .withColumn("streak", streak_id)
        .groupBy(*Location._fields, "streak")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("missing").alias("missing_hours"),
        )
        .drop("streak")
    )
