"""Bike and dock availability over time, derived from the station status stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from docklane.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
    whole_seconds_between,
)
from docklane.functions.numbers import sum_where
from docklane.models.stations import join_feed_stations
from docklane.models.status import (
    LATENESS_THRESHOLD,
    TRACKED_FIELDS,
    status_runs,
    tracked_readings,
)
from docklane.operators.rows import max_row_per_key, stack_rows
from docklane.operators.timeline import collapse_runs, apply_bounded_window


def build_status_intervals(staged_status: DataFrame) -> DataFrame:
    """Convert the status change history to validity intervals, dropping zero-length intervals."""
    return (
        status_runs(staged_status)
        .filter(~F.col("run_start").eqNullSafe(F.col("run_end")))
        .select(
            "station_id",
            F.col("run_start").alias("valid_from"),
            F.col("run_end").alias("valid_to"),
            F.isnull("run_end").alias("is_current"),
            *TRACKED_FIELDS,
        )
    )


def hourly_availability(
    readings: DataFrame, max_age: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute observed, empty and full seconds and time-weighted mean bikes per station and hour.

    A reading is valid until the next one, for at most ``max_age``, so longer gaps count as
    unobserved instead of being forward-filled.
    """

    def add_end_time(df: DataFrame, window: WindowSpec) -> DataFrame:
        next_time = F.lead("publish_time").over(window)
        return df.withColumn(
            "until", F.least(next_time, F.col("publish_time") + max_age)
        )

    def sum_seconds_where(condition: Column) -> Column:
        return sum_where(condition, F.col("span")) / MICROS_PER_SECOND

    hours = F.sequence(
        period_number("publish_time", HOUR), period_number("until", HOUR)
    )
    hour = F.col("status_hour")
    bikes = F.col("num_bikes_available")
    overlap_micros = micros_between(
        F.greatest("publish_time", hour), F.least("until", hour + HOUR)
    )
    weighted_sum = F.sum(bikes.cast("double") * F.col("span"))
    return (
        apply_bounded_window(
            readings, ["station_id"], ["publish_time"], add_end_time, after=max_age
        )
        .withColumn("hour_no", F.explode(hours))
        .withColumn("status_hour", period_start(F.col("hour_no"), HOUR))
        .withColumn("span", overlap_micros)
        .filter("span > 0")
        .groupBy("station_id", "status_hour")
        .agg(
            sum_seconds_where(F.lit(True)).alias("covered_sec"),
            sum_seconds_where(bikes == 0).alias("empty_sec"),
            sum_seconds_where(F.col("num_docks_available") == 0).alias("full_sec"),
            F.try_divide(
                weighted_sum, sum_where(bikes.isNotNull(), F.col("span"))
            ).alias("avg_bikes"),
        )
    )


def find_zero_count_runs(readings: DataFrame, **count_cols: str) -> DataFrame:
    """Find runs of consecutive zero counts per station and ``kind``, ignoring null counts."""
    projections = [
        {"kind": F.lit(kind), "is_zero": F.col(name) == 0}
        for kind, name in count_cols.items()
    ]
    zero_flags = stack_rows(
        readings, ["station_id", "publish_time"], *projections
    ).dropna(subset="is_zero")
    return collapse_runs(
        zero_flags, ["station_id", "kind"], "publish_time", ["is_zero"]
    ).filter("is_zero")


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Return intervals when a station was ``empty`` or ``full``; ongoing ones have a null end."""
    return find_zero_count_runs(
        readings, empty="num_bikes_available", full="num_docks_available"
    ).select(
        "station_id",
        "kind",
        F.col("run_start").alias("started_at"),
        F.col("run_end").alias("ended_at"),
        whole_seconds_between("run_start", "run_end").alias("duration_sec"),
        F.col("run_rows").alias("readings"),
    )


def fleet_snapshots(
    staged_status: DataFrame,
    stations: DataFrame,
    max_age: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """Build hourly docked fleet snapshots per city from each station's latest fresh reading.

    A reading only applies to the next hourly snapshot, so most are filtered out before parsing.
    """
    previous_instant = F.col("publish_time") - timedelta(microseconds=1)
    fresh_readings = (
        tracked_readings(staged_status)
        .withColumn(
            "snapshot_at", period_start(period_number(previous_instant, HOUR) + 1, HOUR)
        )
        .filter(F.col("snapshot_at") <= F.col("publish_time") + max_age)
    )
    latest_readings = max_row_per_key(
        fresh_readings, ["station_id", "snapshot_at"], ["publish_time", *TRACKED_FIELDS]
    )
    count_cols = {
        "bikes": "num_bikes_available",
        "ebikes": "num_ebikes_available",
        "disabled_bikes": "num_bikes_disabled",
        "free_docks": "num_docks_available",
    }
    return (
        join_feed_stations(latest_readings, stations)
        .groupBy("city", "snapshot_at")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(F.col("is_renting") == 0).alias("not_renting"),
            *(
                F.sum(F.coalesce(name, F.lit(0))).alias(alias)
                for alias, name in count_cols.items()
            ),
        )
    )
