"""Event-time streaming jobs that detect station status changes, stockouts and reporting gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.analytics.availability import find_zero_count_runs
from docklane.functions.clock import period_number, whole_seconds_between
from docklane.models.status import (
    LATENESS_THRESHOLD,
    READING_ORDER,
    station_readings,
    status_changes,
)
from docklane.operators.rows import max_row_per_key, union_all
from docklane.operators.timeline import with_next
from docklane.storage.warehouse import READING_FIELDS
from docklane.streaming.settling import WatermarkedStream

ALERT_AFTER = timedelta(minutes=30)


def _get_latest_readings(readings_df: DataFrame) -> DataFrame:
    return max_row_per_key(readings_df, ["station_id"], READING_ORDER)


def _filter_known_bike_count(readings_df: DataFrame) -> DataFrame:
    return station_readings(readings_df).filter(F.isnotnull("num_bikes_available"))


def _max_publish_time(readings_df: DataFrame) -> Column:
    return readings_df.agg(F.max("publish_time")).scalar()


class StatusChanges(WatermarkedStream):
    """Appends each station's first reading and every status change, with no retractions."""

    output_fields = READING_FIELDS

    def conclude(self, finalized_df: DataFrame, since: Column) -> DataFrame:
        return status_changes(finalized_df).filter(F.col("publish_time") >= since)

    def remember(self, finalized_df: DataFrame) -> DataFrame:
        return _get_latest_readings(finalized_df)


class EmptyAlerts(WatermarkedStream):
    """Appends one alert per stockout, at the first reading once it has lasted ``ALERT_AFTER``."""

    output_fields = (
        "station_id string, empty_since timestamp, alert_at timestamp, is_renting int"
    )

    def conclude(self, finalized_df: DataFrame, since: Column) -> DataFrame:
        """Interleave stockout deadlines with readings; alert at the next reading if still empty."""
        readings_df = _filter_known_bike_count(finalized_df)
        deadlines_df = find_zero_count_runs(
            readings_df, empty="num_bikes_available"
        ).select(
            "station_id",
            (F.col("run_start") + ALERT_AFTER).alias("publish_time"),
            F.col("run_start").alias("empty_since"),
            "run_end",
        )
        timeline_df = with_next(
            union_all([deadlines_df, readings_df]).withColumn(
                "is_reading", F.isnull("empty_since")
            ),
            ["station_id"],
            ["publish_time", "is_reading"],
            ["publish_time", "is_renting"],
        )
        alert_at = F.col("next.publish_time")
        still_empty = F.isnull("run_end") | (alert_at < F.col("run_end"))
        return timeline_df.filter(
            ~F.col("is_reading") & still_empty & (alert_at >= since)
        ).select(
            "station_id", "empty_since", alert_at.alias("alert_at"), "next.is_renting"
        )

    def remember(self, finalized_df: DataFrame) -> DataFrame:
        """Return the first and last reading of each ongoing stockout to retain as state.

        These determine when the stockout started and whether its alert has already fired.
        """
        readings_df = _filter_known_bike_count(finalized_df)
        last_stocked_df = (
            readings_df.filter("num_bikes_available != 0")
            .groupBy("station_id")
            .agg(F.max("publish_time").alias("last_stocked"))
        )
        reading = F.struct(*READING_ORDER)
        return (
            readings_df.filter("num_bikes_available = 0")
            .join(last_stocked_df, "station_id", "left")
            .filter("last_stocked is null or publish_time > last_stocked")
            .groupBy("station_id")
            .agg(F.array(F.min(reading), F.max(reading)).alias("ends"))
            .select("station_id", F.inline("ends"))
        )


class StationSilences(WatermarkedStream):
    """Detects gaps in each station's reporting.

    A gap is recorded once other stations advance event time past the deadline for the next
    reading, and again when reporting resumes.
    """

    output_fields = "station_id string, last_seen timestamp, resumed_at timestamp"

    def conclude(self, finalized_df: DataFrame, since: Column) -> DataFrame:
        # A gap is longer than one period, so only each period's first and last timestamps matter.
        periods_df = finalized_df.groupBy(
            "station_id", period_number("publish_time", LATENESS_THRESHOLD)
        ).agg(
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        station_window = Window.partitionBy("station_id").orderBy("first_seen")
        gaps_df = periods_df.select(
            "station_id",
            "last_seen",
            F.lead("first_seen").over(station_window).alias("resumed_at"),
        )

        deadline = F.col("last_seen") + LATENESS_THRESHOLD
        resumed_at = F.col("resumed_at")
        previous_df = finalized_df.filter(F.col("publish_time") < since)
        was_overdue = F.coalesce(
            _max_publish_time(previous_df) > deadline, F.lit(False)
        )
        is_newly_overdue = (
            resumed_at.isNull()
            & (_max_publish_time(finalized_df) > deadline)
            & ~was_overdue
        )
        return gaps_df.filter((resumed_at > deadline) | is_newly_overdue)

    def remember(self, finalized_df: DataFrame) -> DataFrame:
        return _get_latest_readings(finalized_df)

    def result(self) -> DataFrame:
        """Return one row per reporting gap, including its end time if recorded."""
        return (
            self.output.read()
            .groupBy("station_id", "last_seen")
            .agg(F.max("resumed_at").alias("resumed_at"))
            .withColumn("silent_sec", whole_seconds_between("last_seen", "resumed_at"))
        )
