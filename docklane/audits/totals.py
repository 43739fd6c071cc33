"""Reconciliation of the hourly tables against the clean trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.models.trips import explode_trip_events
from docklane.operators.rows import union_all

_TOTAL_COLUMNS = ("trips_started", "trips_ended", "departures", "arrivals")


def reconcile(trips: DataFrame, hourly_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each hourly table's daily departures and arrivals with trip start and end counts.

    ``agrees`` is always true after a full build. An incrementally refreshed table diverges on
    dates whose trips landed after the lookback window; those dates need a repair.
    """
    expected_counts = (
        explode_trip_events(trips)
        .groupBy(F.to_date("seen_at").alias("activity_date"))
        .agg(
            F.count_if("is_departure").alias("trips_started"),
            F.count_if(~F.col("is_departure")).alias("trips_ended"),
        )
        .withColumn("relation", F.explode(F.lit(list(hourly_tables))))
    )
    actual_counts = (
        df.select(
            F.lit(name).alias("relation"), "activity_date", "departures", "arrivals"
        )
        for name, df in hourly_tables.items()
    )
    return (
        union_all([expected_counts, *actual_counts])
        .groupBy("relation", "activity_date")
        .agg(
            *(F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in _TOTAL_COLUMNS)
        )
        .withColumn(
            "agrees", F.expr("departures = trips_started and arrivals = trips_ended")
        )
    )
