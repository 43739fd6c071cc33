"""Backfill the hourly tables for trips that arrived too late for the daily refresh."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import is_in_dates
from docklane.models.activity import (
    ACTIVITY,
    GRAIN,
    hourly_activity_for_days,
    demand_weather,
    station_hourly,
)
from docklane.models.stations import trip_stations
from docklane.models.trips import DEFAULT_RULES, TripRules, get_valid_versions
from docklane.models.weather import hourly_weather
from docklane.storage.scratch import Scratch, materialize_with_metrics
from docklane.storage.warehouse import Warehouse


def find_affected_days(
    raw_trips: DataFrame, late_trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> list[date]:
    """Return the days potentially affected by ``late_trips``, a subset of ``raw_trips``.

    A late record can supersede an earlier version of its ride, so the days of every valid version
    are included.
    """
    with Scratch(raw_trips.sparkSession, "late-rides") as scratch:
        late_ride_ids = scratch.keep(late_trips.select("ride_id").distinct())
        versions = get_valid_versions(
            raw_trips.join(late_ride_ids, "ride_id", "left_semi"), rules
        )
        return versions.agg(rules.days_touched()).first()[0]


def _diff_by_day(old: DataFrame, new: DataFrame) -> DataFrame:
    join_keys = [*GRAIN, "activity_date"]
    joined = old.select(*join_keys, F.struct(*ACTIVITY).alias("old")).join(
        new.select(*join_keys, F.struct(*ACTIVITY).alias("new")), join_keys, "full"
    )
    return (
        joined.groupBy("activity_date")
        .agg(
            F.count_if(F.isnull("old")).alias("rows_added"),
            F.count_if(F.isnull("new")).alias("rows_removed"),
            F.count_if(F.col("old") != F.col("new")).alias("rows_changed"),
            F.sum(F.coalesce("old.departures", F.lit(0))).alias("old_departures"),
            F.sum(F.coalesce("new.departures", F.lit(0))).alias("new_departures"),
        )
        .filter("rows_added + rows_removed + rows_changed > 0")
    )


class _RepairPlan(NamedTuple):
    """The ``days`` with stale activity, their recomputed ``rows`` and a per-day diff ``report``."""

    days: list[date]
    rows: DataFrame
    report: DataFrame


def _plan_repair(
    scratch: Scratch, existing: DataFrame, recomputed: DataFrame
) -> _RepairPlan:
    recomputed = scratch.keep(recomputed)
    report, metrics = materialize_with_metrics(
        _diff_by_day(existing, recomputed),
        "repair-report",
        days=F.collect_set("activity_date"),
    )
    days = metrics["days"]
    return _RepairPlan(
        days, recomputed.filter(is_in_dates("activity_date", days)), report
    )


def repair_trips_hourly(
    warehouse: Warehouse,
    trips: DataFrame,
    days: Collection[date],
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute ``days`` from clean trips, overwrite changed partitions and return a diff report.

    The diff is against the table's current contents, so a rerun completes an interrupted repair.
    """
    hourly_table = warehouse.trips_hourly
    with Scratch(warehouse.spark, "repair") as scratch:
        plan = _plan_repair(
            scratch,
            hourly_table.read(days),
            hourly_activity_for_days(trips, days, rules),
        )
        hourly_table.replace_days(plan.days, plan.rows)
    return plan.report


def repair_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    staged_weather: DataFrame,
    days: Collection[date],
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Like ``repair_trips_hourly``, but also rebuild the station dimension and repair both marts.

    The same days are overwritten in all three hourly tables. Hourly activity is written last so
    that a rerun after an interruption still detects those days as stale.
    """
    hourly_table = warehouse.trips_hourly
    station_dim = warehouse.trip_stations.replace(trip_stations(trips)).read()
    with Scratch(warehouse.spark, "repair") as scratch:
        plan = _plan_repair(
            scratch,
            hourly_table.read(days),
            hourly_activity_for_days(trips, days, rules),
        )
        station_activity = station_hourly(plan.rows, station_dim)
        demand = demand_weather(station_activity, hourly_weather(staged_weather))
        warehouse.demand_weather.replace_days(plan.days, demand)
        warehouse.station_hourly.replace_days(plan.days, station_activity)
        hourly_table.replace_days(plan.days, plan.rows)
    return plan.report
