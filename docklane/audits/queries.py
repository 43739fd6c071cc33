"""Audit queries. Each runs on a ``source``: a folder of raw tables, or ``StoredViews``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docklane.audits import landing, status, trips, weather
from docklane.audits.grain import find_duplicate_keys
from docklane.audits.totals import reconcile
from docklane.models.expectations import CHECKS, check_relations
from docklane.models.trips import DEFAULT_RULES, sifted_trips
from docklane.models.views import Source, StoredViews, resolve_views
from docklane.models.weather import hourly_weather, stage_weather
from docklane.operators.rows import union_all
from docklane.plans.refresh import LOOKBACK_DAYS
from docklane.plans.replay import build_refreshed_warehouse
from docklane.sources.weather import weather_rows
from docklane.storage.warehouse import Warehouse


def declared_quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run every not-null, unique and accepted-values check on the staging and mart models."""
    return check_relations(resolve_views(spark, source).models(CHECKS)).drop(
        "row_count"
    )


def daily_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the daily totals of each stored hourly table against the clean trips.

    If ``source`` is a folder of raw tables, replay a build and a daily refresh first, then
    reconcile the resulting tables.
    """
    if isinstance(source, str):
        source = StoredViews(build_refreshed_warehouse(spark, source), source)
        clean_trips = sifted_trips(source.raw("raw_trips"))
    else:
        clean_trips = source.trips
    hourly_tables = source.models(
        ["trips_hourly", "mart_station_hourly", "mart_demand_weather"]
    )
    return reconcile(clean_trips, hourly_tables)


def archive_month_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report trip archive coverage by city and month, to detect gaps before loading."""
    return landing.archive_coverage(resolve_views(spark, source).raw("trip_archives"))


def trip_file_header_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check landed files for header drift, ragged rows and file names that the loader skips."""
    return landing.audit_headers(resolve_views(spark, source).raw("trip_files"))


def quarantine_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine the raw records dropped by cleaning, and return each rejection reason."""
    rejected = trips.rejected_records(resolve_views(spark, source).raw("raw_trips"))
    quarantined = Warehouse.fresh(spark).quarantine.replace(rejected).read()
    return quarantined.select("ride_id", "source_path", "landed_at", "reason")


def trip_load_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count records read, kept, dropped and too late for the daily refresh, per landed file."""
    return trips.load_counts(
        resolve_views(spark, source).raw("raw_trips"), LOOKBACK_DAYS
    )


def trip_landing_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Report trip landing delays in days, to help size the daily refresh's lookback window."""
    return trips.landing_delays(resolve_views(spark, source).raw("raw_trips"))


def grain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys that violate their table's grain, separating exact duplicates from conflicts."""
    views = resolve_views(spark, source)
    status_key = ("station_id", "publish_time")
    return union_all(
        [
            find_duplicate_keys("raw_trips", views.raw("raw_trips"), "ride_id"),
            find_duplicate_keys(
                "stage_station_info", views.stage_station_info, "station_id"
            ),
            find_duplicate_keys(
                "stage_weather", views.stage_weather, "city", "weather_hour"
            ),
            find_duplicate_keys(
                "stage_station_status", views.stage_station_status, *status_key
            ),
        ]
    )


def status_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed, empty and cached poll responses per feed and hour."""
    return status.feed_health(resolve_views(spark, source).raw("status_feeds"))


def status_field_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing and unparseable values per status field and day."""
    return status.audit_fields(resolve_views(spark, source).raw("status_messages"))


def status_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report hourly status stream health: redeliveries, late arrivals and stale stations."""
    return status.audit_deliveries(resolve_views(spark, source).raw("status_messages"))


def weather_payload_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each weather response's measure arrays exist and align with its time array."""
    return weather.audit_payloads(resolve_views(spark, source).raw("weather_payloads"))


def weather_match_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of demand rows with matching weather, per city and month."""
    views = resolve_views(spark, source)
    return weather.match_rate(views.trips_hourly, views.stage_weather)


def weather_fetch_plan(
    spark: SparkSession,
    source: Source,
    first_day: date = DEFAULT_RULES.first_day,
    last_day: date = DEFAULT_RULES.last_day,
) -> DataFrame:
    """List the locations and date ranges left to fetch after merging all existing responses."""
    views = resolve_views(spark, source)
    fetched = stage_weather(weather_rows(views.raw("weather_payloads")))
    merged = hourly_weather(views.stage_weather.unionByName(fetched))
    return weather.build_fetch_plan(merged, first_day, last_day)


def city_rule_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find stations whose trip file paths and coordinates map to different cities."""
    views = resolve_views(spark, source)
    return trips.city_conflicts(views.trips, views.trip_stations)
