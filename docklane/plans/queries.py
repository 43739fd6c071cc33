"""Jobs that read the raw tables in ``data_dir`` and run against an empty warehouse.

Incremental jobs need existing state, so they replay the raw rows in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklane.functions.clock import timestamp_literal
from docklane.models.dictionary import data_dictionary
from docklane.models.trips import clean_trips, stage_trips
from docklane.models.views import Views, register_sql_views
from docklane.operators.rows import literal_rows, union_all
from docklane.plans import build, polls, refresh, reload, repair, replay
from docklane.plans.corrections import apply_corrections
from docklane.plans.history import extend_status_history
from docklane.plans.loads import load_trips
from docklane.plans.merges import merge_trips, merge_weather
from docklane.plans.replay import AS_OF, PREVIOUS_RUN
from docklane.sources.deliveries import split_at_boundaries, split_evenly
from docklane.sources.raw import read_raw
from docklane.sources.weather import weather_rows
from docklane.storage.scratch import Scratch, materialize
from docklane.storage.table import TARGET_FILE_BYTES
from docklane.storage.warehouse import Warehouse

SAMPLE_DAY = date(2025, 5, 1)
DELIVERY_BOUNDARIES = (datetime(2026, 5, 1), PREVIOUS_RUN)
INITIAL_LOAD_CUTOFFS = {
    "raw_trips": ("landed_at", PREVIOUS_RUN),
    "station_feeds": ("fetched_at", PREVIOUS_RUN),
    "weather_payloads": ("fetched_at", datetime(2026, 6, 8)),
}


def archives_to_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip pipeline end to end: extract archives, clean trips and build the demand mart."""
    views = Views(spark, data_dir)
    archives = views.raw("trip_archives")
    return build.archives_to_demand(
        Warehouse.fresh(spark), archives, views.stage_weather
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all nine models and return a summary of each."""
    return build.build_warehouse(
        Warehouse.fresh(spark), Views(spark, data_dir, keep_trips=True)
    )


def build_sample_day(
    spark: SparkSession,
    data_dir: str,
    day: date = SAMPLE_DAY,
    limit_to_day: bool = True,
) -> DataFrame:
    """Build the trip models from one day of the trip table, for low-cost development runs."""
    warehouse = Warehouse.fresh(spark)
    views = Views(spark, data_dir)
    trips = load_trips(warehouse, views.raw("raw_trips"))
    staged = stage_trips(trips, day if limit_to_day else None)
    return build.build_trip_models(warehouse, staged, views.stage_weather)[
        "mart_demand_weather"
    ]


def refresh_trips_hourly(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = refresh.LOOKBACK_DAYS,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return hourly activity after an initial full load and one daily refresh."""
    warehouse = Warehouse.fresh(spark)
    for trips, run_date in replay.get_replay_inputs(
        read_raw(spark, data_dir, "raw_trips"), previous_run, as_of
    ):
        refresh.refresh_trips_hourly(warehouse, trips, run_date, lookback_days)
    return warehouse.trips_hourly.read()


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = refresh.LOOKBACK_DAYS,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the demand mart after a full load and one daily refresh of all trip models."""
    warehouse = replay.build_refreshed_warehouse(
        spark, data_dir, as_of, lookback_days, previous_run
    )
    return warehouse.demand_weather.read()


def repair_late_days(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Backfill hourly activity for late-arriving trips and return one row per changed day."""
    warehouse = Warehouse.fresh(spark)
    raw_trips = read_raw(spark, data_dir, "raw_trips")
    initial_trips, late_trips = split_at_boundaries(
        raw_trips, "landed_at", [timestamp_literal(previous_run)]
    )
    refresh.refresh_trips_hourly(
        warehouse, clean_trips(initial_trips), previous_run.date()
    )
    affected_days = repair.find_affected_days(raw_trips, late_trips)
    return repair.repair_trips_hourly(warehouse, clean_trips(raw_trips), affected_days)


def repair_late_marts(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Backfill all hourly tables for late-arriving trips and return the demand mart."""
    warehouse = Warehouse.fresh(spark)
    views = Views(spark, data_dir, keep_trips=True)
    raw_trips = views.raw("raw_trips")
    initial_trips, late_trips = split_at_boundaries(
        raw_trips, "landed_at", [timestamp_literal(previous_run)]
    )
    with Scratch(spark, "clean-trips") as scratch:
        staged = stage_trips(scratch.keep(clean_trips(initial_trips)))
        build.build_trip_models(warehouse, staged, views.stage_weather)
    affected_days = repair.find_affected_days(raw_trips, late_trips)
    repair.repair_marts(warehouse, views.trips, views.stage_weather, affected_days)
    return warehouse.demand_weather.read()


def merge_trip_deliveries(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = DELIVERY_BOUNDARIES,
) -> DataFrame:
    """Upsert each batch in order, so corrections replace originals, and return the trip table."""
    warehouse = Warehouse.fresh(spark)
    raw_trips = read_raw(spark, data_dir, "raw_trips")
    for batch in split_at_boundaries(
        raw_trips, "landed_at", [timestamp_literal(boundary) for boundary in boundaries]
    ):
        merge_trips(warehouse, batch)
    return warehouse.merged_trips.read()


def upsert_weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched responses into the existing hourly weather and return the result."""
    warehouse = Warehouse.fresh(spark)
    merge_weather(warehouse, read_raw(spark, data_dir, "raw_weather"))
    merge_weather(
        warehouse, weather_rows(read_raw(spark, data_dir, "weather_payloads"))
    )
    return warehouse.weather_hours.read().drop("month")


def extend_status_changes(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Build the status change history incrementally, correcting for late-arriving messages."""
    warehouse = Warehouse.fresh(spark)
    for batch in split_evenly(
        read_raw(spark, data_dir, "status_messages"), "received_at", num_batches
    ):
        extend_status_history(warehouse, batch)
    return warehouse.status_history.read().drop("publish_date")


def polls_to_status_changes(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Append saved polls to the existing messages and return the combined change history."""
    warehouse = Warehouse.fresh(spark)
    messages = read_raw(spark, data_dir, "status_messages")
    for batch in split_evenly(
        read_raw(spark, data_dir, "status_feeds"), "fetched_at", num_runs
    ):
        polls.polls_to_status_changes(warehouse, batch, messages)
    return warehouse.status_changes.read()


def corrections_to_demand(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Apply late trips and weather revisions to all affected dates and return the demand mart."""
    warehouse = Warehouse.fresh(spark)
    read_source = Views(spark, data_dir).raw
    initial_trips, late_trips = split_at_boundaries(
        read_source("raw_trips"), "landed_at", [timestamp_literal(previous_run)]
    )
    apply_corrections(warehouse, initial_trips, read_source("raw_weather"))
    return apply_corrections(
        warehouse, late_trips, weather_rows(read_source("weather_payloads"))
    )


def reload_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three raw tables after an initial load, an injected failure and a retry."""
    warehouse = Warehouse.fresh(spark)
    read_source = Views(spark, data_dir).raw

    def read_before_cutoff(name: str) -> DataFrame:
        arrival_col, cutoff = INITIAL_LOAD_CUTOFFS[name]
        return read_source(name).filter(F.col(arrival_col) < timestamp_literal(cutoff))

    summaries = []
    runs = [
        (read_before_cutoff, None),
        (read_source, reload.failing_at_the_end),
        (read_source, None),
    ]
    for run_no, (reader, fault) in enumerate(runs, 1):
        results = reload.reload_raw_tables(warehouse, reader, fault=fault)
        summary = union_all(result.summary() for result in results)
        summaries.append(
            materialize(summary.select(F.lit(run_no).alias("run_no"), "*"), "reload")
        )
    return union_all(summaries)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the nine models; list their columns' descriptions, checks and nulls."""
    models = build.build_models(
        Warehouse.fresh(spark), Views(spark, data_dir, keep_trips=True)
    )
    prefix = f"warehouse_{uuid4().hex}_"
    register_sql_views(models, prefix)
    return data_dictionary(spark, prefix)


def compact_status_messages(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 6,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append messages in batches, compact midway and at the end, and return per-day statistics."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.status_messages
    messages = read_raw(spark, data_dir, "status_messages")
    for batch_no, batch in enumerate(
        split_evenly(messages, "received_at", num_batches), 1
    ):
        polls.append_messages(warehouse, batch)
        if batch_no == num_batches // 2:
            table.compact(target_bytes)
    before = table.files()
    table.compact(target_bytes)
    file_counts = [
        (day, before[day].count, after.count) for day, after in table.files().items()
    ]
    daily_stats = (
        table.read()
        .groupBy("publish_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("messages"),
            F.coalesce(F.sum(F.octet_length("data")), F.lit(0)).alias("data_bytes"),
        )
    )
    schema = "publish_date date, files_before bigint, files_after bigint"
    return daily_stats.join(literal_rows(spark, schema, file_counts), "publish_date")
