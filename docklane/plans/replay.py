"""Build warehouse state by replaying the last two daily runs from the raw tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from docklane.functions.clock import timestamp_literal
from docklane.models.trips import sifted_trips
from docklane.models.views import Views
from docklane.plans.refresh import LOOKBACK_DAYS, refresh_marts
from docklane.sources.deliveries import split_at_boundaries
from docklane.storage.scratch import Scratch
from docklane.storage.warehouse import Warehouse

PREVIOUS_RUN = datetime(2026, 5, 31)
AS_OF = date(2026, 6, 1)


def get_replay_inputs(
    raw_trips: DataFrame, previous_run: datetime, as_of: date
) -> list[tuple[DataFrame, date]]:
    """Return (clean trips, run date) pairs for the previous and current runs."""
    initial_trips, _ = split_at_boundaries(
        raw_trips, "landed_at", [timestamp_literal(previous_run)]
    )
    return [
        (sifted_trips(initial_trips), previous_run.date()),
        (sifted_trips(raw_trips), as_of),
    ]


def build_refreshed_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    previous_run: datetime = PREVIOUS_RUN,
) -> Warehouse:
    """Create a warehouse, then run a full load and one daily refresh of all trip models."""
    warehouse = Warehouse.fresh(spark)
    views = Views(spark, data_dir)
    for trips, run_date in get_replay_inputs(
        views.raw("raw_trips"), previous_run, as_of
    ):
        with Scratch(spark, "clean-trips") as scratch:
            refresh_marts(
                warehouse,
                scratch.keep(trips),
                views.stage_weather,
                run_date,
                lookback_days,
            )
    return warehouse
