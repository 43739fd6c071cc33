"""Hourly station activity, updated incrementally as trip files land."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from docklane.models.activity import hourly_activity_for_days
from docklane.models.trips import (
    DEFAULT_RULES,
    VERSION_ORDER,
    TripRules,
    get_valid_versions,
)
from docklane.storage.table import Layout
from docklane.storage.upsert import upsert_across_partitions
from docklane.storage.warehouse import TRIP_FIELDS, TRIPS_HOURLY
from docklane.streaming.job import StreamJob


class HourlyTripsStream(StreamJob):
    """Counts each ride once, using its preferred version regardless of arrival order.

    Each batch is upserted into ``standing``, the current ride versions partitioned by start date.
    Only the days affected by any version of its rides are re-aggregated, so a batch is idempotent
    and its cost does not grow with the stream's history.
    """

    source = "raw_trips"

    def __init__(
        self, spark: SparkSession, folder: str, rules: TripRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.standing = self._table("standing", Layout(TRIP_FIELDS, ("start_date",)))
        self.hourly = self._table("trips_hourly", TRIPS_HOURLY)
        self._rules = rules

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return get_valid_versions(stream, self._rules).writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        return self.hourly.read()

    def activity(self, days: Collection[date]) -> DataFrame:
        """Compute hourly activity for ``days`` from the current ride versions."""
        return hourly_activity_for_days(
            self.standing.read().filter(self._rules.in_scope()), days, self._rules
        )

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        start_dates = upsert_across_partitions(
            self.standing, batch_df, ["ride_id"], VERSION_ORDER
        )
        affected_days = self._rules.days_reached(start_dates)
        self.hourly.replace_days(affected_days, self.activity(affected_days))
