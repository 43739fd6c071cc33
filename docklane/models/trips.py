"""Transform raw trip records into cleaned and staged trips."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import hour_start, is_weekend
from docklane.functions.geo import city_of_path
from docklane.functions.numbers import divide_round_half_up
from docklane.functions.parsing import parse_number, parse_timestamp
from docklane.operators.rows import first_per_key, stack_rows, with_columns_no_pushdown
from docklane.operators.sieve import build_duplicate_bloom_filter, split_by_bloom_filter
from docklane.sources.raw import TRIP_COLUMNS

CLEAN_COLUMNS = (*TRIP_COLUMNS, "city", "trip_duration_sec", "start_date")

_TIMES = ("started_at", "ended_at")
_COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")

# Deduplication keeps the version of a ride that sorts first by these columns. They cover the whole
# record, so the result is deterministic regardless of read order.
VERSION_ORDER = (
    *_TIMES,
    *(name for name in TRIP_COLUMNS[1:] if name not in _TIMES),
    "city",
)


@dataclass(frozen=True)
class TripRules:
    """Trip validation rules and the warehouse's start date range. All bounds are inclusive."""

    shortest_sec: int = 60
    longest_sec: int = 86_400
    first_day: date = date(2024, 6, 1)
    last_day: date = date(2026, 5, 31)

    @property
    def reach_days(self) -> int:
        """Maximum number of days between a trip's start date and end date."""
        return -(-self.longest_sec // 86_400)

    def fault(self) -> Column:
        """Return the first validation error for a parsed record, or null if it is valid."""

        def either_is_null(first: str, second: str) -> Column:
            return F.col(first).isNull() | F.col(second).isNull()

        is_valid_duration = F.col("trip_duration_sec").between(
            self.shortest_sec, self.longest_sec
        )
        return (
            F.when(F.col("ride_id").isNull(), "no_ride_id")
            .when(either_is_null("started_at", "ended_at"), "bad_time")
            .when(either_is_null("start_station_id", "end_station_id"), "no_station")
            .when(either_is_null("start_lat", "start_lng"), "bad_position")
            .when(~is_valid_duration, "bad_duration")
        )

    def in_scope(self) -> Column:
        """Return whether a parsed record starts within the configured date range."""
        return F.col("start_date").between(self.first_day, self.last_day)

    def days_reached(self, starts: Iterable[date]) -> set[date]:
        """Return all possible start and end dates of in-scope trips that begin on ``starts``."""
        start_dates = (day for day in starts if self.first_day <= day <= self.last_day)
        return {
            day + timedelta(days=n)
            for day in start_dates
            for n in range(self.reach_days + 1)
        }

    def days_touched(self) -> Column:
        """Aggregate the distinct start and end dates of in-scope trips.

        The configured date range bounds the size of the resulting array.
        """
        starts, ends = (
            F.collect_set(F.when(self.in_scope(), F.to_date(name))) for name in _TIMES
        )
        return F.array_union(starts, ends)


DEFAULT_RULES = TripRules()


@cache
def _parsed_columns() -> Mapping[str, Column]:
    return {
        **{name: parse_timestamp(F.col(name)) for name in _TIMES},
        **{name: parse_number(F.col(name)) for name in _COORDINATES},
    }


def _with_duration_and_date(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "trip_duration_sec": F.unix_seconds("ended_at")
            - F.unix_seconds("started_at"),
            "start_date": F.to_date("started_at"),
        }
    )


def parse_trips(records: DataFrame) -> DataFrame:
    """Parse timestamps and coordinates, and add city, duration and start date. Keeps all rows."""
    parsed = with_columns_no_pushdown(records, _parsed_columns())
    return _with_duration_and_date(
        parsed.withColumn("city", city_of_path(F.col("source_path")))
    )


def get_valid_versions(
    records: DataFrame, rules: TripRules = DEFAULT_RULES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return all valid parsed records, selecting ``CLEAN_COLUMNS`` and the ``carry`` columns."""
    return (
        parse_trips(records)
        .filter(rules.fault().isNull())
        .select(*CLEAN_COLUMNS, *carry)
    )


def preferred_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``ride_id``, keeping the first version in ``VERSION_ORDER``.

    Duration and date are recomputed after the shuffle. Every consumer then needs the same
    columns from the exchange, so a plan that uses the trips twice scans and shuffles them once.
    """
    return _with_duration_and_date(first_per_key(versions, ["ride_id"], VERSION_ORDER))


def clean_trips(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Parse, validate and deduplicate records, returning one row per in-scope ride.

    The date filter is applied last: a ride whose preferred version is out of range is dropped
    even if another version is in range.
    """
    return preferred_versions(get_valid_versions(records, rules)).filter(
        rules.in_scope()
    )


def sifted_trips(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the same rows as ``clean_trips``, shuffling only possible duplicates.

    A Bloom filter identifies the candidates. The ride ids are scanned once and the full records
    twice, which suits a columnar table.
    """
    possible_duplicates, unique_records = split_by_bloom_filter(
        records, ["ride_id"], build_duplicate_bloom_filter(records, ["ride_id"])
    )
    unique_trips = get_valid_versions(unique_records, rules).filter(rules.in_scope())
    return unique_trips.unionByName(clean_trips(possible_duplicates, rules))


def duration_centiminutes() -> Column:
    """Return the trip duration in integer hundredths of a minute, so that sums are exact."""
    return divide_round_half_up(F.col("trip_duration_sec") * 100, 60)


def rider_label() -> Column:
    """Return the rider type of a staged trip: ``member``, ``casual`` or ``unknown``."""
    is_member = F.col("is_member")
    return F.when(is_member, "member").when(~is_member, "casual").otherwise("unknown")


def stage_trips(trips: DataFrame, only_day: date | None = None) -> DataFrame:
    """Add duration in minutes, start hour, day of week, and weekend and member flags.

    ``only_day`` limits a development run to one partition of the stored trip table.
    """
    if only_day is not None:
        trips = trips.filter(F.col("start_date") == only_day)
    return trips.withColumns(
        {
            "trip_duration_min": duration_centiminutes() / 100,
            "start_hour": hour_start("started_at"),
            "day_of_week": F.dayofweek("started_at"),
            "is_weekend": is_weekend("started_at"),
            "is_member": F.col("member_casual") == "member",
        }
    )


def explode_trip_events(trips: DataFrame, *carry: str) -> DataFrame:
    """Explode each trip into departure and arrival rows with station, coordinates and time."""

    def event_columns(side: str, timestamp_col: str) -> dict[str, Column]:
        return {
            "is_departure": F.lit(side == "start"),
            "station_id": F.col(f"{side}_station_id"),
            "station_name": F.col(f"{side}_station_name"),
            "lat": F.col(f"{side}_lat"),
            "lon": F.col(f"{side}_lng"),
            "seen_at": F.col(timestamp_col),
        }

    return stack_rows(
        trips,
        carry,
        event_columns("start", "started_at"),
        event_columns("end", "ended_at"),
    )


def service_dates(trips: DataFrame) -> DataFrame:
    """Return the distinct trip start dates as ``activity_date``.

    There is at most one row per in-scope day, so the result is always safe to broadcast.
    """
    return F.broadcast(
        trips.select(F.col("start_date").alias("activity_date")).distinct()
    )
