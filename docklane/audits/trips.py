"""Trip audits: rejected records, landing delays and city assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.geo import city_of_path
from docklane.models.trips import (
    DEFAULT_RULES,
    VERSION_ORDER,
    TripRules,
    explode_trip_events,
    parse_trips,
    get_valid_versions,
)
from docklane.operators.rows import first_per_key, mark_first
from docklane.operators.timeline import cumulative_window, whole
from docklane.storage.scratch import materialize

# Break ties between equal versions of a ride by keeping the one that landed first.
_LINEAGE_COLUMNS = ("landed_at", "source_path")


def _deduplicate_records(records: DataFrame, rules: TripRules) -> DataFrame:
    """Return one valid record per ride, with its lineage and landing delay (``delay_days``)."""
    versions = get_valid_versions(records, rules, carry=_LINEAGE_COLUMNS)
    deduplicated = first_per_key(
        versions, ["ride_id"], [*VERSION_ORDER, *_LINEAGE_COLUMNS]
    )
    return deduplicated.withColumn("delay_days", F.datediff("landed_at", "start_date"))


def rejected_records(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw records dropped by cleaning, unchanged, with a rejection ``reason``.

    A valid, in-scope record with a unique ride id is always kept. Duplicate ids are found first,
    by scanning only that column, so only the few remaining records need to be ranked.
    """
    duplicate_ids = materialize(
        records.groupBy("ride_id").count().filter("count > 1"), "repeated-rides"
    )
    with_counts = records.join(duplicate_ids, "ride_id", "left")
    candidates = (
        parse_trips(with_counts.withColumn("original", F.struct(*records.columns)))
        .withColumn("fault", rules.fault())
        .filter(F.isnotnull("count") | F.isnotnull("fault") | ~rules.in_scope())
    )
    ranked = mark_first(
        candidates,
        ["ride_id"],
        ["fault", *VERSION_ORDER, *_LINEAGE_COLUMNS, "original"],
    )
    reason = F.coalesce(
        "fault",
        F.when(~F.col("is_first"), "duplicate").when(~rules.in_scope(), "out_of_scope"),
    )
    return ranked.select("original.*", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def load_counts(
    records: DataFrame, late_after_days: int, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count records read, kept and dropped per landed file, plus kept records that landed late.

    The duplicate count is the valid count minus the deduplicated count, which avoids shuffling
    the discarded duplicates.
    """
    input_counts = (
        parse_trips(records)
        .groupBy("source_path")
        .agg(
            F.count("*").alias("rows_read"),
            F.count(rules.fault()).alias("rows_invalid"),
        )
    )
    is_late = F.col("delay_days") > late_after_days
    deduplicated_counts = (
        _deduplicate_records(records, rules)
        .groupBy("source_path")
        .agg(
            F.count_if(rules.in_scope()).alias("rows_kept"),
            F.count_if(~rules.in_scope()).alias("rows_out_of_scope"),
            F.count_if(rules.in_scope() & is_late).alias("rows_late"),
        )
    )
    return (
        input_counts.join(deduplicated_counts, "source_path", "left")
        .fillna(0)
        .select(
            "source_path",
            city_of_path(F.col("source_path")).alias("city"),
            "rows_read",
            "rows_kept",
            "rows_invalid",
            F.expr(
                "rows_read - rows_invalid - rows_kept - rows_out_of_scope as rows_duplicate"
            ),
            "rows_out_of_scope",
            "rows_late",
        )
    )


def landing_delays(records: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Count clean trips by city and days from start to landing, with the cumulative share.

    A daily refresh with a lookback of that many days captures that share; the rest needs a repair.
    """
    by_delay = Window.partitionBy("city").orderBy("delay_days")
    trip_count = F.sum("trips")
    return (
        _deduplicate_records(records, rules)
        .filter(rules.in_scope())
        .groupBy("city", "delay_days")
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "share_landed",
            trip_count.over(cumulative_window(by_delay))
            / trip_count.over(whole(by_delay)),
        )
    )


def city_conflicts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stations whose coordinate-based city is missing or differs from their trips' city."""
    event_count = F.col("departures") + F.col("arrivals")
    return (
        explode_trip_events(trips, "city")
        .groupBy("city", "station_id")
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
        )
        .withColumn(
            "share",
            event_count / F.sum(event_count).over(Window.partitionBy("station_id")),
        )
        .join(stations, "station_id", "left")
        .filter(~F.col("station_city").eqNullSafe(F.col("city")))
        .select(
            "city",
            "station_id",
            "station_name",
            "station_city",
            "departures",
            "arrivals",
            "share",
        )
    )
