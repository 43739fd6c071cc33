"""Station status audits: feed health, message delivery and parse failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    hour_start,
    to_micros,
    micros_between,
)
from docklane.models.status import (
    LATENESS_THRESHOLD,
    MESSAGE_FIELDS,
    stage_station_status,
    typed_fields,
    with_parsed_message,
)
from docklane.operators.rows import stack_rows
from docklane.sources.feeds import fetch_report, parse_envelopes


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count parsed, missing and unparseable values and invalid JSON messages per day and field.

    All fields are aggregated as columns in one pass and unpivoted only after the aggregation.
    """
    daily_counts = (
        with_parsed_message(messages)
        .groupBy(F.to_date("publish_time").alias("publish_date"))
        .agg(
            F.count("message").alias("objects"),
            F.count_if(F.isnull("message")).alias("bad_json"),
            *(
                F.count(f"message.{name}").alias(f"{name}_given")
                for name in MESSAGE_FIELDS
            ),
            *(
                F.count(typed_fields()[name]).alias(f"{name}_parsed")
                for name in MESSAGE_FIELDS
            ),
        )
    )
    field_metrics = [
        {
            "field": F.lit(name),
            "parsed": F.col(f"{name}_parsed"),
            "missing": F.col("objects") - F.col(f"{name}_given"),
            "unreadable": F.col(f"{name}_given") - F.col(f"{name}_parsed"),
            "bad_json": F.col("bad_json"),
        }
        for name in MESSAGE_FIELDS
    ]
    return stack_rows(daily_counts, ["publish_date"], *field_metrics)


def audit_deliveries(
    messages: DataFrame,
    late_after: timedelta = LATENESS_THRESHOLD,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Count deliveries, redeliveries, late arrivals and stations with stale reports per hour."""
    delay_micros = micros_between("publish_time", "received_at")
    report_age_sec = F.unix_micros("publish_time") / MICROS_PER_SECOND - F.col(
        "last_reported"
    )
    stale_station = F.when(
        report_age_sec > stale_after.total_seconds(), F.col("station_id")
    )
    return (
        stage_station_status(messages, "message_id", "received_at")
        .groupBy(hour_start("publish_time").alias("publish_hour"))
        .agg(
            F.count("*").alias("deliveries"),
            (F.count("*") - F.count_distinct("message_id")).alias("redeliveries"),
            F.count_if(delay_micros > to_micros(late_after)).alias("late_deliveries"),
            (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_sec"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct(stale_station).alias("stale_stations"),
        )
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count failed, empty and cached poll responses per feed and hour.

    A stalled feed still responds to every poll, so its messages look healthy downstream. It can
    be detected here from ``cached_fetches`` and the age of the feed's last-updated timestamp.
    """
    is_usable = F.col("usable")
    last_updated = F.when(is_usable, F.col("feed_last_updated"))
    return (
        fetch_report(parse_envelopes(responses))
        .groupBy("feed", hour_start("fetched_at").alias("fetch_hour"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~is_usable).alias("unusable_fetches"),
            F.count_if(is_usable & (F.col("messages") == 0)).alias("empty_fetches"),
            (F.count(last_updated) - F.count_distinct(last_updated)).alias(
                "cached_fetches"
            ),
            F.sum("messages").alias("messages"),
            F.max(F.try_subtract(F.unix_seconds("fetched_at"), last_updated)).alias(
                "max_age_sec"
            ),
        )
    )
