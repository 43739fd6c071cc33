"""Parse raw status messages into typed readings and derive their change history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions import json_text
from docklane.functions.parsing import parse_flag, parse_integer
from docklane.operators.rows import max_row_per_key, with_columns_no_pushdown
from docklane.operators.timeline import collapse_runs

# The JSON keys of a status message.
COUNTS = (
    "num_bikes_available",
    "num_ebikes_available",
    "num_docks_available",
    "num_bikes_disabled",
    "num_docks_disabled",
)
FLAGS = ("is_installed", "is_renting", "is_returning")
MESSAGE_FIELDS = ("station_id", *COUNTS, *FLAGS, "last_reported")

# Fields used for change detection. They also break ties between readings with the same timestamp.
TRACKED_FIELDS = (*COUNTS, "is_renting", "is_returning")
READING_ORDER = ("publish_time", *TRACKED_FIELDS)

# Three polling intervals: both how long a reading stays valid and its allowed lateness.
LATENESS_THRESHOLD = timedelta(minutes=15)


def arrived_late() -> Column:
    """Check whether a raw message arrived more than ``LATENESS_THRESHOLD`` after publication."""
    return F.col("received_at") > F.col("publish_time") + LATENESS_THRESHOLD


def with_parsed_message(messages: DataFrame) -> DataFrame:
    """Add ``message``: the known fields as strings, or null if ``data`` is not a JSON object."""
    schema_ddl = json_text.string_fields_ddl([*MESSAGE_FIELDS, "ingest_ts"])
    quoted = with_columns_no_pushdown(
        messages, {"message": json_text.numbers_as_text(F.col("data"))}
    )
    return with_columns_no_pushdown(
        quoted, {"message": json_text.parse_object(F.col("message"), schema_ddl)}
    )


@cache
def typed_fields() -> Mapping[str, Column]:
    """Return a typed expression for each message field in the ``with_parsed_message`` output."""
    message = F.col("message")
    return {
        "station_id": json_text.scalar_text(F.col("data"), message, "station_id"),
        **{name: parse_integer(message[name]) for name in COUNTS},
        **{name: parse_flag(message[name]) for name in FLAGS},
        "last_reported": parse_integer(message["last_reported"]),
        "fetch_ingest_ts_raw": json_text.scalar_text(
            F.col("data"), message, "ingest_ts"
        ),
    }


def stage_station_status(
    messages: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Parse each message into a typed row, with ``passthrough_cols`` first. Supports streaming."""
    typed_cols = (value.alias(name) for name, value in typed_fields().items())
    return with_parsed_message(messages).select(
        *passthrough_cols, *typed_cols, "publish_time"
    )


def tracked_readings(staged_status: DataFrame) -> DataFrame:
    """Select station id, publish time and tracked fields, dropping rows with a null station id."""
    return staged_status.filter(F.isnotnull("station_id")).select(
        "station_id", "publish_time", *TRACKED_FIELDS
    )


def station_readings(staged_status: DataFrame) -> DataFrame:
    """Deduplicate readings by station and publish time, keeping the last in ``READING_ORDER``."""
    return max_row_per_key(
        tracked_readings(staged_status), ["station_id", "publish_time"], TRACKED_FIELDS
    )


def status_runs(staged_status: DataFrame) -> DataFrame:
    """Return one row per run of unchanged tracked fields for each station; see ``collapse_runs``."""
    return collapse_runs(
        tracked_readings(staged_status).distinct(),
        ["station_id"],
        "publish_time",
        TRACKED_FIELDS,
    )


def status_changes(staged_status: DataFrame) -> DataFrame:
    """Return each station's first reading and every reading that differs from the previous one."""
    return status_runs(staged_status).select(
        "station_id", F.col("run_start").alias("publish_time"), *TRACKED_FIELDS
    )
