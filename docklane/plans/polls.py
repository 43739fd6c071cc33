"""Station status pipeline: load saved polls as raw messages and build the change history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.models.status import stage_station_status, status_changes
from docklane.operators.rows import union_all
from docklane.sources import feeds
from docklane.storage.scratch import Scratch
from docklane.storage.upsert import upsert
from docklane.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_POLL_ITEM_KEY = ["fetch_id", "item_no"]


def _align_to_table_schema(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    messages_with_date = messages.withColumn("publish_date", F.to_date("publish_time"))
    return union_all([warehouse.status_messages.read(days=[]), messages_with_date])


def append_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append raw status messages to the table as new files, leaving their content unchanged."""
    warehouse.status_messages.append(_align_to_table_schema(warehouse, messages))


def publish_polls(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append one message per polled station, using the poll time as its publish and receive time.

    Existing messages are skipped, so the job is idempotent and safe to retry after an interruption.
    Every poll, usable or not, is recorded in ``status_fetches``.
    """
    message_table = warehouse.status_messages
    message_table.recover()
    with Scratch(warehouse.spark, "polls") as scratch:
        envelopes, metrics = scratch.keep_measured(
            feeds.parse_envelopes(responses),
            days=F.collect_set(F.to_date("fetched_at")),
            unusable=F.count_if(F.isnull("stations")),
        )
        existing = message_table.read(metrics["days"]).filter(F.isnotnull("fetch_id"))
        new_messages = feeds.status_messages(envelopes).join(
            existing, _POLL_ITEM_KEY, "left_anti"
        )
        metadata = {
            "message_id": F.xxhash64(*_POLL_ITEM_KEY),
            "received_at": F.col("publish_time"),
        }
        append_messages(warehouse, new_messages.withColumns(metadata))

        report = feeds.fetch_report(envelopes).withColumn(
            "fetch_date", F.to_date("fetched_at")
        )
        upsert(warehouse.status_fetches, report, ["fetch_id"], [F.desc("messages")])
    if metrics["unusable"]:
        report_path = warehouse.status_fetches.path
        log.warning("%d polls were unusable; see %s", metrics["unusable"], report_path)


def polls_to_status_changes(
    warehouse: Warehouse, responses: DataFrame, seed_messages: DataFrame | None = None
) -> DataFrame:
    """Publish polls, then rebuild and return the change history from the full raw message table.

    If the message table has not been built yet, it is initialized with ``seed_messages``.
    """
    message_table = warehouse.status_messages
    if seed_messages is not None and not message_table.is_built():
        message_table.replace(_align_to_table_schema(warehouse, seed_messages))
    publish_polls(warehouse, responses)
    changes = status_changes(stage_station_status(message_table.read()))
    return warehouse.status_changes.replace(changes).read()
