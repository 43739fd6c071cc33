"""Incremental batch updates to the station status change history.

A late-arriving message can turn a previously unchanged reading into a state change, so the history
alone is not enough for an incremental update. Deduplicated readings are stored alongside it. Each
station in a batch is replayed from its earliest new reading, starting from its preceding state.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.models.status import (
    READING_ORDER,
    stage_station_status,
    status_changes,
    tracked_readings,
)
from docklane.operators.rows import max_row_per_key, aggregate_for_skew_join
from docklane.storage.scratch import Scratch
from docklane.storage.warehouse import Warehouse

_READING_COLUMNS = ["station_id", *READING_ORDER]


def _with_publish_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("publish_date", F.to_date("publish_time"))


def _replay_starts(batch: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each station's earliest batch timestamp (``since``) and prior reading (``before``)."""
    start_times = aggregate_for_skew_join(
        batch, ["station_id"], F.min("publish_time").alias("since")
    )
    prior_reading = F.when(
        F.col("publish_time") < F.col("since"), F.struct(*READING_ORDER)
    )
    return (
        readings.join(start_times, "station_id")
        .groupBy("station_id", "since")
        .agg(F.max(prior_reading).alias("before"))
    )


def _compute_history_delta(
    scratch: Scratch,
    history: DataFrame,
    readings: DataFrame,
    batch: DataFrame,
    first_day: date,
) -> DataFrame:
    """Return the history rows to insert (``sign`` = 1) and delete (``sign`` = -1).

    Reads only partitions from the day before ``first_day`` onwards. Older history is scanned only
    if some stations are new or have no prior reading in that range, and only for those stations.
    """
    is_recent = F.col("publish_date") >= first_day - timedelta(days=1)
    replay_starts, metrics = scratch.keep_measured(
        _replay_starts(batch, readings.filter(is_recent)),
        unseen=F.count_if(F.isnull("before")),
    )
    prior_states = replay_starts.filter(F.isnotnull("before")).select(
        "station_id", "before.*"
    )
    if metrics["unseen"]:
        stations_without_state = replay_starts.filter(F.isnull("before"))
        older_history = history.filter(~is_recent).join(
            stations_without_state, "station_id", "left_semi"
        )
        prior_states = prior_states.union(
            max_row_per_key(older_history, ["station_id"], READING_ORDER)
        )

    def select_replay_rows(df: DataFrame) -> DataFrame:
        batch_station_rows = df.filter(is_recent).join(replay_starts, "station_id")
        return (
            batch_station_rows.filter("publish_time >= since")
            .select(*_READING_COLUMNS)
            .union(prior_states)
        )

    return (
        status_changes(select_replay_rows(readings))
        .withColumn("sign", F.lit(1))
        .unionByName(select_replay_rows(history).withColumn("sign", F.lit(-1)))
        .groupBy(*_READING_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def extend_status_history(warehouse: Warehouse, messages: DataFrame) -> None:
    """Apply a batch of raw status messages, rewriting only the history partitions that change.

    Idempotent: reapplying a batch after a failure or by mistake neither loses nor duplicates rows.
    """
    history = warehouse.status_history
    readings = warehouse.status_readings
    history.recover()
    with Scratch(warehouse.spark, "status-batch") as scratch:
        distinct_days = F.collect_set("publish_date")
        parsed = _with_publish_date(tracked_readings(stage_station_status(messages)))
        batch, batch_metrics = scratch.keep_measured(parsed, days=distinct_days)
        if not batch_metrics["days"]:
            return
        readings.append(batch.subtract(readings.read(batch_metrics["days"])))
        if not history.is_built():
            history.replace(_with_publish_date(status_changes(readings.read())))
            return

        first_day = min(batch_metrics["days"])
        delta, delta_metrics = scratch.keep_measured(
            _with_publish_date(
                _compute_history_delta(
                    scratch, history.read(), readings.read(), batch, first_day
                )
            ),
            days=distinct_days,
        )
        if affected_days := delta_metrics["days"]:
            inserts = delta.filter("sign > 0").select(*history.columns)
            deletes = delta.filter("sign < 0").select(*history.columns)
            history.rewrite(
                history.read(affected_days).subtract(deletes).union(inserts),
                affected_days,
            )
