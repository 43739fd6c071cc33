"""Tests for streaming jobs: output visibility across micro-batches and idempotent restarts."""

from datetime import date

import pytest

from docklane.storage import upsert
from docklane.streaming.availability import CityAvailability
from docklane.streaming.job import StreamJob
from docklane.streaming.monitors import EmptyAlerts, StationSilences, StatusChanges
from docklane.streaming.readings import (
    FeedMessageStream,
    StationLatestStream,
    StatusParseStream,
)
from docklane.streaming.trips import HourlyTripsStream
from tests.comparison import values
from tests.made_up import (
    list_data_files,
    make_df,
    message,
    minute,
    make_feed_response,
    rewritten_days,
    make_trip,
)
from tests.stopping import run_with_crashes
from tests.watching import capture_input_row_counts

MINUTES_PER_YEAR = 365 * 24 * 60
STATIONS_SCHEMA = "station_id string, city string, capacity bigint"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "stream")


def feed(job: StreamJob, *rows: dict) -> None:
    """Run one micro-batch."""
    job.deliver(make_df(job.spark, job.source, rows))
    job.catch_up()


def run_batch_with_crashes(job: StreamJob, *rows: dict) -> None:
    """Run one micro-batch, simulating a crash and restart after each write."""
    job.deliver(make_df(job.spark, job.source, rows))
    assert run_with_crashes(job.catch_up) > 0


def test_status_changes_are_emitted_only_after_watermark_passes(spark, folder):
    job = StatusChanges(spark, folder)
    feed(job, message("a", 0, 1), message("a", 10, 1), message("a", 20, 2))
    assert values(job.result(), "publish_time") == [minute(0)]

    resumed_job = StatusChanges(spark, folder)
    out_of_order = message("a", 15, 2, delay=15)
    too_late = message("a", 12, 9, delay=18)
    run_batch_with_crashes(resumed_job, out_of_order, too_late, message("a", 40, 3))
    assert values(resumed_job.result(), "publish_time") == [minute(0), minute(15)]
    assert resumed_job.progress().late_rows == 1
    assert values(resumed_job.finish(), "num_bikes_available") == [1, 2, 3]


def test_ongoing_stockout_alerts_once(spark, folder):
    job = EmptyAlerts(spark, folder)
    feed(
        job,
        *(
            message(station, offset, 0)
            for station in ("dry", "refilled")
            for offset in (0, 25)
        ),
    )
    feed(
        job,
        message("refilled", 29, 1),
        message("dry", 30, None),
        message("refilled", 30, 0),
    )
    feed(job, message("dry", 35, 0, is_renting=0), message("dry", 55, 0))
    alert = ("dry", minute(0), minute(35), 0)
    assert values(job.result()) == [alert]
    feed(job, message("dry", 90, 0))
    assert values(job.finish()) == [alert]


def test_reporting_gap_is_recorded_while_open_and_closed_on_next_reading(spark, folder):
    job = StationSilences(spark, folder)
    feed(
        job,
        message("quiet", 0),
        *(message("steady", offset) for offset in (0, 15, 30, 45, 60)),
    )
    assert values(job.result()) == [("quiet", minute(0), None, None)]
    run_batch_with_crashes(job, message("quiet", 61.01))
    assert values(job.finish()) == [("quiet", minute(0), minute(61.01), 3660)]


def test_redelivered_messages_are_deduplicated_regardless_of_delay(spark, folder):
    job = StatusParseStream(spark, folder)
    valid = message("a", 0, 1)
    malformed = message(None, 0) | {"data": "{made up and cut"}
    feed(job, valid, valid, malformed)
    redelivery = {"received_at": minute(MINUTES_PER_YEAR)}
    same_id = message("a", 0, 2) | {"message_id": valid["message_id"]}
    run_batch_with_crashes(
        job,
        valid | redelivery,
        malformed | redelivery,
        same_id,
        malformed | {"data": None},
    )
    assert values(job.result(), "num_bikes_available") == [1, 2]
    assert values(job.rejects.read(), "data") == [None, malformed["data"]]


def test_older_reading_does_not_overwrite_newer_reading(spark, folder):
    job = StationLatestStream(spark, folder)
    feed(job, message("a", 10, 1), message("b", 10, 1), message("c", 10, 1))
    run_batch_with_crashes(
        job, message("a", 5, 9, delay=MINUTES_PER_YEAR), message("b", 15, None)
    )
    assert values(job.result(), "station_id", "num_bikes_available") == [
        ("a", 1),
        ("b", None),
        ("c", 1),
    ]


def test_window_accumulates_across_batches_after_future_dated_message(spark, folder):
    job = CityAvailability(
        spark, folder, lambda: make_df(spark, STATIONS_SCHEMA, [("a", "jc", 10)])
    )
    feed(
        job,
        message("a", 0, 0),
        message("unlisted", MINUTES_PER_YEAR, delay=-MINUTES_PER_YEAR),
    )
    feed(job, message("a", 0, 0, delay=1))
    run_batch_with_crashes(
        job, message("a", 5, 5, delay=15), message("a", 1, 9, delay=20)
    )
    assert values(job.result()) == [
        ("jc", minute(0), 2, 1, 1, 0.25),
        ("unknown", minute(MINUTES_PER_YEAR), 1, 1, 0, None),
    ]


def test_batch_recomputes_only_affected_windows_with_current_stations(spark, folder):
    stations = []
    job = CityAvailability(
        spark, folder, lambda: make_df(spark, STATIONS_SCHEMA, stations)
    )
    feed(job, message("a", -MINUTES_PER_YEAR), message("a", -15), message("a", 0))
    files_before = list_data_files(job.windows.path)
    stations.append(("a", "jc", 10))
    feed(job, message("a", 5))
    assert values(job.result(), "window_start", "city", "readings") == [
        (minute(-MINUTES_PER_YEAR), "unknown", 1),
        (minute(-15), "unknown", 1),
        (minute(0), "jc", 2),
    ]
    assert rewritten_days(job.windows, files_before) == {date(2026, 5, 20)}


def write_multi_file_delivery(job: StreamJob) -> None:
    """Deliver a stockout, a reporting gap and a late row in files with overlapping time ranges."""
    rows = [
        message("a", offset, int(offset > 40))
        for offset in (0, 10, 20, 30, 40, 70, 80, 90)
    ]
    rows.append(message("a", 25, 9, delay=16))
    for file_index in range(3):
        job.deliver(make_df(job.spark, job.source, rows[file_index::3]).coalesce(1))


@pytest.mark.parametrize(
    ("kind", "column", "times"),
    [
        (StatusChanges, "publish_time", [0, 70]),
        (EmptyAlerts, "alert_at", [30]),
        (StationSilences, "last_seen", [40]),
    ],
)
def test_multi_file_delivery_is_not_split_across_batches(
    spark, folder, kind, column, times
):
    job = kind(spark, folder)
    write_multi_file_delivery(job)
    with pytest.raises(ValueError, match="whole deliveries"):
        job.read_inbox(f"{folder}/inbox", batch_bytes=1)
    job.catch_up()
    assert values(job.finish(), column) == list(map(minute, times))
    assert (job.progress().late_rows, job.progress().overtaken_rows) == (1, 0)


def test_window_results_are_unchanged_with_one_file_per_batch(spark, folder):
    job = CityAvailability(spark, folder, lambda: make_df(spark, STATIONS_SCHEMA, []))
    write_multi_file_delivery(job)
    query = job.start(job.read_inbox(f"{folder}/inbox", batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert values(job.result(), "window_start", "readings") == [
        (minute(offset), reading_count)
        for offset, reading_count in [
            (0, 2),
            (15, 1),
            (30, 2),
            (60, 1),
            (75, 1),
            (90, 1),
        ]
    ]


def test_input_after_finish_preserves_output_and_quarantines_out_of_order_rows(
    spark, folder
):
    job = StatusChanges(spark, folder)
    feed(job, message("a", 0, 1), message("a", 10, 2), message("a", 20, 3))
    assert run_with_crashes(job.finish) == 2
    feed(job, message("a", 15, 9, delay=10), message("a", 25, 3), message("a", 30, 4))
    assert values(job.result(), "num_bikes_available") == [1, 2, 3]
    assert values(job.finish(), "num_bikes_available") == [1, 2, 3, 4]
    assert (job.progress().late_rows, job.progress().overtaken_rows) == (0, 1)
    assert values(job.overtaken.read(), "num_bikes_available") == [9]


def test_preferred_trip_version_retracts_previous_version(spark, folder):
    job = HourlyTripsStream(spark, folder)
    first_batch = [
        make_trip("moves", "2026-05-20"),
        make_trip("leaves", "2026-05-21"),
        make_trip("stays", "2026-05-19"),
    ]
    feed(job, *first_batch)
    assert job.result().count() == 6
    second_batch = [
        make_trip("moves", "2026-05-19"),
        make_trip("leaves", "2020-01-01"),
        make_trip("stays", "2026-05-22"),
    ]
    run_batch_with_crashes(job, *second_batch)
    assert values(job.result(), "activity_date", "departures", "arrivals") == [
        (date(2026, 5, 19), 0, 2),
        (date(2026, 5, 19), 2, 0),
    ]


def test_only_previously_seen_rides_are_ranked_against_existing_rows(
    spark, folder, monkeypatch
):
    job = HourlyTripsStream(spark, folder)
    ranked_row_counts = capture_input_row_counts(
        monkeypatch, upsert, "_displacements", at=1
    )
    feed(job, make_trip("0", "2026-05-19"))
    feed(job, *(make_trip(str(n), "2026-05-21") for n in range(50)))
    assert ranked_row_counts == [1]
    assert values(
        job.result().filter("departures > 0"), "activity_date", "departures"
    ) == [
        (date(2026, 5, 19), 1),
        (date(2026, 5, 21), 49),
    ]


def test_running_stream_picks_up_new_files_at_trigger_interval(spark, folder):
    job = FeedMessageStream(spark, folder)
    job.deliver(
        make_df(
            spark,
            job.source,
            [make_feed_response([{"station_id": "a"}]), make_feed_response(None)],
        )
    )
    query = job.start(
        job.read_inbox(f"{folder}/inbox", batch_bytes=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        job.deliver(
            make_df(
                spark, job.source, [make_feed_response([{"station_id": "b"}, {}], at=5)]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    job.catch_up()
    assert values(job.result(), "station_id") == [None, "a", "b"]
