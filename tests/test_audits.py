"""Tests for audits, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, date

from docklane.audits import landing, status, trips, weather
from docklane.models import trips as trip_models
from docklane.models.weather import hourly_weather, stage_weather
from docklane.sources.raw import TRIP_COLUMNS, WEATHER_MEASURES
from docklane.sources.weather import Location
from tests.comparison import values
from tests.made_up import (
    NOON,
    make_df,
    minute,
    make_feed_response,
    make_trip,
    make_trip_file,
    weather_hour,
)
from tests.watching import capture_input_row_counts

MINUTES_PER_DAY = 24 * 60


def test_fetch_plan_merges_consecutive_incomplete_days(spark):
    measures = dict.fromkeys(WEATHER_MEASURES, 1.0)
    records = {
        (day, hour): weather_hour(f"2026-05-0{day}T{hour:02}:00", **measures)
        for day in (1, 2, 4, 5)
        for hour in range(24)
    }
    records[2, 23]["snowfall"] = None
    records[5, 0]["time"] = "unreadable"
    weather_df = hourly_weather(
        stage_weather(make_df(spark, "raw_weather", records.values()))
    )
    plan = weather.build_fetch_plan(
        weather_df, date(2026, 5, 1), date(2026, 5, 5), [Location("nyc", 1, 2)]
    )
    assert values(plan) == [
        ("nyc", 1, 2, date(2026, 5, 2), date(2026, 5, 3), 25),
        ("nyc", 1, 2, date(2026, 5, 5), date(2026, 5, 5), 1),
    ]


def test_feed_health_reports_cached_fetches_and_age_for_stale_feed(spark):
    noon_epoch = int(NOON.replace(tzinfo=UTC).timestamp())
    responses = [
        *(
            make_feed_response([{}, {}], offset, last_updated=noon_epoch)
            for offset in (0, 5, 10)
        ),
        make_feed_response([], 15, last_updated=noon_epoch + 900),
        make_feed_response(None, 20),
    ]
    [health] = status.feed_health(make_df(spark, "status_feeds", responses)).collect()
    assert (health.fetches, health.unusable_fetches, health.empty_fetches) == (5, 1, 1)
    assert (health.cached_fetches, health.messages, health.max_age_sec) == (2, 6, 600)


def test_landing_delay_uses_first_arrival_of_retained_version(spark):
    delays = [("a", 1), ("a", 9), ("b", 1), ("c", 1), ("d", 5), (None, 7)]
    records = [
        make_trip(ride_id, landed_at=minute(days * MINUTES_PER_DAY))
        for ride_id, days in delays
    ]
    delays_df = trips.landing_delays(make_df(spark, "raw_trips", records))
    assert values(delays_df) == [("nyc", 1, 3, 0.75), ("nyc", 5, 1, 1.0)]


def test_header_drift_and_ragged_lines_are_reported(spark):
    body = '"STARTED_AT",ride_id," Note, free"\r\n\r\n1,2,"a,b"\r\n1,2\r\n1,2,3,4'
    [audit] = landing.audit_headers(
        make_df(spark, "trip_files", [make_trip_file("a.CSV", body)])
    ).collect()
    assert audit.missing_columns.split(",") == ["rideable_type", *TRIP_COLUMNS[3:]]
    assert (audit.is_read, audit.extra_columns, audit.reordered) == (
        False,
        " note, free",
        True,
    )
    assert (audit.records, audit.ragged_records) == (3, 2)


def test_reconciliation_ranks_only_duplicate_rides(answer, monkeypatch):
    ranked_row_counts = capture_input_row_counts(
        monkeypatch, trip_models, "preferred_versions"
    )
    rows = answer(
        "daily_reconciliation", raw_trips=[make_trip(str(n % 50)) for n in range(52)]
    )
    assert ranked_row_counts == [4, 4, 4]
    assert [row[2:] for row in rows] == [(50, 50, 50, 50, True)] * 3
