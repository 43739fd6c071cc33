"""Test ingestion of feed and weather responses. The malformed responses are synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

from docklane.plans import loads
from docklane.sources.queries import publish_status_messages
from docklane.sources.responses import read_feed_responses, read_weather_responses
from tests import brute_force
from tests.comparison import read_raw_rows, values
from tests.made_up import (
    make_df,
    minute,
    make_feed_response,
    make_weather_response,
    write_tables,
)

EDGE_CASE_RESPONSES = [
    make_feed_response(
        [
            {
                "station_id": "é\n😀",
                "whole": 3,
                "fraction": 3.0,
                "none": None,
                "deep": {"a": [{}]},
            },
            "{not an object}",
            [{"station_id": "inside a list"}],
            None,
            {},
            {
                "station_id": 7,
                "ingest_ts": 1,
                "feed_last_updated": "x",
                "fraction": 2.0,
                "s": "3",
            },
            {
                "station_id": {"nested": 1},
                "deep": {"ingest_ts": "stays"},
                "large": 2**70,
            },
        ],
        at=0.0125,
        last_updated=1_780_000_000,
    ),
    make_feed_response([{"station_id": "a"}] * 2, last_updated="1780000000"),
    make_feed_response([{"station_id": "a"}], last_updated=17.0),
    make_feed_response([{"station_id": "a"}]),
    make_feed_response([]),
    make_feed_response('{"data": {"stations": [{"station_id": "cut off"}]}'),
    make_feed_response('{"data": {"stations": {"station_id": "not a list"}}}'),
    make_feed_response("<html>busy</html>"),
    make_feed_response(None),
]


def canonical(message: dict) -> str:
    """Serialize to JSON with sorted keys, preserving the distinction between 3 and 3.0."""
    return json.dumps(message, sort_keys=True)


def expected_messages(responses: list[dict]):
    for row in responses:
        for item_no, item in enumerate(
            brute_force.parse_stations(row["payload"]) or []
        ):
            if isinstance(item, dict):
                station_id = item.get("station_id")
                last_updated = json.loads(row["payload"]).get("last_updated")
                fetched_at = (
                    row["fetched_at"].isoformat(timespec="microseconds") + "+00:00"
                )
                yield (
                    row["fetch_id"],
                    item_no,
                    str(station_id) if type(station_id) in (str, int) else None,
                    last_updated if type(last_updated) is int else None,
                    canonical(
                        item
                        | {"ingest_ts": fetched_at, "feed_last_updated": last_updated}
                    ),
                )


def read_json_lines(directory: Path) -> list[dict]:
    text = "".join(
        part.read_text(encoding="utf-8") for part in directory.glob("part-*")
    )
    return [json.loads(line) for line in text.splitlines()]


def test_messages_preserve_all_keys_and_json_types(spark, small_dir, tmp_path):
    data_dir = write_tables(tmp_path, small_dir, status_feeds=EDGE_CASE_RESPONSES)
    published = values(publish_status_messages(spark, data_dir))
    actual = [(*keys, canonical(json.loads(data))) for *keys, data in published]
    assert actual == sorted(expected_messages(read_raw_rows("status_feeds", data_dir)))


def test_publishing_is_idempotent_and_reports_every_fetch(spark, tmp_path):
    for _run in range(2):
        loads.publish_status_messages(
            make_df(spark, "status_feeds", EDGE_CASE_RESPONSES), str(tmp_path)
        )
    written = sorted(map(canonical, read_json_lines(tmp_path / "messages")))
    assert written == sorted(row[-1] for row in expected_messages(EDGE_CASE_RESPONSES))
    report = sorted(
        read_json_lines(tmp_path / "fetches"), key=lambda fetch: fetch["fetch_id"]
    )
    assert [fetch["messages"] for fetch in report] == [4, 2, 1, 1, 0, 0, 0, 0, 0]
    assert [fetch["usable"] for fetch in report] == [True] * 5 + [False] * 4


def test_station_info_is_overwritten_with_latest_valid_response_per_feed(
    spark, warehouse
):
    stations = [
        {"station_id": 7, "lat": "40.5", "capacity": "12", "region_id": 71},
        3,
        {"lat": "x"},
    ]
    responses = [
        make_feed_response([{"station_id": "old"}], at=0),
        make_feed_response(stations, at=1),
        make_feed_response("<html>busy</html>", at=2),
        make_feed_response([{"station_id": "closed down"}], at=0, feed="south"),
        make_feed_response([], at=1, feed="south"),
    ]
    assert (
        loads.load_station_info(
            warehouse, make_df(spark, "station_feeds", responses[:1])
        )
        == 1
    )
    assert (
        loads.load_station_info(warehouse, make_df(spark, "station_feeds", responses))
        == 2
    )
    assert values(warehouse.station_info.read()) == [
        ("north", 0, "7", None, 40.5, None, 12, "71", minute(1)),
        ("north", 2, None, None, None, None, None, None, minute(1)),
    ]


def test_weather_has_one_row_per_time_entry_regardless_of_other_arrays(
    spark, warehouse
):
    hourly = {
        "time": ["t0", None],
        "temperature_2m": [1, 2.5, 3],
        "relative_humidity_2m": [40],
        "precipitation": ["0.1", 0.2],
        "wind_speed_10m": [],
    }
    invalid_payloads = [
        {"snowfall": [1]},
        '{"hourly": {"time": ["t"], "snowfall": [oops]}}',
        "{",
        None,
    ]
    responses = [
        make_weather_response(payload) for payload in (hourly, *invalid_payloads)
    ]
    for _run in range(2):
        row_counts = loads.load_weather(
            warehouse, make_df(spark, "weather_payloads", responses)
        )
        assert row_counts == {"nyc": 2}
    assert values(warehouse.weather.read(), "item_no", *hourly, "snowfall") == [
        (0, "t0", 1.0, 40.0, None, None, None),
        (1, None, 2.5, None, 0.2, None, None),
    ]


def test_saved_files_are_read_as_responses(spark, tmp_path):
    (tmp_path / "jc").mkdir()
    (tmp_path / "jc" / "notes.txt").write_text("not a response")
    (tmp_path / "jc" / "first.json").write_text("{\n}")
    os.utime(tmp_path / "jc" / "first.json", (86_400, 86_400))
    expected = (datetime(1970, 1, 2), "{\n}")
    assert values(read_feed_responses(spark, str(tmp_path)).drop("fetch_id")) == [
        ("jc", *expected)
    ]
    weather_df = read_weather_responses(spark, str(tmp_path)).drop("fetch_id")
    assert values(weather_df) == [("jc", 40.7178, -74.0431, *expected)]


def test_publish_and_load_preserve_numeric_literals(answer):
    items = [
        '{"station_id":11047.10,"huge":1e400,"deep":[{"fine":0.12345678901234567890123},-0]}',
        '{"x":{"station_id":1},"station_id":11047.1,"note":"kept: 1.50, \\"2.0]","lat":4.070E1}',
        '{"station_id":1e400,"is_renting":-0,"ingest_ts":2.50}',
    ]
    responses = [
        make_feed_response(
            f'{{"last_updated": 3.0, "data": {{"stations": [{", ".join(items)}]}}}}'
        )
    ]
    ids = ["11047.10", "11047.1", "1e400"]

    def parse_lossless(text: str) -> dict:
        return json.loads(text, parse_float=list, parse_int=list)

    published = answer("publish_status_messages", status_feeds=responses)
    timestamps = parse_lossless(
        '{"ingest_ts": "2026-05-20T12:00:00.000000+00:00", "feed_last_updated": 3.0}'
    )
    assert [parse_lossless(row[-1]) for row in published] == [
        parse_lossless(item) | timestamps for item in items
    ]
    assert [row[2:4] for row in published] == [(station_id, None) for station_id in ids]
    streamed = answer("stream_feed_messages", status_feeds=responses)
    assert [(row[2], row[9]) for row in streamed] == [
        (station_id, None) for station_id in ids
    ]
    loaded = answer("load_station_info", station_feeds=responses)
    assert [(row[2], row[4]) for row in loaded] == list(zip(ids, [None, 40.7, None]))
