"""Tests for archive and CSV ingestion against pure Python readers. Corrupt inputs are synthetic."""

import csv
import io
import json
from pathlib import Path

import pytest

from docklane.models.trips import clean_trips
from docklane.plans import build
from docklane.plans.queries import archives_to_demand
from docklane.session import setting
from docklane.sources import queries, unzip
from docklane.sources.archives import land_archives, read_archive_folder
from docklane.sources.landing import Folder
from docklane.sources.raw import TRIP_COLUMNS
from docklane.sources.trip_files import read_trip_files, restore_files
from docklane.storage.warehouse import WEATHER_HOURS
from tests import brute_force
from tests.comparison import (
    assert_same_rows,
    read_raw_rows,
    run_reference_query,
    values,
)
from tests.made_up import (
    make_archive,
    make_csv_text,
    make_df,
    make_trip,
    make_trip_file,
    write_tables,
)
from tests.stopping import fail_first_task_attempt, run_with_crashes


def make_single_trip_csv(ride_id: str) -> str:
    return make_csv_text([make_trip(ride_id)])


def make_corrupt_archive(archive_key: str, corrupt_fn) -> dict:
    valid_archive = make_archive(
        archive_key,
        {"a.csv": make_single_trip_csv("from damaged"), "notes.txt": "last entry"},
    )
    return valid_archive | {"zip_bytes": corrupt_fn(valid_archive["zip_bytes"])}


ARCHIVES = [
    make_archive(
        "202406-city-tripdata.zip",
        {
            "folder/": "",
            "a.csv": make_single_trip_csv("overwritten"),
            "folder/b.CSV": make_single_trip_csv("upper case"),
            "__MACOSX/._a.csv": "not a table",
            "readme.txt": "no trips",
        },
    ),
    make_archive(
        "202407-city-tripdata.csv.zip",
        {"x/a.csv": "", "y/a.csv": make_single_trip_csv("last of three")},
    ),
    make_archive(
        "JC-202406-city-tripdata.zip", {"a.csv": make_single_trip_csv("other city")}
    ),
    make_archive(
        "209912-city-tripdata.zip",
        {
            name: make_single_trip_csv(name)
            for name in ["_h.csv", "../.h.csv", "a:b.csv", "é 100% [1].csv"]
        },
    ),
    make_archive("202408-city-tripdata.zip", {}),
    make_archive(
        "202405-city-tripdata.zip", {"early.csv": make_single_trip_csv("too early")}
    ),
    make_archive(
        "jc-202406-city-tripdata.zip",
        {"lower.csv": make_single_trip_csv("wrong prefix")},
    ),
    make_corrupt_archive("202409-cut-tripdata.zip", lambda content: content[:-30]),
    make_corrupt_archive(
        "202409-flipped-tripdata.zip", lambda content: content.replace(b"last", b"lost")
    ),
]

REVERSED_COLUMNS = TRIP_COLUMNS[::-1]
FILES = [
    make_trip_file(
        "usual.csv",
        make_csv_text(
            [make_trip("a", start_station_name='Pier "7", N'), make_trip("twice")]
        ),
    ),
    make_trip_file(
        "reversed.csv",
        make_csv_text([make_trip("reversed"), make_trip("twice")], REVERSED_COLUMNS),
        "jc",
    ),
    make_trip_file(
        "fewer.csv",
        make_csv_text([make_trip("fewer")], TRIP_COLUMNS[:1] + TRIP_COLUMNS[2:]),
    ),
    make_trip_file(
        "more.csv",
        make_csv_text([make_trip("more")], ["x", *map(str.upper, TRIP_COLUMNS), "y"]),
    ),
    make_trip_file(
        "windows.csv",
        "\N{BYTE ORDER MARK}\r\n"
        + make_csv_text(
            [make_trip("windows", end_station_name="", member_casual=" member ")],
            quoting=csv.QUOTE_ALL,
            lineterminator="\r\n\r\n",
        ),
    ),
    make_trip_file(
        "return.csv",
        make_csv_text([make_trip("return", start_station_name="Elm\rSt,\0")]),
    ),
    make_trip_file(
        "short.csv",
        make_single_trip_csv("short").removesuffix(",40.71,-74.01,member\n"),
    ),
    make_trip_file(
        "long.csv", make_single_trip_csv("long").rstrip() + ",surplus,fields,here"
    ),
    make_trip_file(
        "repeat.csv",
        make_single_trip_csv("first").replace("casual\n", "casual,ride_id\n")[:-1]
        + ",2",
    ),
    make_trip_file("foreign.csv", "tripduration,bikeid\n600,7\n"),
    make_trip_file("empty.csv", ""),
    make_trip_file("header.csv", make_csv_text([])),
    *(
        make_trip_file(name, make_single_trip_csv(name))
        for name in ["_h.csv", "a:b.csv", "a.CSV", "a.csv.tmp"]
    ),
    make_trip_file("deeper/a.csv", make_single_trip_csv("deeper")),
    make_trip_file("a.csv", make_single_trip_csv("not jersey city"), "JC"),
]


def read_files_recursively(landing_dir: Path) -> dict[str, bytes]:
    file_paths = (path for path in (landing_dir / "trips").rglob("*") if path.is_file())
    return {
        str(path.relative_to(landing_dir)): path.read_bytes() for path in file_paths
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir) -> str:
    output_dir = tmp_path_factory.mktemp("deliveries")
    return write_tables(output_dir, small_dir, trip_archives=ARCHIVES, trip_files=FILES)


def test_archive_members_are_listed_and_extracted_byte_for_byte(
    spark, data_dir, tmp_path
):
    expected_members, expected_files = brute_force.landing(
        read_raw_rows("trip_archives", data_dir)
    )
    landing_dir = tmp_path / "a landing folder"
    members_df = queries.ingest_trip_archives(
        spark, data_dir, landing_dir=str(landing_dir)
    )
    assert values(members_df) == sorted(expected_members)
    assert read_files_recursively(landing_dir) == expected_files


def test_archives_split_across_tasks_are_extracted_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(unzip, "BYTES_PER_TASK", 300)
    (tmp_path / "zip files").mkdir()
    for archive in ARCHIVES:
        (tmp_path / "zip files" / archive["archive_key"]).write_bytes(
            archive["zip_bytes"]
        )
    landing = land_archives(
        read_archive_folder(spark, f"{tmp_path}/zip files"), f"{tmp_path}/in"
    )
    expected_members, expected_files = brute_force.landing(ARCHIVES)
    assert values(landing.members) == sorted(expected_members)
    assert read_files_recursively(tmp_path / "in") == expected_files
    assert landing.unreadable.count() == 2


def test_landing_report_lists_outcome_per_archive(spark, tmp_path):
    report_df = queries.archive_landing_report(
        spark, write_tables(tmp_path, trip_archives=ARCHIVES)
    )
    assert report_df.select(
        "month", "outcome", "csv_members", "landed_members"
    ).collect() == [
        (202405, "out_of_range", 0, 0),
        (202406, "overwritten", 2, 1),
        (202407, "overwritten", 2, 1),
        (202408, "no_csv", 0, 0),
        (202409, "unreadable", 0, 0),
        (202409, "unreadable", 0, 0),
        (209912, "landed", 4, 4),
        (202406, "landed", 1, 1),
        (None, "other_name", 0, 0),
    ]
    _, expected_files = brute_force.landing(ARCHIVES)
    assert sum(values(report_df, "landed_bytes")) == sum(
        map(len, expected_files.values())
    )


def test_land_archives_filters_by_month_and_lists_unreadable_archives(spark, tmp_path):
    land_archives(
        make_df(spark, "trip_archives", ARCHIVES), str(tmp_path / "in"), 202407, 202409
    )
    assert list(read_files_recursively(tmp_path / "in")) == ["trips/nyc/a.csv"]
    unreadable_jsonl = "".join(
        part.read_text() for part in tmp_path.glob("in.unreadable/*.json")
    )
    archive_keys = sorted(
        json.loads(line)["archive_key"] for line in unreadable_jsonl.splitlines()
    )
    assert archive_keys == ["202409-cut-tripdata.zip", "202409-flipped-tripdata.zip"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "in.unreadable"]


def test_extraction_is_idempotent_on_task_retry(spark, tmp_path):
    archives_df = fail_first_task_attempt(make_df(spark, "trip_archives", ARCHIVES))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        landing = land_archives(archives_df, str(tmp_path / "in"))
    expected_members, expected_files = brute_force.landing(ARCHIVES)
    assert values(landing.members) == sorted(expected_members)
    assert read_files_recursively(tmp_path / "in") == expected_files


def test_write_failure_raises_instead_of_marking_archive_unreadable(spark, tmp_path):
    (tmp_path / "not-a-folder").touch()
    archives_df = make_df(spark, "trip_archives", ARCHIVES[:1])
    with pytest.raises(Exception, match="not-a-folder"):
        unzip.unpack_archives(
            archives_df, (tmp_path / "not-a-folder").as_uri()
        ).collect()


def test_move_is_idempotent_but_raises_for_missing_file(tmp_path):
    folder = Folder(tmp_path.as_uri())
    folder.put("staged", io.BytesIO(b"content"))
    for _attempt in range(2):
        folder.take(folder, "staged", "trips/nyc/a.csv")
    assert read_files_recursively(tmp_path) == {"trips/nyc/a.csv": b"content"}
    with pytest.raises(OSError):
        folder.take(folder, "staged", "trips/nyc/b.csv")


def test_csv_columns_are_resolved_by_name_across_layouts(spark, data_dir, tmp_path):
    records = brute_force.parse_csv_records(read_raw_rows("trip_files", data_dir))
    expected = run_reference_query(
        "clean_trips", write_tables(tmp_path, raw_trips=records)
    )
    assert {"reversed", "windows", "short", "_h.csv"} < set(
        expected["ride_id"].to_pylist()
    )
    assert_same_rows(queries.load_trip_files(spark, data_dir), expected)


def test_header_applies_to_all_partitions_of_large_file(spark, tmp_path):
    rides = [make_trip(f"ride-{i}", start_station_name="x" * 1000) for i in range(9000)]
    (tmp_path / "trips" / "jc").mkdir(parents=True)
    (tmp_path / "trips" / "jc" / "large.csv").write_text(
        make_csv_text(rides, REVERSED_COLUMNS)
    )
    raw_df = read_trip_files(spark, f"{tmp_path}/trips/*/*.csv")
    assert raw_df.rdd.getNumPartitions() > 1
    assert values(raw_df, "ride_id") == sorted(ride["ride_id"] for ride in rides)


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    traversal_file = make_trip_file("a.csv", "") | {
        "file_path": "/../../trips/nyc/a.csv"
    }
    restore_files(
        make_df(spark, "trip_files", [traversal_file]),
        str(tmp_path / "deep" / "landing"),
    )
    [output_path] = tmp_path.rglob("*.csv")
    assert output_path.is_relative_to(tmp_path / "deep" / "landing")


def test_archives_to_demand_matches_reference_on_extracted_trips(
    spark, data_dir, tmp_path
):
    _, extracted_files = brute_force.landing(read_raw_rows("trip_archives", data_dir))
    file_rows = [
        {"file_path": f"/{path}", "body": body.decode()}
        for path, body in extracted_files.items()
    ]
    reference_dir = write_tables(
        tmp_path,
        raw_trips=brute_force.parse_csv_records(file_rows),
        raw_weather=read_raw_rows("raw_weather", data_dir),
    )
    expected = run_reference_query("mart_demand_weather", reference_dir)
    assert_same_rows(archives_to_demand(spark, data_dir), expected)


def test_trip_pipeline_recovers_from_crash_at_every_stage(spark, warehouse):
    archives_df = make_df(spark, "trip_archives", ARCHIVES)
    empty_weather_df = make_df(spark, WEATHER_HOURS.schema, [])
    assert (
        run_with_crashes(
            lambda: build.archives_to_demand(warehouse, archives_df, empty_weather_df)
        )
        >= 4
    )
    assert (
        read_files_recursively(Path(warehouse.landing_dir))
        == brute_force.landing(ARCHIVES)[1]
    )
    demand_df = warehouse.demand_weather.read().filter("station_id = 'A'")
    assert values(demand_df, "city", "departures") == [("jc", 1), ("nyc", 5)]


def test_read_trip_files_tolerates_unusual_file_names_and_headers(spark, tmp_path):
    names = ["nyc/a.csv", "nyc/_b.csv", "nyc/.c.csv", "jc/d 12:30%.csv", "_new/e.csv"]
    file_contents = {name: make_csv_text([make_trip(name)]) for name in names}
    # Synthetic edge cases: a 200 kB header field and a file with about 1,000 columns.
    file_contents["nyc/junk.csv"] = f"{'x' * 200_000}\nno trip\n"
    file_contents["nyc/wide.csv"] = make_csv_text(
        [make_trip("wide")], [*map(str, range(990)), *TRIP_COLUMNS]
    )
    for name, content in file_contents.items():
        (tmp_path / "trips" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "trips" / name).write_text(content)
    expected = sorted(
        (name, "jc" if name.startswith("jc") else "nyc") for name in [*names, "wide"]
    )
    assert (
        values(clean_trips(read_trip_files(spark, str(tmp_path))), "ride_id", "city")
        == expected
    )
    for pattern, expected_names in [
        ("nyc/*[abc].csv", names[:3]),
        ("{jc,_new}", names[3:]),
    ]:
        matched_df = read_trip_files(spark, f"{tmp_path}/trips/{pattern}")
        assert values(matched_df, "ride_id") == sorted(expected_names)
