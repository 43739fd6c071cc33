"""Test the physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklane.analytics import queries as reports
from docklane.models import activity, trips
from docklane.models.status import status_changes
from docklane.models.trips import stage_trips
from docklane.models.views import StoredViews, Views
from docklane.operators.rows import with_group_aggregates
from docklane.plans.loads import load_trips
from docklane.plans.refresh import hourly_activity_since
from docklane.plans.reload import reload_raw_tables
from docklane.session import setting
from docklane.sources.trip_files import read_trip_files, restore_files
from docklane.storage.bucketed import BucketedTable
from docklane.storage.warehouse import Warehouse
from docklane.streaming.trips import HourlyTripsStream
from tests.comparison import values
from tests.made_up import make_csv_text, make_df, make_trip, make_trip_file
from tests.watching import capture_input_row_counts


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        yield


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory) -> StoredViews:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    load_trips(warehouse, Views(spark, small_dir).raw("raw_trips"))
    return StoredViews(warehouse, small_dir)


def test_demand_mart_scans_raw_trips_once_without_python_udfs(spark, small_dir):
    plan = get_executed_plan(Views(spark, small_dir).mart_demand_weather)
    assert len(re.findall(r"FileScan.*raw_trips", plan)) == 1
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_trips_are_partially_deduplicated_before_single_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = get_executed_plan(Views(spark, small_dir).trips).split(
        "Exchange "
    )
    assert re.search(r"WindowGroupLimit.*Final", post_shuffle)
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle)
    assert "landed_at" not in pre_shuffle


def test_bloom_filter_deduplication_matches_clean_trips(spark, mixed_dir):
    raw_df = Views(spark, mixed_dir).raw("raw_trips")
    assert values(trips.sifted_trips(raw_df)) == values(trips.clean_trips(raw_df))


def test_reload_ranks_only_duplicate_rides(spark, warehouse, monkeypatch):
    ranked_counts = capture_input_row_counts(monkeypatch, trips, "preferred_versions")
    raw_tables = {"raw_trips": [make_trip(str(n % 50)) for n in range(52)]}
    reload_raw_tables(
        warehouse, lambda name: make_df(spark, name, raw_tables.get(name, []))
    )
    assert ranked_counts == [4]
    assert values(warehouse.trips.read(), "ride_id") == sorted(map(str, range(50)))


def test_no_broadcast_above_size_threshold(spark, small_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        assert "Broadcast" not in get_executed_plan(
            Views(spark, small_dir).mart_demand_weather
        )


def test_messages_with_enough_splits_are_parsed_without_a_shuffle(spark, small_dir):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        assert "Exchange" not in get_executed_plan(
            Views(spark, small_dir).stage_station_status
        )


def test_sample_date_prunes_trip_partitions(stored):
    plan = get_executed_plan(
        activity.trips_hourly(stage_trips(stored.trips, date(2025, 5, 1)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*start_date#\d+ = 2025-05-01", plan)


def test_refresh_prunes_partitions_with_one_day_lookback(stored):
    plan = get_executed_plan(hourly_activity_since(stored.trips, date(2026, 5, 29)))
    assert re.search(r"PartitionFilters: \[[^]]*start_date#\d+ >= 2026-05-28", plan)


def test_warehouse_report_prunes_unused_trip_columns(spark, stored):
    plan = get_executed_plan(reports.daily_demand_trend(spark, stored))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "start_station_id:string,city:string"
    ]


def test_skewed_station_history_is_distributed_across_partitions(spark, small_dir):
    staged_df = Views(spark, small_dir).stage_station_status.limit(0)
    readings_df = spark.range(30_000).select(
        F.lit("busy").alias("station_id"),
        F.timestamp_seconds(F.col("id") * 10).alias("publish_time"),
        F.col("id").alias("num_bikes_available"),
    )
    changes_df = status_changes(
        readings_df.unionByName(staged_df, allowMissingColumns=True)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = dict(
            changes_df.select(F.spark_partition_id()).groupBy(1).count().collect()
        )
    assert sum(partition_sizes.values()) == 30_000
    assert max(partition_sizes.values()) < 15_000


def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark):
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"),
    ):
        assert "skew=true" in get_executed_plan(
            with_group_aggregates(df, ["key"], F.count("*"))
        )


def test_trip_stream_aggregates_one_day_from_two_partitions(spark, tmp_path):
    job = HourlyTripsStream(spark, str(tmp_path))
    job.replay([make_df(spark, "raw_trips", [make_trip("1")])])
    plan = get_executed_plan(job.activity([date(2026, 5, 20)]))
    assert re.search(
        r"PartitionFilters: \[.*start_date#\d+ IN \(2026-05-19,2026-05-20\)", plan
    )


def test_join_does_not_shuffle_bucketed_key_index(spark, tmp_path):
    index = BucketedTable(spark, str(tmp_path), "id bigint", ["id"], buckets=5)
    for start in (0, 100):
        index.append(index.dealt_alike(spark.range(start, start + 100)))
    joined_df = (
        index.dealt_alike(spark.range(90, 300)).hint("merge").join(index.read(), "id")
    )
    assert (
        get_executed_plan(joined_df).count("Exchange ") == 1
        and joined_df.count() == 110
    )


def test_only_files_with_nonstandard_headers_are_joined_to_column_layout(
    spark, tmp_path
):
    contents = {
        "usual.csv": make_csv_text([make_trip("1")]),
        "other.csv": make_csv_text([make_trip("2")], ["ride_id"]),
    }
    files_df = make_df(
        spark, "trip_files", [make_trip_file(*item) for item in contents.items()]
    )
    restore_files(files_df, str(tmp_path))
    trips_df = read_trip_files(spark, str(tmp_path))
    scans = trips_df._jdf.queryExecution().sparkPlan().collectLeaves()
    assert [
        scans.apply(n).selectedPartitions().totalNumberOfFiles() for n in (0, 1)
    ] == [1, 1]
    assert get_executed_plan(trips_df).count("Join ") == 1
