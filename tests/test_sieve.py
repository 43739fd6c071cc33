"""Test Bloom filters, and the merges and corrections that avoid shuffling most rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from docklane.operators import rows as row_operators
from docklane.operators import sieve
from docklane.plans import corrections
from docklane.plans.merges import merge_trips
from docklane.storage import upsert
from docklane.storage.table import Layout, Table
from tests.comparison import values
from tests.made_up import make_df, make_trip
from tests.watching import capture_write_plans, capture_input_row_counts


@pytest.mark.parametrize(("words", "spared"), [(sieve.SIEVE_WORDS, 800), (1, 0)])
def test_bloom_filter_matches_all_duplicate_keys_even_when_saturated(
    spark, monkeypatch, words, spared
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(1200).select(F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"))
    matched_df, unmatched_df = sieve.split_by_bloom_filter(
        df, ["key"], sieve.build_duplicate_bloom_filter(df, ["key"])
    )
    assert matched_df.filter("key is null or key < 200").count() == 400
    assert (matched_df.count(), unmatched_df.count()) == (1200 - spared, spared)


def test_merge_ranks_only_duplicate_rides(spark, warehouse, monkeypatch):
    ranked_counts = capture_input_row_counts(monkeypatch, upsert, "first_per_key")
    merge_trips(
        warehouse,
        make_df(spark, "raw_trips", [make_trip(str(n % 50)) for n in range(52)]),
    )
    assert ranked_counts == [4]
    assert values(warehouse.merged_trips.read(), "ride_id") == sorted(
        map(str, range(50))
    )


@pytest.mark.parametrize(("small", "shuffled"), [(100, False), (-1, True)])
def test_marts_are_shuffled_only_for_large_lookups(
    spark, warehouse, monkeypatch, small, shuffled
):
    monkeypatch.setattr(row_operators, "SMALL_LOOKUP_ROWS", small)
    mart_paths = (warehouse.station_hourly.path, warehouse.demand_weather.path)
    plans = capture_write_plans(monkeypatch, *mart_paths)
    weather_df = make_df(spark, "raw_weather", [])
    for ride_id in "ab":
        trips_df = make_df(spark, "raw_trips", [make_trip(ride_id)])
        demand_df = corrections.apply_corrections(warehouse, trips_df, weather_df)
    assert ["REBALANCE" in plan for plan in plans] == [shuffled] * 4
    assert values(demand_df, "departures", "arrivals") == [(0, 2), (2, 0)]
    assert [
        partition.count for partition in warehouse.demand_weather.files().values()
    ] == [1]


def test_daily_checksums_ignore_row_order_but_not_null_position(spark, tmp_path):
    schema = "rain double, snow double, day date"
    day = date(2026, 5, 20)
    table = Table(spark, str(tmp_path), Layout(schema, ("day",)))
    rain_row = (1.0, None, day)
    snow_row = (None, 1.0, day)
    dry_row = (0.0, 0.0, day)
    original, reordered, changed = (
        corrections._daily_checksums(table, make_df(spark, schema, rows))
        for rows in ([rain_row, dry_row], [dry_row, rain_row], [snow_row, dry_row])
    )
    assert original == reordered != changed
