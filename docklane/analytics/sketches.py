"""Approximate aggregations that shuffle bounded-size sketches instead of individual trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklane.analytics.ridership import ROUTE_KEYS
from docklane.functions.clock import month_start
from docklane.models.trips import rider_label
from docklane.operators.percentiles import percentiles

# 2^14 HyperLogLog registers give a 0.8% standard error; the documented 5% bound is six times that.
_REGISTER_BITS = 14

# The frequent-items sketch has a maximum count error of this factor * rows / counters.
_SKETCH_ERROR_FACTOR = 3.5

# Pre-merge each city's sketches in this many buckets so no single task has to merge them all.
_MERGE_BUCKETS = 256


def duration_quantiles(staged_trips: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 trip duration per city, month and rider type.

    Uses a histogram with one-second bins, bounded because a trip lasts at most a day. Unlike a
    quantile sketch it is exact, and merging a group's counts is spread across many tasks.
    """
    labelled_trips = staged_trips.withColumns(
        {"month": month_start("start_date"), "rider": rider_label()}
    )
    percentile_levels = {"p50_sec": 50, "p90_sec": 90, "p99_sec": 99}
    quantiles = percentiles(
        labelled_trips,
        ["city", "month", "rider"],
        "trip_duration_sec",
        percentile_levels,
    )
    return quantiles.withColumnRenamed("rows", "trips")


def distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate daily and rolling 28-day distinct routes per city with HyperLogLog, to within 5%."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("activity_date"))
    sketch_28d = F.hll_union_agg("sketch").over(city_window.rangeBetween(-27, 0))
    return (
        trips.groupBy("city", F.col("start_date").alias("activity_date"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _REGISTER_BITS).alias("sketch"),
        )
        .select(
            "city",
            "activity_date",
            "trips",
            F.hll_sketch_estimate("sketch").alias("routes_day"),
            F.hll_sketch_estimate(sketch_28d).alias("routes_28d"),
        )
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all routes with at least ``min_share`` of a city's trips, and none below half that.

    The sketch is sized for a maximum error of one fifth of ``min_share``, so filtering the
    estimates at ``0.75 * min_share`` satisfies both guarantees.
    """
    num_counters = math.ceil(5 * _SKETCH_ERROR_FACTOR / min_share)
    max_routes = math.ceil(2 / min_share)

    # The sketch takes one string. Ids may contain any character, so length-prefix the start id.
    start_id, end_id = map(F.col, ROUTE_KEYS)
    route_key = F.concat(F.length(start_id), F.lit(":"), start_id, end_id)
    sketch = F.call_function("approx_top_k_accumulate", route_key, F.lit(num_counters))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    frequent_routes = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_routes)
    )
    key_parts = F.split("item", ":", 2)
    start_id_length = key_parts[0].cast("int")
    concatenated_ids = key_parts[1]
    return (
        trips.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("city", "lane")
        .agg(F.count("*").alias("trips"), sketch.alias("sketch"))
        .groupBy("city")
        .agg(F.sum("trips").alias("city_trips"), frequent_routes.alias("frequent"))
        .select("city", "city_trips", F.inline("frequent"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("city_trips"))
        .select(
            "city",
            F.left(concatenated_ids, start_id_length).alias("start_station_id"),
            F.substr(concatenated_ids, start_id_length + 1).alias("end_station_id"),
            F.col("count").alias("estimated_trips"),
            "city_trips",
        )
    )
