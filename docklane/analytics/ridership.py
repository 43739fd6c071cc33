"""Ridership metrics by route, station, city and time period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.clock import month_start
from docklane.functions.geo import distance_m
from docklane.models.activity import with_calendar
from docklane.models.trips import rider_label, explode_trip_events
from docklane.operators.percentiles import percentiles
from docklane.operators.rows import stack_rows
from docklane.operators.timeline import balance_extremes, cumulative_window
from docklane.storage.scratch import materialize

ROUTE_KEYS = ("start_station_id", "end_station_id")

_YOY_LAG_DAYS = 364

# A city has far more events than a single station, so it needs smaller time buckets.
_TIME_BUCKET_SIZE = timedelta(minutes=5)


def route_flows(staged_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly trips, member trips, median duration and straight-line distance per route."""
    flows = percentiles(
        staged_trips.withColumn("month", month_start("start_date")),
        ["month", *ROUTE_KEYS],
        "trip_duration_sec",
        {"median_duration_sec": 50},
        member_trips=F.col("is_member"),
    )
    for prefix in ("start", "end"):
        coords = stations.select("station_id", "lat", "lon")
        coords = coords.toDF(*(f"{prefix}_{name}" for name in coords.columns))
        flows = flows.join(coords, f"{prefix}_station_id", "left")
    distance = distance_m(*map(F.col, ["start_lat", "start_lon", "end_lat", "end_lon"]))
    return flows.select(
        "month",
        *ROUTE_KEYS,
        F.col("rows").alias("trips"),
        "member_trips",
        "median_duration_sec",
        F.round(distance).cast("bigint").alias("distance_m"),
    )


def top_stations(trips: DataFrame, stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the busiest start stations per city and month, with share and previous month's rank.

    Avoids ranking every station: the top N use a window group limit, and the previous rank is the
    count of stations ranked at least as high, which takes ``top_n`` comparisons per station.
    """
    group_keys = ["city", "month"]
    monthly = materialize(
        trips.groupBy(
            "city",
            month_start("start_date").alias("month"),
            F.col("start_station_id").alias("station_id"),
        ).agg(F.count("*").alias("departures")),
        "monthly-departures",
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("departures"), "station_id"
    )
    top_ranked = monthly.withColumn(
        "station_rank", F.row_number().over(rank_window)
    ).filter(F.col("station_rank") <= top_n)
    totals = monthly.groupBy(*group_keys).agg(F.sum("departures").alias("total"))

    previous_month = monthly.select(
        "city",
        F.add_months("month", 1).alias("month"),
        "station_id",
        F.struct(-F.col("departures"), "station_id").alias("standing"),
    )
    peer_sort_keys = previous_month.select(
        *group_keys, F.col("standing").alias("rival")
    )
    previous_ranks = (
        previous_month.join(top_ranked, [*group_keys, "station_id"], "left_semi")
        .join(peer_sort_keys, group_keys)
        .groupBy(*group_keys, "station_id")
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    return (
        top_ranked.join(totals, group_keys)
        .join(previous_ranks, [*group_keys, "station_id"], "left")
        .join(stations, "station_id", "left")
        .select(
            *group_keys,
            "station_rank",
            "station_id",
            "station_name",
            "departures",
            (F.col("departures") / F.col("total")).alias("share"),
            "previous_rank",
        )
    )


def weekly_profile(hourly: DataFrame, service_dates: DataFrame) -> DataFrame:
    """Average station activity by day of week and hour, counting idle service dates as zero."""
    service_day_counts = service_dates.groupBy(
        F.dayofweek("activity_date").alias("day_of_week")
    ).agg(F.count("*").alias("service_days"))
    group_keys = ["city", "station_id", "day_of_week", "hour_of_day"]
    return (
        with_calendar(hourly.join(service_dates, "activity_date"))
        .groupBy(*group_keys)
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.max("departures").alias("max_departures"),
        )
        .join(F.broadcast(service_day_counts), "day_of_week")
        .select(
            *group_keys,
            "service_days",
            (F.col("departures") / F.col("service_days")).alias("avg_departures"),
            (F.col("arrivals") / F.col("service_days")).alias("avg_arrivals"),
            "max_departures",
        )
    )


def rollup(staged_trips: DataFrame) -> DataFrame:
    """Aggregate trips by city, month, rider type and bike type, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by. Trips are pre-aggregated per
    station, so the rollup expands those aggregates for each level instead of individual trips.
    """
    dimensions = ["city", "month", "rider", "bike"]
    return (
        staged_trips.groupBy(
            "city",
            month_start("start_date").alias("month"),
            rider_label().alias("rider"),
            F.coalesce("rideable_type", F.lit("unknown")).alias("bike"),
            "start_station_id",
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if("is_weekend").alias("weekend_trips"),
            F.sum("trip_duration_sec").alias("seconds"),
        )
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            F.sum("weekend_trips").alias("weekend_trips"),
            F.count_distinct("start_station_id").alias("start_stations"),
            (F.sum("seconds") / F.sum("trips") / 60).alias("avg_duration_min"),
        )
        .select(
            "depth",
            *dimensions,
            "trips",
            "weekend_trips",
            "start_stations",
            "avg_duration_min",
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily city departures with 7-day and month-to-date totals and year-over-year growth.

    Window partitions have one row per day, so their size is bounded by the date range.
    """
    epoch_day = F.unix_date("activity_date")
    city_window = Window.partitionBy("city").orderBy(epoch_day)
    month_window = Window.partitionBy("city", month_start("activity_date")).orderBy(
        epoch_day
    )
    year_ago = F.col("departures_year_ago")

    def sum_departures(start_offset: int, end_offset: int) -> Column:
        return F.sum("departures").over(
            city_window.rangeBetween(start_offset, end_offset)
        )

    return (
        trips.groupBy("city", F.col("start_date").alias("activity_date"))
        .agg(
            F.count("*").alias("departures"),
            F.count_distinct("start_station_id").alias("active_stations"),
        )
        .withColumns(
            {
                "departures_7d": sum_departures(-6, 0),
                "month_to_date": F.sum("departures").over(
                    cumulative_window(month_window)
                ),
                "departures_year_ago": sum_departures(-_YOY_LAG_DAYS, -_YOY_LAG_DAYS),
            }
        )
        .withColumn("growth", (F.col("departures") - year_ago) / year_ago)
    )


def daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute net flow and the bikes and free docks required at midnight per station and day."""
    events = explode_trip_events(trips).withColumn(
        "activity_date", F.to_date("seen_at")
    )
    keys = ["station_id", "activity_date"]
    return balance_extremes(events, keys, "seen_at", ~F.col("is_departure")).select(
        *keys,
        F.col("losses").alias("departures"),
        F.col("gains").alias("arrivals"),
        (F.col("gains") - F.col("losses")).alias("net_flow"),
        F.greatest(-F.col("lowest"), F.lit(0)).alias("bikes_needed"),
        F.greatest("highest", F.lit(0)).alias("docks_needed"),
        F.when(F.col("lowest") < 0, F.col("lowest_at")).alias("lowest_at"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per city and day, and when the peak was first reached.

    Trips that cross midnight restart on the new day, so each day can be computed independently.
    """
    last_day = F.to_date(F.col("ended_at") - timedelta(microseconds=1))
    day_offsets = F.sequence(F.lit(0), F.datediff(last_day, "start_date"))
    trip_days = trips.withColumn("days_on", F.explode(day_offsets)).withColumn(
        "activity_date", F.date_add("start_date", F.col("days_on"))
    )
    midnight = F.col("activity_date").cast("timestamp")
    keys = ["city", "activity_date"]
    events = stack_rows(
        trip_days,
        keys,
        {"at": F.greatest("started_at", midnight), "starts": F.lit(True)},
        {"at": F.col("ended_at"), "starts": F.lit(False)},
    )
    return balance_extremes(
        events, keys, "at", F.col("starts"), _TIME_BUCKET_SIZE
    ).select(
        *keys,
        F.col("highest").alias("peak_trips"),
        F.col("highest_at").alias("peak_at"),
        F.col("gains").alias("trips_under_way"),
    )
