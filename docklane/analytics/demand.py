"""Demand analytics: weather effects, anomaly detection and lag features.

``service_dates`` holds the dates on which at least one trip starts. An hour or day without
activity is treated as zero demand on a service date and as missing data otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.clock import LOCAL_ZONE, hours_of_day
from docklane.models.activity import GRAIN
from docklane.models.weather import MEASURES, to_local_time
from docklane.session import shuffle_partition_count
from docklane.storage.scratch import materialize_with_metrics

TEMPERATURE_BAND_C = 5

_STATION = ["station_id", "city"]
_CITY_HOUR = ["city", "activity_hour"]
_WEEK_HOURS = 168


def join_local_weather(
    hourly: DataFrame, weather: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Join hourly demand to weather converted to ``zone``, the trips' local time zone."""
    joined = hourly.join(to_local_time(weather, zone), _CITY_HOUR, "left")
    return joined.select(
        *GRAIN, "departures", "arrivals", "weather_hour_utc", *MEASURES
    )


def aggregate_demand_by_weather(
    staged_trips: DataFrame, weather: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Aggregate hourly departures by city, temperature band and condition (dry, rain or snow)."""
    demand = staged_trips.groupBy(
        "city", F.col("start_hour").alias("activity_hour")
    ).agg(
        F.count("*").alias("departures"),
        F.count_if(~F.col("is_member")).alias("casual"),
    )
    temp_band = F.floor(F.col("temp_c") / TEMPERATURE_BAND_C) * TEMPERATURE_BAND_C
    precip_type = (
        F.when(F.col("snow_cm") > 0, "snow")
        .when(F.col("precip_mm") > 0, "rain")
        .otherwise("dry")
    )
    return (
        weather.dropna(subset=["temp_c", "precip_mm", "snow_cm"])
        .withColumn("activity_date", F.to_date("activity_hour"))
        .join(service_dates, "activity_date")
        .join(demand, _CITY_HOUR, "left")
        .fillna(0, ["departures", "casual"])
        .groupBy(
            "city", temp_band.cast("int").alias("temp_band"), precip_type.alias("sky")
        )
        .agg(
            F.count("*").alias("hours"),
            F.sum("departures").alias("departures"),
            F.avg("departures").alias("departures_per_hour"),
            F.try_divide(F.sum("casual"), F.sum("departures")).alias("casual_share"),
        )
    )


def detect_demand_anomalies(
    trips: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find outliers in daily station departures by z-score against a trailing baseline.

    Each station's window partition has one row per day, so its size is bounded by the date range.
    """
    daily = trips.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.col("start_date").alias("activity_date"),
    ).agg(F.count("*").alias("departures"))
    daily, metrics = materialize_with_metrics(
        daily, "daily-departures", last=F.max("activity_date")
    )
    date_range = F.sequence(F.min("activity_date"), F.lit(metrics["last"]).cast("date"))
    daily_series = (
        daily.groupBy("station_id")
        .agg(F.explode(date_range).alias("activity_date"))
        .join(daily.select("activity_date").distinct(), "activity_date")
        .join(daily, ["station_id", "activity_date"], "left")
        .fillna({"departures": 0})
    )
    baseline_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-lookback_days, -1)
    )
    deviation = F.col("departures") - F.col("baseline_mean")
    return (
        daily_series.withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("departures").over(baseline_window),
                "baseline_sd": F.stddev_samp("departures").over(baseline_window),
            }
        )
        .withColumn("z_score", F.try_divide(deviation, "baseline_sd"))
        .filter(F.col("baseline_days") >= min_baseline_days)
        .filter(F.round(F.abs("z_score"), 6) > z_threshold)
    )


def _build_hourly_spine(hourly: DataFrame, service_dates: DataFrame) -> DataFrame:
    """Build an hourly spine from each station's first to last activity, partitioned by station.

    The spine covers each service date and its preceding week, so a lag of N rows equals N hours.
    ``departures`` is null on days added only as padding. The shuffle and sort run at daily grain,
    before exploding to hours multiplies the row count by 24.
    """
    day = F.col("activity_date")
    date_spine = (
        service_dates.select(
            day.alias("served"), F.explode(F.sequence(day - 7, day)).alias("day")
        )
        .groupBy(F.col("day").alias("activity_date"))
        .agg(F.max(F.when(F.col("day") == F.col("served"), 0)).alias("when_idle"))
    )
    departures_by_hour = F.map_from_entries(
        F.collect_list(F.struct("activity_hour", "departures"))
    )
    active_days = (
        hourly.filter("departures > 0")
        .groupBy(*_STATION, day)
        .agg(departures_by_hour.alias("hours"))
    )
    departures = F.coalesce(F.try_element_at("hours", "activity_hour"), "when_idle")
    return (
        hourly.groupBy(*_STATION)
        .agg(
            F.min("activity_hour").alias("first"), F.max("activity_hour").alias("last")
        )
        .withColumn(
            "activity_date",
            F.explode(F.sequence(F.to_date("first"), F.to_date("last"))),
        )
        .join(date_spine, "activity_date")
        .join(active_days, [*_STATION, "activity_date"], "left")
        .repartition(shuffle_partition_count(hourly.sparkSession), "station_id")
        .sortWithinPartitions(*_STATION, day)
        .withColumn("activity_hour", F.explode(hours_of_day("activity_date")))
        .filter(F.col("activity_hour").between(F.col("first"), F.col("last")))
        .select(*GRAIN, departures.alias("departures"))
    )


def build_lag_features(
    hourly: DataFrame, weather: DataFrame, service_dates: DataFrame
) -> DataFrame:
    """Build a gap-filled hourly demand table with lag and weather features for forecasting.

    Each station's window partition has one row per hour, so its size is bounded by the date range.
    """
    station_window = Window.partitionBy(*_STATION).orderBy("activity_hour")

    def aggregate_trailing_week(agg_expr: Column) -> Column:
        """Subtract two running totals: one step per row instead of 168 for a sliding frame."""
        running_total, week_ago_total = (
            agg_expr.over(
                station_window.rowsBetween(Window.unboundedPreceding, -offset - 1)
            )
            for offset in (0, _WEEK_HOURS)
        )
        return running_total - F.coalesce(week_ago_total, F.lit(0))

    features = {
        **{
            f"lag_{n}h": F.lag("departures", n).over(station_window)
            for n in (1, 24, _WEEK_HOURS)
        },
        "mean_prev_168h": F.try_divide(
            aggregate_trailing_week(F.sum("departures")),
            aggregate_trailing_week(F.count("departures")),
        ),
    }
    return (
        _build_hourly_spine(hourly, service_dates)
        .withColumns(features)
        .filter(F.isnotnull("departures"))
        .join(weather, _CITY_HOUR, "left")
        .select(*GRAIN, "departures", *features, "temp_c", "precip_mm")
    )
