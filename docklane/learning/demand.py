"""Hourly station demand model, used to forecast departures and estimate lost demand.

Expected departures are a station's rate for the *slot* (hour of day, on a weekday or a weekend)
multiplied by a weather factor. The factor comes from a Poisson regression on city totals. A
station's daily profile is estimated from its full history, and its level from recent weeks, since
stations open, grow and close.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklane.functions.clock import LOCAL_ZONE, hours_of_day, is_weekend
from docklane.functions.geo import CITIES
from docklane.learning.linear import LinearModel, fit_linear, indicator, quantize
from docklane.models.activity import GRAIN
from docklane.storage.scratch import materialize, materialize_with_metrics

_SLOTS = 48
_STATION = ["city", "station_id"]
_CITY_HOUR = ["city", "activity_hour"]

# Half-life of the exponential decay that weights each day when estimating a station's level.
_HALF_LIFE_DAYS = 10

# Weight, in departures, of the city profile used as the prior for each station's daily profile.
_PRIOR_DEPARTURES = 40


def _slot() -> Column:
    return F.hour("activity_hour") + F.when(is_weekend("activity_hour"), 24).otherwise(
        0
    )


def _weather_features() -> dict[str, Column]:
    scaled_temp = quantize(
        F.coalesce((F.col("temp_c") - 15) / 10, F.lit(0.0)), -3, 2.5, 0.1
    )
    return {
        "warmth": scaled_temp,
        "warmth_squared": scaled_temp * scaled_temp,
        "rain": indicator(F.col("precip_mm") > 0),
        "downpour": indicator(F.col("precip_mm") > 2),
        "snow": indicator(F.col("snow_cm") > 0),
    }


@dataclass(frozen=True)
class DemandModel:
    """A baseline ``rate`` per city, station and slot, with a shared weather effect."""

    rates: DataFrame
    weather_effect: LinearModel

    def predict(self, station_hours: DataFrame, weather: DataFrame) -> DataFrame:
        """Add the ``predicted`` departures, treating missing weather as mild and dry."""
        weather_factor = F.exp(self.weather_effect.score(_weather_features()))
        return (
            station_hours.withColumn("slot", _slot())
            .join(self.rates, [*_STATION, "slot"], "left")
            .join(weather, _CITY_HOUR, "left")
            .select(
                *station_hours.columns,
                (F.coalesce("rate", F.lit(0.0)) * weather_factor).alias("predicted"),
            )
        )


def _aggregate_city_hours(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Return departures, weather and the slot mean per city and hour, for every date with trips."""
    totals = hourly.groupBy(*_CITY_HOUR).agg(F.sum("departures").alias("departures"))
    return (
        totals.filter("departures > 0")
        .select(F.to_date("activity_hour").alias("activity_date"))
        .distinct()
        .withColumn("city", F.explode(F.lit(list(CITIES))))
        .withColumn("activity_hour", F.explode(hours_of_day("activity_date")))
        .join(totals, _CITY_HOUR, "left")
        .join(weather, _CITY_HOUR, "left")
        .fillna({"departures": 0})
        .withColumn("slot", _slot())
        .withColumn(
            "usual", F.avg("departures").over(Window.partitionBy("city", "slot"))
        )
    )


def _estimate_station_rates(
    station_slots: DataFrame, city_slots: DataFrame
) -> DataFrame:
    """Estimate the hourly departure rate in mild, dry weather for each station and slot.

    The profile is departures per unit of exposure, shrunk towards the city profile where data is
    sparse. The level scales the profile to match the station's recent departures. Slots missing
    from the history are imputed with the mean of the other slots.
    """
    station_window = Window.partitionBy(*_STATION)
    prior = _PRIOR_DEPARTURES * F.try_divide("city_departures", "city_total")
    profile = (F.col("departures") + prior) / F.col("exposure")
    level = F.try_divide(
        F.sum("recent").over(station_window),
        F.sum(profile * F.col("recent_exposure")).over(station_window),
    )
    rate = level * F.coalesce(profile, F.avg(profile).over(station_window))
    return (
        station_slots.select(*_STATION)
        .distinct()
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS - 1))))
        .join(station_slots, [*_STATION, "slot"], "left")
        .fillna(0, ["departures", "recent"])
        .join(city_slots, ["city", "slot"], "left")
        .select(*_STATION, "slot", rate.alias("rate"))
    )


def fit_demand(hourly: DataFrame, weather: DataFrame) -> DemandModel:
    """Fit the demand model on hourly activity, treating missing hours as zero departures."""
    city_hours, metrics = materialize_with_metrics(
        _aggregate_city_hours(hourly, weather),
        "city-hours",
        last_day=F.max("activity_date"),
    )
    features = _weather_features()
    departures = F.col("departures")
    weather_effect = fit_linear(
        city_hours, features, departures, "poisson", exposure=F.col("usual")
    )

    # A slot's exposure is its number of hours, each weighted by its weather factor.
    weather_factor = F.exp(weather_effect.score(features))
    age_days = F.datediff(F.lit(metrics["last_day"]).cast("date"), "activity_date")
    recency_weight = F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    city_slots = (
        city_hours.groupBy("city", "slot")
        .agg(
            F.sum(weather_factor).alias("exposure"),
            F.sum(weather_factor * recency_weight).alias("recent_exposure"),
            F.sum(departures).alias("city_departures"),
        )
        .withColumn(
            "city_total", F.sum("city_departures").over(Window.partitionBy("city"))
        )
    )
    station_slots = hourly.groupBy(*_STATION, _slot().alias("slot")).agg(
        F.sum(departures).alias("departures"),
        F.sum(departures * recency_weight).alias("recent"),
    )
    return DemandModel(
        _estimate_station_rates(station_slots, city_slots), weather_effect
    )


def _materialize_departures(hourly: DataFrame) -> DataFrame:
    return materialize(
        hourly.select(*GRAIN, "activity_date", "departures"), "hourly-departures"
    )


def forecast(
    hourly: DataFrame, weather: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast hourly departures per known station from ``start_date``, training on earlier data.

    Actual departures are returned alongside the predictions so forecast error can be measured.
    """
    hourly = _materialize_departures(hourly)
    history = hourly.filter(F.col("activity_date") < start_date)
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    station_hours = (
        history.select(*_STATION)
        .distinct()
        .withColumn("day", F.explode(forecast_dates))
        .withColumn("activity_hour", F.explode(hours_of_day("day")))
        .join(hourly.filter(F.col("activity_date") >= start_date), list(GRAIN), "left")
        .select(*GRAIN, F.coalesce("departures", F.lit(0)).alias("departures"))
    )
    return fit_demand(history, weather).predict(station_hours, weather)


def estimate_lost_demand(
    hourly: DataFrame,
    local_weather: DataFrame,
    availability: DataFrame,
    station_mapping: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Estimate the departures lost to stockouts per feed station and observed hour (UTC).

    The model is trained on recorded trips, so demand is censored by stockouts. To correct for
    this, predictions are divided by the share of predicted demand that falls in the station's
    in-stock time, with add-one smoothing to keep the result finite for an always empty station.
    This gives ``demand_per_hour``; multiplying by the time spent empty gives ``lost_departures``.
    """
    hourly = _materialize_departures(hourly)
    availability_cols = ["feed_station_id", "status_hour", "covered_sec", "empty_sec"]
    local_hour = F.from_utc_timestamp("status_hour", zone).alias("activity_hour")
    station_hours = (
        availability.withColumnRenamed("station_id", "feed_station_id")
        .join(
            hourly.select(*_STATION).distinct().join(station_mapping, "station_id"),
            "feed_station_id",
        )
        .select(*availability_cols, *_STATION, local_hour)
    )

    def smoothed_predicted_total(seconds: Column) -> Column:
        prorated = F.col("predicted") * seconds / 3600
        return F.sum(prorated).over(Window.partitionBy("feed_station_id")) + 1

    covered = F.col("covered_sec")
    empty = F.col("empty_sec")
    demand = (
        F.col("predicted")
        * smoothed_predicted_total(covered)
        / smoothed_predicted_total(covered - empty)
    )
    return (
        fit_demand(hourly, local_weather)
        .predict(station_hours, local_weather)
        .groupBy(*availability_cols)
        .agg(F.sum("predicted").alias("predicted"))
        .select(*availability_cols, demand.alias("demand_per_hour"))
        .withColumn("lost_departures", F.col("demand_per_hour") * empty / 3600)
    )
