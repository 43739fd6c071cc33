"""Trip-level models: duration regression and rider type classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.geo import distance_m
from docklane.learning.linear import clamp, fit_linear, indicator, sigmoid, quantize
from docklane.models.trips import DEFAULT_RULES
from docklane.storage.scratch import materialize_with_metrics

# Shorter distances mean the same start and end location; longer ones indicate bad coordinates.
_PLAUSIBLE_DISTANCE_M = (40, 100_000)

# Approximate undocking and docking overhead, expressed as an equivalent riding distance.
_DISTANCE_OFFSET_M = 150

_RUSH_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)

# Weight, in trips, of the overall rider mix used as a prior to smooth low-volume stations.
_PRIOR_TRIPS = 40


def _with_distance_features(staged: DataFrame) -> DataFrame:
    """Add ``is_loop`` and ``log_km``, which is null for round trips and implausible distances."""
    is_loop = F.col("start_station_id") == F.col("end_station_id")
    metres = F.col("metres")
    has_valid_distance = ~is_loop & metres.between(*_PLAUSIBLE_DISTANCE_M)
    return staged.withColumn(
        "metres",
        distance_m(*map(F.col, ["start_lat", "start_lng", "end_lat", "end_lng"])),
    ).withColumns(
        {
            "is_loop": is_loop,
            "log_km": F.when(
                has_valid_distance, F.log((metres + _DISTANCE_OFFSET_M) / 1000)
            ),
        }
    )


def _trip_context_features() -> dict[str, Column]:
    """Return the features known at the start of a trip, excluding rider type."""
    hour = F.hour("started_at")
    weekend = F.col("is_weekend")
    return {
        "loop": indicator(F.col("is_loop")),
        "no_distance": indicator(~F.col("is_loop") & F.isnull("log_km")),
        "electric": indicator(F.col("rideable_type") == "electric_bike"),
        "weekend": indicator(weekend),
        "commute": indicator(~weekend & hour.isin(*_RUSH_HOURS)),
        "midday": indicator(hour.between(11, 15)),
    }


def predict_durations(staged: DataFrame, held_out_from: date) -> DataFrame:
    """Fit log duration on trips before ``held_out_from`` and predict durations for the rest."""
    trips = _with_distance_features(staged)
    log_km = quantize(F.coalesce("log_km", F.lit(0.0)), -2, 5, 0.05)
    features = {
        **_trip_context_features(),
        "distance": log_km,
        "distance_squared": log_km * log_km,
        "member": indicator(F.col("is_member")),
        "rider_unknown": indicator(F.isnull("is_member")),
    }
    is_held_out = F.col("start_date") >= held_out_from
    model = fit_linear(
        trips.filter(~is_held_out), features, F.log("trip_duration_sec"), "gaussian"
    )
    predicted = clamp(
        F.exp(model.score(features)),
        DEFAULT_RULES.shortest_sec,
        DEFAULT_RULES.longest_sec,
    )
    return trips.filter(is_held_out).select(
        "ride_id", "trip_duration_sec", predicted.alias("predicted_sec")
    )


def _station_member_log_odds(training: DataFrame) -> DataFrame:
    """Return each start station's smoothed log-odds of a member trip, relative to all trips."""
    counts, totals = materialize_with_metrics(
        training.groupBy("start_station_id").agg(
            F.count_if("is_member").alias("members"),
            F.count_if(~F.col("is_member")).alias("others"),
        ),
        "rider-mix",
        members=F.sum("members"),
        others=F.sum("others"),
    )
    smoothed_totals = {label: (total or 0) + 1 for label, total in totals.items()}
    members, non_members = (
        F.col(label) * (sum(smoothed_totals.values()) / smoothed_totals[label])
        + _PRIOR_TRIPS
        for label in ("members", "others")
    )
    return counts.select(
        "start_station_id", F.log(members / non_members).alias("station_odds")
    )


def predict_riders(staged: DataFrame, held_out_from: date) -> DataFrame:
    """Predict the probability that the rider is a member, for held-out and unlabelled trips.

    Members ride faster, at commuting hours and from commuter stations, and rarely make round trips.
    """
    is_training = (F.col("start_date") < held_out_from) & F.isnotnull("is_member")
    station_log_odds = _station_member_log_odds(staged.filter(is_training))
    trips = _with_distance_features(staged).join(
        station_log_odds, "start_station_id", "left"
    )
    log_minutes_per_km = F.log(F.col("trip_duration_sec") / 60) - F.col("log_km")
    features = {
        **_trip_context_features(),
        "pace": quantize(F.coalesce(log_minutes_per_km, F.lit(0.0)), 1, 2.8, 0.1),
        "station": quantize(F.coalesce("station_odds", F.lit(0.0)), -4, 4, 0.2),
    }
    model = fit_linear(
        trips.filter(is_training), features, F.col("is_member"), "binomial"
    )
    return trips.filter(~is_training).select(
        "ride_id",
        "is_member",
        sigmoid(model.score(features)).alias("member_probability"),
    )
