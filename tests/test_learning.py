"""Tests for ML models: holdout accuracy, recovery of known effects, and absence of data leakage."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from docklane.learning import demand, queries, stations, stockouts, trips
from docklane.learning.linear import fit_linear
from docklane.models.status import stage_station_status, station_readings
from docklane.models.trips import stage_trips
from docklane.storage.scratch import materialize
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.comparison import (
    assert_same_rows,
    collect_as_arrow,
    run_reference_query,
    values,
)
from tests.made_up import make_clean_trips, make_df, message, minute, write_tables

HELD_OUT_FROM = queries.HOLDOUT_START_DATE
STATION_KEYS = ["city", "station_id"]
HOURLY_SCHEMA = """
    city string, station_id string, activity_hour timestamp, activity_date date,
    departures bigint"""
WEATHER_SCHEMA = "city string, activity_hour timestamp, temp_c double, precip_mm double, snow_cm double"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, medium_dir) -> str:
    """Write sample tables large enough for training, with a few edge-case trips added."""
    edge_case_trips = generate_edge_case_tables()["raw_trips"][:60]
    return write_tables(
        tmp_path_factory.mktemp("learning"), medium_dir, raw_trips=edge_case_trips
    )


@pytest.fixture(scope="module")
def rides(data_dir) -> pd.DataFrame:
    return (
        run_reference_query("stage_trips", data_dir)
        .to_pandas()
        .set_index("ride_id")
        .sort_index()
    )


def result(query, spark, data_dir, *key_cols: str) -> pd.DataFrame:
    return (
        collect_as_arrow(query(spark, data_dir))
        .to_pandas()
        .set_index(list(key_cols))
        .sort_index()
    )


def make_hourly_timestamps(start_date: date, num_days: int) -> list[datetime]:
    return list(
        pd.date_range(start_date, periods=24 * num_days, freq="h").to_pydatetime()
    )


def logistic(score: float) -> float:
    return 1 / (1 + math.exp(-score))


class TestLinearModels:
    @pytest.mark.parametrize(
        ("family", "mean"),
        [("gaussian", float), ("poisson", math.exp), ("binomial", logistic)],
    )
    def test_recovers_known_coefficients(self, spark, family, mean):
        train_df = make_df(
            spark, "x int, y double", [(x, mean(0.5 * x - 1)) for x in (0, 1, 1, 2, 5)]
        )
        model = fit_linear(train_df, {"x": F.col("x")}, F.col("y"), family)
        assert (model.intercept, model.weights["x"]) == pytest.approx(
            (-1, 0.5), abs=0.01
        )

    def test_constant_label_yields_finite_intercept_only_model(self, spark):
        train_df = make_df(spark, "x int, y boolean", [(0, False), (1, False)])
        model = fit_linear(train_df, {"x": F.col("x")}, F.col("y"), "binomial")
        assert not model.weights and -20 < model.intercept < -5


class TestDemandForecast:
    def test_outperforms_two_week_mean_baseline(self, spark, data_dir):
        predictions = result(
            queries.demand_forecast, spark, data_dir, *STATION_KEYS, "activity_hour"
        )
        hourly = run_reference_query("trips_hourly", data_dir).to_pandas()
        history = hourly[hourly.activity_date < HELD_OUT_FROM]
        known_stations = sorted(history.groupby(STATION_KEYS).groups)
        assert list(predictions.index) == [
            (*s, h)
            for s in known_stations
            for h in make_hourly_timestamps(HELD_OUT_FROM, 14)
        ]
        actual = hourly.set_index(predictions.index.names).departures.reindex(
            predictions.index, fill_value=0
        )
        assert predictions.departures.equals(actual) and actual.sum() >= 2000
        assert (
            np.isfinite(predictions.predicted).all()
            and (predictions.predicted >= 0).all()
        )

        recent_history = history[
            history.activity_date >= HELD_OUT_FROM - timedelta(days=14)
        ]
        hourly_mean = recent_history.groupby(STATION_KEYS).departures.sum() / 336
        baseline = hourly_mean.reindex(
            predictions.index.droplevel(-1), fill_value=0
        ).to_numpy()
        assert ((actual - predictions.predicted) ** 2).sum() <= 0.9 * (
            (actual - baseline) ** 2
        ).sum()

    def test_learns_rush_hour_and_rain_effects_without_holdout_leakage(self, spark):
        hours = make_hourly_timestamps(HELD_OUT_FROM - timedelta(days=28), 30)
        rain = {hour: float(hour.day % 3 == 0) for hour in hours}

        def true_departures(hour: datetime) -> int:
            return (80 if hour.hour == 8 else 20) // (2 if rain[hour] else 1)

        def recorded_departures(hour: datetime) -> int:
            return true_departures(hour) if hour.date() < HELD_OUT_FROM else 9999

        hourly_df = make_df(
            spark,
            HOURLY_SCHEMA,
            [("jc", "A", h, h.date(), recorded_departures(h)) for h in hours],
        )
        weather_df = make_df(
            spark,
            WEATHER_SCHEMA,
            [("jc", hour, None, rain[hour], None) for hour in hours],
        )
        forecast_df = demand.forecast(hourly_df, weather_df, HELD_OUT_FROM, days=2)
        expected = {hour: true_departures(hour) for hour in hours[-48:]}
        predictions = dict(values(forecast_df, "activity_hour", "predicted"))
        assert predictions == pytest.approx(expected, rel=0.05)


class TestLostDemand:
    def test_lost_departures_equal_recorded_when_empty_half_the_time(self, spark):
        hours = make_hourly_timestamps(date(2026, 5, 4), 14)
        hourly_rows = [
            ("nyc", station, h, h.date(), 6) for station in "AB" for h in hours
        ]
        availability_rows = [
            (station, hour, 3600.0, empty_sec)
            for station, empty_sec in [
                ("half empty", 1800.0),
                ("stocked", 0.0),
                ("unlinked", 9.0),
            ]
            for hour in hours[24:72]
        ]
        availability_schema = "station_id string, status_hour timestamp, covered_sec double, empty_sec double"
        station_id_mapping = [("A", "half empty"), ("B", "stocked")]
        estimate_df = demand.estimate_lost_demand(
            make_df(spark, HOURLY_SCHEMA, hourly_rows),
            make_df(spark, WEATHER_SCHEMA, []),
            make_df(spark, availability_schema, availability_rows),
            make_df(
                spark, "station_id string, feed_station_id string", station_id_mapping
            ),
        )
        avg_lost_departures = dict(
            estimate_df.groupBy("feed_station_id").avg("lost_departures").collect()
        )
        assert avg_lost_departures == pytest.approx(
            {"half empty": 6, "stocked": 0}, rel=0.02
        )

    def test_departures_are_lost_only_while_station_is_empty(self, spark, mixed_dir):
        key_cols = ["feed_station_id", "status_hour"]
        estimates = result(queries.lost_demand_estimate, spark, mixed_dir, *key_cols)
        assert estimates.index.is_unique and np.isfinite(estimates).all(axis=None)
        assert (estimates.lost_departures[estimates.empty_sec == 0] == 0).all()
        assert estimates.lost_departures.between(
            0, estimates.demand_per_hour * (1 + 1e-9)
        ).all()
        assert estimates.lost_departures.sum() > 0


class TestTripModels:
    def test_duration_model_outperforms_median_baseline(self, spark, data_dir, rides):
        predictions = result(queries.trip_duration_model, spark, data_dir, "ride_id")
        is_holdout = rides.start_date >= HELD_OUT_FROM
        actual = rides.trip_duration_sec[is_holdout]
        assert predictions.trip_duration_sec.equals(actual)
        assert (
            np.isfinite(predictions.predicted_sec).all()
            and (predictions.predicted_sec > 0).all()
        )

        def mean_abs_log_error(predicted) -> float:
            return np.abs(np.log(predicted / actual)).mean()

        train_median = rides.trip_duration_sec[~is_holdout].median()
        assert mean_abs_log_error(
            predictions.predicted_sec
        ) <= 0.7 * mean_abs_log_error(train_median)

    def test_rider_type_model_meets_auc_and_calibration_thresholds(
        self, spark, data_dir, rides
    ):
        predictions = result(queries.rider_type_model, spark, data_dir, "ride_id")
        is_scored = (rides.start_date >= HELD_OUT_FROM) | rides.is_member.isna()
        assert predictions.is_member.equals(rides.is_member[is_scored])
        assert predictions.member_probability.between(0, 1).all()
        labeled = predictions.dropna()
        labels = labeled.is_member.to_numpy(bool)
        scores = labeled.member_probability.to_numpy()
        assert brute_force.compute_roc_auc(labels, scores) >= 0.7
        assert abs(scores.mean() - labels.mean()) <= 0.08

    @pytest.mark.parametrize(
        ("predict", "answer", "other"),
        [
            (trips.predict_durations, "trip_duration_sec", 77),
            (trips.predict_riders, "is_member", False),
        ],
    )
    def test_holdout_labels_do_not_leak_into_predictions(
        self, spark, predict, answer, other
    ):
        staged_df = stage_trips(
            materialize(
                make_clean_trips(spark, generate_edge_case_tables()["raw_trips"]),
                "trips",
            )
        )
        altered_label = F.when(F.col("start_date") >= HELD_OUT_FROM, other).otherwise(
            F.col(answer)
        )
        assert_same_rows(
            predict(staged_df.withColumn(answer, altered_label), HELD_OUT_FROM).drop(
                answer
            ),
            predict(staged_df, HELD_OUT_FROM).drop(answer),
        )


class TestStockoutRisk:
    def test_meets_auc_and_brier_score_thresholds_on_holdout(self, spark, data_dir):
        key_cols = ["station_id", "publish_time"]
        horizon = stockouts.HORIZON
        predictions = result(queries.stockout_risk, spark, data_dir, *key_cols)
        readings = (
            run_reference_query("station_readings", data_dir)
            .to_pandas()
            .sort_values("publish_time")
        )
        min_ts = readings.publish_time.min()
        max_ts = readings.publish_time.max()
        is_eligible = (readings.num_bikes_available > 0) & (
            readings.publish_time <= max_ts - horizon
        )
        stockout_readings = readings.loc[
            readings.num_bikes_available == 0, key_cols
        ].assign(mark=1)
        examples = pd.merge_asof(
            readings[is_eligible],
            stockout_readings,
            on=key_cols[1],
            by=key_cols[0],
            direction="forward",
            tolerance=horizon,
        )
        outcome = examples.set_index(key_cols).sort_index().mark.notna()
        publish_times = outcome.index.get_level_values(1)
        cutoff = min_ts + (max_ts - min_ts) / 2
        assert predictions.ran_empty.equals(outcome[publish_times >= cutoff])

        labels = predictions.ran_empty.to_numpy()
        risks = predictions.risk.to_numpy()
        assert predictions.risk.between(0, 1).all()
        assert brute_force.compute_roc_auc(labels, risks) >= 0.85
        base_rate = outcome[publish_times < cutoff - horizon].mean()
        assert np.mean((labels - risks) ** 2) < np.mean((labels - base_rate) ** 2)

    def test_future_readings_do_not_leak_into_predictions(self, spark):
        rng = Random(1)
        past_messages = [
            message(station, offset, rng.choice([0, 1, 1, 2, 5, 9, -1, None]))
            for station in "abc"
            for offset in range(0, 305, 5)
        ]

        def score_past_readings(future_bikes: int):
            future_messages = [
                message(s, offset, future_bikes)
                for s in "abc"
                for offset in range(305, 400, 5)
            ]
            staged_df = stage_station_status(
                make_df(spark, "status_messages", past_messages + future_messages)
            )
            risk_df = stockouts.stockout_risk(station_readings(staged_df))
            return risk_df.where(F.col("publish_time") <= minute(300)).drop("ran_empty")

        assert_same_rows(score_past_readings(0), score_past_readings(8))


class TestStationModels:
    def test_weather_sensitivity_matches_least_squares_fit(
        self, spark, data_dir, rides
    ):
        actual = result(queries.weather_sensitivity, spark, data_dir, *STATION_KEYS)
        hourly_weather = run_reference_query("hourly_weather", data_dir).to_pandas()
        by_city_day = hourly_weather.groupby(
            ["city", hourly_weather.weather_hour.dt.date.rename("start_date")]
        )
        daily_weather = pd.concat(
            [by_city_day.temp_c.mean(), by_city_day.precip_mm.sum(min_count=1)], axis=1
        ).dropna()
        daily_trips = rides.groupby(
            ["city", "start_station_id", "start_date", "is_weekend"]
        ).size()
        observations = (
            daily_trips.reset_index(name="trips")
            .merge(daily_weather.reset_index())
            .assign(constant=1)
        )

        expected = {}
        for station, rows in observations.groupby(["city", "start_station_id"]):
            design_matrix = rows[
                ["constant", "temp_c", "precip_mm", "is_weekend"]
            ].to_numpy(float)
            coefficients, _, rank, _ = np.linalg.lstsq(
                design_matrix, np.log(rows.trips), rcond=None
            )
            if len(rows) >= 20:
                expected[station] = [
                    len(rows),
                    *(coefficients if rank == 4 else [np.nan] * 4),
                ]
        assert list(actual.index) == list(expected)
        np.testing.assert_allclose(
            actual.to_numpy(), list(expected.values()), atol=1e-6
        )

    def test_weather_sensitivity_is_null_when_rank_deficient(self, spark):
        days = [datetime(2026, 4, day) for day in range(1, 22)]
        precip_fns = {
            "like temperature": lambda d: d / 10,
            "constant": lambda d: 0.1,
            "free": math.sqrt,
        }
        weather_rows = [
            (city, d, d.day, precip_fn(d.day), None)
            for city, precip_fn in precip_fns.items()
            for d in days
        ]
        departures = [(city, "A", day.date()) for city in precip_fns for day in days]
        sensitivity_df = stations.weather_sensitivity(
            make_df(
                spark,
                "city string, start_station_id string, start_date date",
                departures,
            ),
            make_df(spark, WEATHER_SCHEMA, weather_rows),
        )
        assert values(sensitivity_df.drop("station_id", "days")) == [
            ("constant", None, None, None, None),
            ("free", 0, 0, 0, 0),
            ("like temperature", None, None, None, None),
        ]

    def test_usage_clusters_are_compact_converged_and_deterministic(
        self, spark, data_dir, rides
    ):
        clusters = result(queries.station_usage_clusters, spark, data_dir, "station_id")
        counts = pd.crosstab(rides.start_station_id, rides.started_at.dt.hour)
        counts = counts[counts.sum(axis=1) >= 50]
        assert clusters.departures.to_dict() == counts.sum(axis=1).to_dict()
        assert set(clusters.cluster) == {0, 1, 2, 3}

        profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
        labels = clusters.cluster.to_numpy()
        centroids = np.array(
            [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
        np.testing.assert_allclose(
            clusters.distance, np.choose(labels, distances.T), atol=1e-12
        )
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
        assert (clusters.distance**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()
        rerun = result(queries.station_usage_clusters, spark, data_dir, "station_id")
        assert rerun.cluster.equals(clusters.cluster)

    def test_four_distinct_profiles_yield_four_clusters_despite_imbalance(self, spark):
        peak_hours = [8] * 40 + [0, 12, 18]
        departures = [
            (str(n), datetime(2026, 5, 20, hour)) for n, hour in enumerate(peak_hours)
        ]
        trips_df = make_df(
            spark, "start_station_id string, started_at timestamp", departures
        )
        clusters_df = stations.usage_clusters(trips_df, fewest_departures=1)
        assert set(values(clusters_df, "cluster", "distance")) == {
            (label, 0.0) for label in range(4)
        }
