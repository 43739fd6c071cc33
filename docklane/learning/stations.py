"""Station-level models: weather sensitivity regression and usage clustering."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.functions.clock import is_weekend
from docklane.learning.linear import indicator
from docklane.storage.scratch import materialize_with_metrics

_REGRESSORS = ("temp", "precip", "weekend")

# Variances and correlation matrix determinants below these thresholds are floating-point noise.
_VARIANCE_EPSILON = 1e-18
_DETERMINANT_EPSILON = 1e-12

_NEGLIGIBLE_EFFECT = 1e-6

_SEEDS = (1, 2, 3)
_STATIONS_PER_TASK = 50_000
_MIN_TASKS = 4


def _covariance_column_name(first: str, second: str) -> str:
    return "cov_" + "_".join(sorted([first, second]))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix of the regressors against ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(_covariance_column_name(row, column)) for column in columns]
        for row in _REGRESSORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def weather_sensitivity(
    trips: DataFrame, weather: DataFrame, min_days: int = 20
) -> DataFrame:
    """Fit a per-station OLS regression of log daily departures on temperature, rain and weekend.

    Means and covariances are standard aggregates and Cramer's rule solves the normal equations, so
    all stations are fitted in one pass. Effects are null where the fit has no unique solution.
    """
    daily_weather = (
        weather.groupBy("city", F.to_date("activity_hour").alias("start_date"))
        .agg(F.avg("temp_c").alias("temp"), F.sum("precip_mm").alias("precip"))
        .dropna()
    )
    variables = [*_REGRESSORS, "demand"]
    moments = (
        trips.groupBy(
            "city", F.col("start_station_id").alias("station_id"), "start_date"
        )
        .agg(F.log(F.count("*")).alias("demand"))
        .withColumn("weekend", indicator(is_weekend("start_date")))
        .join(daily_weather, ["city", "start_date"])
        .groupBy("city", "station_id")
        .agg(
            F.count("*").alias("days"),
            *(F.avg(name).alias(f"mean_{name}") for name in variables),
            *(
                F.covar_pop(*pair).alias(_covariance_column_name(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(F.col("days") >= min_days)
    )

    temp_var, precip_var, weekend_var = (
        F.col(_covariance_column_name(name, name)) for name in _REGRESSORS
    )
    determinant = _determinant(list(_REGRESSORS))
    is_full_rank = (F.least(temp_var, precip_var, weekend_var) > _VARIANCE_EPSILON) & (
        determinant > _DETERMINANT_EPSILON * temp_var * precip_var * weekend_var
    )
    effects = {
        name: _determinant(
            ["demand" if other == name else other for other in _REGRESSORS]
        )
        / F.when(is_full_rank, determinant)
        for name in _REGRESSORS
    }
    effect_at_means = sum(F.col(name) * F.col(f"mean_{name}") for name in _REGRESSORS)

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) < _NEGLIGIBLE_EFFECT, 0.0).otherwise(value)

    return moments.withColumns(effects).select(
        "city",
        "station_id",
        "days",
        zero_if_negligible(F.col("mean_demand") - effect_at_means).alias("intercept"),
        *(
            zero_if_negligible(F.col(name)).alias(f"{name}_effect")
            for name in _REGRESSORS
        ),
    )


def _hourly_array(expression: str) -> Column:
    """Build an array by evaluating the SQL ``expression`` for each ``{hour}`` of the day."""
    return F.expr(
        f"array({', '.join(expression.format(hour=hour) for hour in range(24))})"
    )


def _with_best_clusters(
    profiles: DataFrame, num_stations: int, num_clusters: int
) -> DataFrame:
    """Add the ``cluster`` assigned by the lowest-cost of several k-means runs.

    Initialisation depends on partitioning, so rows are partitioned and sorted by station id alone.
    """
    if not num_stations:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    num_partitions = max(num_stations // _STATIONS_PER_TASK, _MIN_TASKS)
    partitioned = points.repartition(num_partitions, "station_id").sortWithinPartitions(
        "station_id"
    )
    k_means = KMeans(
        k=num_clusters, initSteps=3, maxIter=100, tol=0, predictionCol="cluster"
    )
    models = [k_means.setSeed(seed).fit(partitioned) for seed in _SEEDS]
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(points)


def usage_clusters(
    trips: DataFrame, num_clusters: int = 4, fewest_departures: int = 50
) -> DataFrame:
    """Cluster stations by hourly departure profile, with each one's distance to its centroid."""
    profiles, metrics = materialize_with_metrics(
        trips.withColumn("hour", F.hour("started_at"))
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count("*").alias("departures"),
            _hourly_array("count_if(hour = {hour}) / count(*)").alias("profile"),
        )
        .filter(F.col("departures") >= fewest_departures),
        "usage-profiles",
        stations=F.count("*"),
    )
    clustered = _with_best_clusters(profiles, metrics["stations"], num_clusters)
    centroids = clustered.groupBy("cluster").agg(
        _hourly_array("avg(profile[{hour}])").alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "station_id", "departures", "cluster", distance.alias("distance")
    )
