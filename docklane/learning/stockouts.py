"""Short-term stockout risk for stations that currently have bikes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from docklane.functions.clock import to_micros
from docklane.learning.linear import fit_linear, indicator, sigmoid, quantize
from docklane.operators.timeline import cumulative_window, apply_bounded_window
from docklane.storage.scratch import materialize_with_metrics

HORIZON = timedelta(minutes=30)

# Above this count, additional bikes do not affect the risk within the horizon.
_COUNT_CAP = 15


def _with_history_and_label(readings: DataFrame, horizon: timedelta) -> DataFrame:
    """Add lookback features and the lookahead label ``ran_empty``, each spanning ``horizon``."""
    time = F.col("publish_time")
    bikes = F.col("num_bikes_available")

    def nearest_time(condition: Column, window: WindowSpec) -> Column:
        return F.last(F.when(condition, time), ignorenulls=True).over(
            cumulative_window(window)
        )

    def add_window_columns(df: DataFrame, lookback: WindowSpec) -> DataFrame:
        lookahead = lookback.orderBy(time.desc())
        change = F.when(
            F.lag(time).over(lookback) >= time - horizon,
            bikes - F.lag(bikes).over(lookback),
        )
        return df.withColumn("change", change).withColumns(
            {
                "was_empty": nearest_time(bikes == 0, lookback) >= time - horizon,
                "lost_bikes": nearest_time(F.col("change") < 0, lookback)
                >= time - horizon,
                "gained_bikes": nearest_time(F.col("change") > 0, lookback)
                >= time - horizon,
                "ran_empty": nearest_time(bikes == 0, lookahead) <= time + horizon,
            }
        )

    return apply_bounded_window(
        readings.select(
            "station_id", "publish_time", "num_bikes_available", "is_renting"
        ),
        ["station_id"],
        ["publish_time"],
        add_window_columns,
        before=2 * horizon,
        after=horizon,
    ).fillna({"ran_empty": False})


def stockout_risk(readings: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Train on the first half of the readings' time range and predict risk for the second half.

    Training data ends one horizon before the midpoint to avoid label leakage from the second half.
    Readings in the last horizon are excluded because their outcome is not yet known.
    """
    publish_micros = F.unix_micros("publish_time")
    labelled, time_range = materialize_with_metrics(
        _with_history_and_label(readings, horizon),
        "risk-examples",
        first=F.min(publish_micros),
        last=F.max(publish_micros),
    )
    start = time_range["first"] or 0
    end = time_range["last"] or 0
    bikes = F.col("num_bikes_available")
    examples = labelled.filter(
        (bikes > 0) & (publish_micros + to_micros(horizon) <= end)
    )

    stock = quantize(bikes, 1, _COUNT_CAP, 1)
    features = {
        "stock": stock,
        "log_stock": F.log(stock),
        "closed": indicator(F.col("is_renting") == 0),
        "just_empty": indicator(F.col("was_empty")),
        "draining": indicator(F.col("lost_bikes")),
        "filling": indicator(F.col("gained_bikes")),
    }
    training = examples.filter((publish_micros + to_micros(horizon)) * 2 < start + end)
    model = fit_linear(training, features, F.col("ran_empty"), "binomial")
    return examples.filter(publish_micros * 2 >= start + end).select(
        "station_id",
        "publish_time",
        "num_bikes_available",
        "ran_empty",
        sigmoid(model.score(features)).alias("risk"),
    )
