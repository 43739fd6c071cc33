"""Generalised linear models, fitted by MLlib on pre-aggregated rows and scored as expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.storage.scratch import Scratch

Family = Literal["gaussian", "binomial", "poisson"]

# A small L2 penalty keeps the coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4
_EPSILON = 1e-6


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def quantize(value: Column, low: float, high: float, step: float) -> Column:
    """Clamp ``value`` and round it to a multiple of ``step`` so similar rows can be aggregated."""
    return F.rint(clamp(value, low, high) / step) * step


def sigmoid(score: Column) -> Column:
    """Convert a binomial model's log-odds score to a probability."""
    return 1 / (1 + F.exp(-score))


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: the mean, log-odds or log mean, depending on the family."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def _intercept_only_model(mean: float | None, family: Family) -> LinearModel:
    if mean is None or family == "gaussian":
        return LinearModel(mean or 0.0, {})
    odds = mean / max(1 - mean, _EPSILON) if family == "binomial" else mean
    return LinearModel(math.log(max(odds, _EPSILON)), {})


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: Family,
    exposure: Column | None = None,
) -> LinearModel:
    """Fit ``label`` per unit of ``exposure`` (by default per row) on non-null ``features``.

    Rows with identical features are aggregated into one weighted row, which does not change the
    fit. With quantized features, the cost of a solver iteration is then independent of the input
    row count. Returns an intercept-only model if the input is empty or the label is constant.
    """
    weight = F.count("*") if exposure is None else F.sum(exposure)
    aggregated = (
        df.groupBy(
            *(value.cast("double").alias(name) for name, value in features.items())
        )
        .agg(
            weight.cast("double").alias("_weight"),
            F.sum(label.cast("double")).alias("_total"),
        )
        .filter("_weight > 0")
        .withColumn("_mean", F.col("_total") / F.col("_weight"))
    )
    with Scratch(df.sparkSession, "training") as scratch:
        aggregated, metrics = scratch.keep_measured(
            aggregated, low=F.min("_mean"), high=F.max("_mean")
        )
        if metrics["low"] is None or math.isclose(metrics["low"], metrics["high"]):
            return _intercept_only_model(metrics["low"], family)
        estimator = GeneralizedLinearRegression(
            family=family,
            labelCol="_mean",
            weightCol="_weight",
            regParam=_RIDGE_PENALTY,
        )
        model = estimator.fit(
            aggregated.withColumn("features", array_to_vector(F.array(*features)))
        )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )
