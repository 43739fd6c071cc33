"""Secret scanning that combines rule matches with a character-level neural classifier.

The network is trained on a sample of labelled findings. All findings in a 25% holdout set are then
used to calibrate its logits (Platt, 1999) and select the decision threshold: 0.5, or lower if any
kind of secret would otherwise miss the target recall.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.llm.charnet import Candidate, CharNet
from docklane.llm.findings import LEARNED, extract_candidates, rule_label
from docklane.llm.texts import RaggedArray, lengths_to_offsets
from docklane.llm.training import sigmoid
from docklane.storage.scratch import Scratch, materialize

_HOLDOUT_FOLDS = 4
_MAX_SAMPLE_LENGTH = 1_000
_LABEL_FILTERS = ("label", "not label")
# Histogram settings for holdout logits: bins per unit, and the magnitude at which logits are clipped.
_STEPS_PER_LOGIT, _CERTAIN = 16, 64


def _predict_logits(net: CharNet, candidates: Column) -> Column:
    """Predict a logit for each candidate in an array column."""

    def predict_batch(batch: pa.Array) -> pa.Array:
        columns = (
            batch.flatten().field(name).to_pylist() for name in Candidate._fields
        )
        logits = net.logits([Candidate(*row) for row in zip(*columns)])
        return RaggedArray(
            logits, lengths_to_offsets(batch.value_lengths().to_numpy())
        ).to_arrow()

    return F.arrow_udf(predict_batch, "array<double>")(candidates)


def _sample_candidates(findings_df: DataFrame, max_rows: int) -> list[Candidate]:
    distinct_df = findings_df.select(*Candidate._fields).distinct()
    return [
        Candidate(*row)
        for row in distinct_df.orderBy(F.xxhash64(*distinct_df.columns)).take(max_rows)
    ]


def _augment_secrets(
    positives: Sequence[Candidate], negatives: Sequence[Candidate]
) -> list[Candidate]:
    """Oversample positives and add random keys placed in the contexts of negative examples.

    This helps the network generalise beyond the formats that the rules match.
    """
    rng = np.random.default_rng(0)
    alphabet = list(string.ascii_letters + string.digits)
    indices = rng.integers(len(negatives), size=max(len(positives), 256))
    keys = ("".join(rng.choice(alphabet, rng.integers(20, 64))) for _ in indices)
    synthetic = [
        negatives[index]._replace(value=key) for index, key in zip(indices, keys)
    ]
    return [*positives] * (len(synthetic) // len(positives)) + synthetic


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept for logit calibration using damped Newton steps.

    Labels are smoothed, and weak L2 regularisation keeps the result near (1, 0) on small samples.
    """
    num_positive = counts[labels].sum()
    num_negative = counts[~labels].sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    identity_params = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (counts * (probs - targets)) + params - identity_params
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + np.eye(2)
        params -= 0.5 * np.linalg.solve(hessian, gradient)
    return (
        params if num_positive and num_negative and params[0] > 0 else identity_params
    )


def recall_threshold(probs: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """Return the highest threshold that achieves ``recall`` on positives weighted by ``counts``."""
    order = np.argsort(-probs)
    return float(
        probs[order][np.searchsorted(np.cumsum(counts[order]), recall * counts.sum())]
    )


@dataclass(frozen=True)
class SecretModel:
    """A character-level network with its Platt scaling parameters and decision threshold."""

    net: CharNet
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls, findings_df: DataFrame, recall: float = 0.99, max_rows: int = 4_000
    ) -> SecretModel | None:
        """Train on candidates with a boolean ``label``, ignoring unlabelled rows.

        Samples at most ``max_rows`` findings per class, excluding values longer than 1,000
        characters. Returns None unless the training sample contains both classes.
        """
        findings_df = findings_df.filter(F.isnotnull("label"))
        is_held_out = F.pmod(F.xxhash64("value"), F.lit(_HOLDOUT_FOLDS)) == 0
        train_df = findings_df.filter(
            ~is_held_out & (F.length("value") <= _MAX_SAMPLE_LENGTH)
        )
        positives, negatives = (
            _sample_candidates(train_df.filter(condition), max_rows)
            for condition in _LABEL_FILTERS
        )
        if not (positives and negatives):
            return None
        net = CharNet.fit(_augment_secrets(positives, negatives), negatives)
        return cls._calibrated(net, findings_df.filter(is_held_out), recall)

    @classmethod
    def _calibrated(
        cls, net: CharNet, findings_df: DataFrame, recall: float
    ) -> SecretModel:
        logit = _predict_logits(net, F.array(F.struct(*Candidate._fields)))[0]
        clipped_logit = F.greatest(F.least(logit, F.lit(_CERTAIN)), F.lit(-_CERTAIN))
        binned_logit = (
            F.floor(clipped_logit * _STEPS_PER_LOGIT) / _STEPS_PER_LOGIT
        ).alias("logit")
        histogram = (
            findings_df.select("kind", "label", binned_logit)
            .groupBy("kind", "label", "logit")
            .count()
        )
        histogram = histogram.toArrow().sort_by(
            [(name, "ascending") for name in histogram.columns]
        )
        kinds, labels, logits, counts = (
            column.to_numpy() for column in histogram.columns
        )
        slope, intercept = fit_platt_scaling(logits, labels, counts).tolist()
        probs = sigmoid(slope * logits + intercept)
        positive_masks = (labels & (kinds == kind) for kind in set(kinds[labels]))
        thresholds = (
            recall_threshold(probs[mask], counts[mask], recall)
            for mask in positive_masks
        )
        return cls(net, slope, intercept, min([0.5, *thresholds]))

    def chances(self, candidates: Column) -> Column:
        """Return the calibrated probability that each candidate in an array column is a secret."""
        return F.transform(
            _predict_logits(self.net, candidates),
            lambda logit: 1 / (1 + F.exp(-self.slope * logit - self.intercept)),
        )


def label_findings(
    candidates_df: DataFrame, reviews_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per candidate with a ``label`` from reviews, falling back to ``rule_label``.

    ``reviews_df`` has ``doc_id``, ``start`` and a boolean ``is_secret``. Conflicts resolve to true.
    """
    findings_df = candidates_df.select("doc_id", F.inline("candidates"))
    if reviews_df is None:
        return findings_df.withColumn("label", rule_label())
    review_labels_df = reviews_df.groupBy("doc_id", "start").agg(
        F.max("is_secret").alias("label")
    )
    findings_df = findings_df.join(review_labels_df, ["doc_id", "start"], "left")
    return findings_df.withColumn("label", F.coalesce("label", rule_label()))


def report_spans(candidates_df: DataFrame, model: SecretModel | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: all rule matches plus ``model`` detections."""
    probs = (
        model.chances(F.col("candidates")) if model else F.array().cast("array<double>")
    )

    def build_span(candidate: Column, prob: Column) -> Column:
        fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(*fields, prob.alias("chance"))

    def should_report(span: Column) -> Column:
        return (span["kind"] != LEARNED) | (
            span["chance"] >= F.lit(model and model.threshold)
        )

    spans = F.filter(F.zip_with("candidates", "chances", build_span), should_report)
    return candidates_df.withColumn("chances", probs).select(
        "doc_id", spans.alias("spans")
    )


def scan_secrets(
    docs_df: DataFrame,
    reviews_df: DataFrame | None = None,
    recall: float = 0.99,
    max_rows: int = 4_000,
) -> DataFrame:
    """Fit a ``SecretModel`` on findings in ``docs_df`` and return ``doc_id`` and ``spans`` per row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the predicted
    probability (``chance``). If either class is missing, no model is trained and only rule matches
    are returned, with null probabilities. Null and empty texts have no spans. Every input row
    produces an output row regardless of its id, and other columns are ignored. Empty input returns
    an empty DataFrame. Texts are read once, and the scratch table containing the candidate values
    is deleted before returning.
    """
    with Scratch(docs_df.sparkSession, "candidates") as scratch:
        candidates_df = scratch.keep(extract_candidates(docs_df))
        model = SecretModel.fit(
            label_findings(candidates_df, reviews_df), recall, max_rows
        )
        return materialize(report_spans(candidates_df, model), "secret-spans")
