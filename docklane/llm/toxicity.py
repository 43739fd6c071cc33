"""A toxicity classifier: averaged subword embeddings followed by a linear softmax layer.

Each text is a bag of words and character n-grams, including word boundaries (Bojanowski et al.,
"Enriching Word Vectors with Subword Information", 2017). Both layers are trained jointly. An
unseen misspelling still shares most n-grams, and therefore embeddings, with the correct word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docklane.llm.corpus import labelled_sample
from docklane.llm.texts import (
    CodePoints,
    RaggedArray,
    chunk_texts,
    lowercase_code_point,
    make_text_udf,
    hash_runs,
    find_true_runs,
)
from docklane.llm.training import Adam, SparseRows, mini_batches

_NGRAM_SIZES = (3, 4, 5, 6)
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_EMBEDDING_DIM = 8
# An odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
# Only about 1% of words are informative, so scale up the mean embedding to keep training fast.
_GAIN = 64
_WEIGHT_DECAY = 1e-4


def hash_subwords(texts: list[str]) -> RaggedArray:
    """Hash each text's words (alphanumeric runs) and character n-grams into buckets."""
    symbols = CodePoints(texts).map(
        lambda c: lowercase_code_point(c) if c.isalnum() else 0, np.uint32
    )
    num_chars = len(symbols.values)
    padded = np.pad(symbols.values, (1, max(_NGRAM_SIZES)))
    buckets = np.zeros((num_chars, len(_NGRAM_SIZES) + 1), np.int32)
    is_valid = np.zeros(buckets.shape, bool)

    # Row i holds the n-grams whose second character is at i. Interior characters must be in one word.
    hashes = padded[:num_chars] + 1
    in_word = np.ones(num_chars, bool)
    for size in range(2, max(_NGRAM_SIZES) + 1):
        last_chars = padded[size - 1 : size - 1 + num_chars]
        hashes = hashes * _HASH_MULTIPLIER + last_chars
        if size in _NGRAM_SIZES:
            buckets[:, _NGRAM_SIZES.index(size)] = (
                hashes * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
            )
            is_valid[:, _NGRAM_SIZES.index(size)] = in_word
        in_word &= last_chars != 0

    word_starts, _ = find_true_runs(symbols.values != 0)
    buckets[word_starts, -1] = hash_runs(symbols).values >> 64 - _BUCKET_BITS
    is_valid[word_starts, -1] = True
    indices = np.flatnonzero(is_valid)
    return RaggedArray(
        buckets.take(indices),
        np.searchsorted(indices, symbols.bounds * buckets.shape[1]),
    )


def _subword_frequencies(texts: list[str]) -> SparseRows:
    """Return the relative frequency of each subword bucket in each text."""
    subwords = hash_subwords(texts)
    buckets, counts = subwords.counted()
    frequencies = counts / np.repeat(subwords.lengths, buckets.lengths)
    return SparseRows(buckets, frequencies.astype(np.float32))


def _excess_log_count_ratio(buckets: RaggedArray, labels: np.ndarray) -> np.ndarray:
    """Return how far each bucket's absolute log-count ratio exceeds two standard errors.

    Few subwords separate the labels, and the rest would fit noise. As in Wang and Manning,
    "Baselines and Bigrams" (2012), this ratio scales how much a bucket's embedding can change.
    """
    is_toxic = np.repeat(labels, buckets.lengths)
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    toxic_counts = np.bincount(buckets.values[is_toxic], minlength=_NUM_BUCKETS) + prior
    clean_counts = (
        np.bincount(buckets.values[~is_toxic], minlength=_NUM_BUCKETS) + 1 - prior
    )
    log_ratio = np.abs(np.log(toxic_counts / clean_counts * (1 - prior) / prior))
    return np.maximum(
        log_ratio - 2 * np.sqrt(1 / toxic_counts + 1 / clean_counts), 0
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A binary toxicity classifier over hashed subwords.

    ``embeddings`` has one column per bucket (8 MB); ``classes`` and ``bias`` have one row per
    label. The output layer is linear, so it is applied to each embedding before averaging.
    """

    embeddings: np.ndarray
    classes: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 6_000,
        max_chars: int = 16_000_000,
    ) -> ToxicityModel:
        """Train on a ``labelled_sample``, using ``labels`` (``doc_id`` and a 0/1 ``label``).

        The sample is limited to ``max_rows`` whole texts and ``max_chars`` characters. If there
        are no labelled documents, the model scores every text as 0.5.
        """
        sample = labelled_sample(
            docs.select("doc_id", "text"), labels, max_rows, max_chars
        )
        return cls.fit_texts(sample["text"], sample["label"].to_numpy() == 1)

    @classmethod
    def fit_texts(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 400
    ) -> ToxicityModel:
        """Minimise cross-entropy in memory, scaling embeddings by ``_excess_log_count_ratio``."""
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros((_EMBEDDING_DIM, _NUM_BUCKETS), np.float32),
            rng.normal(0, 0.3, (2, _EMBEDDING_DIM)).astype(np.float32),
            np.zeros((2, 1), np.float32),
        )
        if not len(labels):
            return model
        features = SparseRows.stacked(map(_subword_frequencies, chunk_texts(texts)))
        scales = _excess_log_count_ratio(features.columns, labels)
        trainable = scales > 0
        features = features.scaled(scales)
        scaled_model = cls(
            np.zeros((_EMBEDDING_DIM, trainable.sum()), np.float32),
            model.classes,
            model.bias,
        )
        adam = Adam(
            [scaled_model.embeddings, scaled_model.classes, scaled_model.bias],
            0.1,
            steps,
            floor=1e-5,
        )
        for batch in mini_batches(len(labels), 128, steps, rng):
            adam.step(
                scaled_model.gradients(
                    features.take(batch), labels[batch], _WEIGHT_DECAY
                )
            )
        model.embeddings[:, trainable] = scaled_model.embeddings * scales[trainable]
        return model

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the logits, with one row per label and one column per text."""
        return (
            np.array([features.dot(weights) for weights in self._votes()]) + self.bias
        )

    def gradients(
        self, features: SparseRows, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy, with weight decay on the embeddings."""
        logit_grads = (
            _softmax(self.logits(features)) - np.array([~labels, labels])
        ) / len(labels)
        num_buckets = self.embeddings.shape[1]
        weight_grads = _GAIN * np.array(
            [features.transposed_dot(grad, num_buckets) for grad in logit_grads]
        )
        return [
            self.classes.T @ weight_grads + decay * self.embeddings,
            weight_grads @ self.embeddings.T,
            logit_grads.sum(axis=1, keepdims=True),
        ]

    def _votes(self) -> np.ndarray:
        return _GAIN * self.classes @ self.embeddings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability of label 1, computed from the whole text.

        Null texts and texts without words have a zero mean embedding. Identical texts get identical
        scores, only the ``text`` column is read, and empty input produces empty output.
        """
        weights, bias = self._votes(), self.bias

        def predict_proba(texts: list[str]) -> pa.Array:
            subwords = hash_subwords(texts)
            sums = [
                subwords.holding(row.take(subwords.values)).reduce(dtype=np.float64)
                for row in weights
            ]
            return pa.array(_softmax(sums / np.maximum(subwords.lengths, 1) + bias)[1])

        return docs.withColumn("score", make_text_udf(predict_proba, "double")("text"))
