"""Quality classifier using a factorisation machine over word, structural and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products
of those vectors (Rendle, "Factorization Machines", 2010). The interaction terms add up to half of
"square of the sum minus sum of the squares", so scoring is linear in text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklane.llm.corpus import labelled_sample
from docklane.llm.texts import CodePoints, RaggedArray, chunk_texts, shingles
from docklane.llm.training import Adam, SparseRows, mini_batches, sigmoid

# SQL expressions for the metadata features: a record's size bucket and whether it is ASCII.
RECORD_METADATA = (
    "floor(log2(ifnull(octet_length(text), 0) + 1))",
    "octet_length(text) <=> length(text)",
)

_NUM_WORD_FEATURES = 1 << 16
_NUM_METADATA_FEATURES = 1 << 10
_NUM_STATISTICS = 11
_RAMPS_PER_STATISTIC = 12
_NUM_FEATURES = (
    _NUM_WORD_FEATURES + _NUM_METADATA_FEATURES + _NUM_STATISTICS * _RAMPS_PER_STATISTIC
)

_LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _LINE_END, _SPACE = range(7)


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    return _DIGIT if character.isdigit() else _STOP if character in ".,;:?" else _SYMBOL


def _structural_features(
    code_points: CodePoints, words: RaggedArray, word_counts: RaggedArray
) -> np.ndarray:
    """Compute per-text length, character, line and repetition statistics, scaled to about [0, 1]."""
    char_classes = code_points.map(_classify_char, np.uint8)
    lower, upper, digits, punctuation, symbols, lines = (
        char_classes.holding(char_classes.values == class_id).reduce(dtype=np.int32)
        for class_id in range(_SPACE)
    )
    non_space_chars = np.maximum(lower + upper + digits + punctuation + symbols, 1)
    num_words = np.maximum(words.lengths, 1)
    trigrams = shingles(words, 3)
    repeated_trigrams = trigrams.lengths - trigrams.counted()[0].lengths
    ratios = [
        *(count / non_space_chars for count in (upper, digits, punctuation, symbols)),
        word_counts.reduce(np.maximum) / num_words,
        repeated_trigrams / num_words,
    ]
    scaled_stats = [
        word_counts.lengths / num_words,
        np.log2(num_words) / 8,
        np.log2(num_words) / 16,
        np.log2(1 + num_words / lines) / 10,
        non_space_chars / num_words / 16,
    ]
    return np.column_stack([*np.sqrt(ratios), *scaled_stats])


def features(texts: pa.Array, metadata: pa.ListArray) -> Iterator[SparseRows]:
    """Yield sparse feature rows for each chunk of texts.

    Hashed words are weighted by the square root of their relative frequency. Each statistic is
    encoded as piecewise-linear ramps to allow nonlinear effects. Metadata hashes are one-hot encoded.
    """
    metadata_indices = _NUM_WORD_FEATURES + metadata.flatten().to_numpy().reshape(
        len(texts), -1
    )
    ramp_indices = np.arange(_NUM_WORD_FEATURES + _NUM_METADATA_FEATURES, _NUM_FEATURES)
    for chunk in chunk_texts(texts):
        code_points = CodePoints(chunk)
        words = code_points.words()
        word_indices, counts = words.holding(
            (words.values % _NUM_WORD_FEATURES).astype(np.int32)
        ).counted()
        term_frequencies = counts / np.repeat(words.lengths, word_indices.lengths)
        statistics = _structural_features(
            code_points, words, word_indices.holding(counts)
        )
        ramps = np.clip(
            statistics[:, :, None] * _RAMPS_PER_STATISTIC
            - np.arange(_RAMPS_PER_STATISTIC),
            0,
            1,
        )
        chunk_metadata = metadata_indices[: len(chunk)]
        metadata_indices = metadata_indices[len(chunk) :]
        yield (
            SparseRows(word_indices, np.sqrt(term_frequencies).astype(np.float32))
            .beside(chunk_metadata, np.ones(chunk_metadata.shape))
            .beside(ramp_indices, ramps.reshape(len(chunk), -1))
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Second-order model with one weight per feature and ``factors`` of shape (rank, features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = np.array([rows.dot(factor) for factor in self.factors])
        interactions = (factor_sums**2).sum(axis=0) - rows.squared().dot(
            (self.factors**2).sum(axis=0)
        )
        return self.bias + rows.dot(self.weights) + interactions / 2, factor_sums

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return mean log loss gradients, with 10x stronger decay on factors than on weights."""
        logits, factor_sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        num_features = len(self.weights)
        sum_term = np.array(
            [
                rows.transposed_dot(errors * factor_sum, num_features)
                for factor_sum in factor_sums
            ]
        )
        square_term = rows.squared().transposed_dot(errors, num_features)
        return [
            errors.sum(keepdims=True),
            rows.transposed_dot(errors, num_features) + decay * self.weights,
            sum_term + (10 * decay - square_term) * self.factors,
        ]


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int = 4,
    steps: int = 500,
) -> FactorisationMachine:
    """Minimise log loss on binary labels, with weight decay inversely proportional to row count."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01, (rank, num_features)).astype(np.float32)
    model = FactorisationMachine(
        np.zeros(1, np.float32), np.zeros(num_features, np.float32), factors
    )
    optimizer = Adam(
        [model.bias, model.weights, model.factors], 0.04, steps, floor=1e-4
    )
    for batch in mini_batches(len(labels), 96, steps, rng):
        optimizer.step(
            model.gradients(rows.take(batch), labels[batch], 0.2 / len(labels))
        )
    return model


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (F.hash(F.lit(expr), F.expr(expr).cast("string")) for expr in metadata)
    return F.array(
        *(F.pmod(hash_col, F.lit(_NUM_METADATA_FEATURES)) for hash_col in hashes)
    ).cast("array<int>")


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size (about 1 MB) factorisation machine and its metadata expressions."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        metadata: Sequence[str] = RECORD_METADATA,
        max_rows: int = 8_000,
        max_chars: int = 24_000_000,
    ) -> QualityModel:
        """Train on a ``labelled_sample`` using ``labels_df`` (``doc_id`` and a 0/1 ``label``).

        The sample is limited to ``max_rows`` untruncated texts and ``max_chars`` characters. If no
        documents are labelled, the model always predicts 0.5.
        """
        inputs_df = docs_df.select(
            "doc_id", "text", _hash_metadata(metadata).alias("metadata")
        )
        sample = labelled_sample(inputs_df, labels_df, max_rows, max_chars)
        if not sample.num_rows:
            zero_params = (
                np.zeros(shape, np.float32)
                for shape in (1, _NUM_FEATURES, (1, _NUM_FEATURES))
            )
            return cls(FactorisationMachine(*zero_params), metadata)
        rows = SparseRows.stacked(
            features(sample["text"], sample["metadata"].combine_chunks())
        )
        return cls(
            fit_machine(rows, sample["label"].to_numpy() == 1, _NUM_FEATURES), metadata
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1 given the full text and metadata.

        Null and empty texts are scored as having no words, and null metadata is treated as a regular
        value. Identical rows get identical scores. Empty input returns an empty DataFrame.
        """
        model = self.machine

        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            logits = np.concatenate(
                [model.logits(rows) for rows in features(texts, metadata)]
            )
            return pa.array(sigmoid(logits.astype(np.float64)))

        score_udf = F.arrow_udf(predict_proba, "double")
        return docs_df.withColumn(
            "score", score_udf("text", _hash_metadata(self.metadata))
        )
