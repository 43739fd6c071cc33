"""Training utilities for the small NumPy models: sparse matrices, mini-batches and Adam."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from docklane.llm.texts import RaggedArray, lengths_to_offsets, spans


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix storing each row's ``columns`` and ``values``."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def stacked(cls, matrices: Iterable[SparseRows]) -> SparseRows:
        """Stack one or more matrices vertically."""
        columns, lengths, values = zip(
            *(
                (matrix.columns.values, matrix.columns.lengths, matrix.values)
                for matrix in matrices
            )
        )
        offsets = lengths_to_offsets(np.concatenate(lengths))
        return cls(
            RaggedArray(np.concatenate(columns), offsets), np.concatenate(values)
        )

    def beside(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same number of extra entries appended to each row."""
        count = values.shape[1]
        row_ends = np.repeat(self.columns.bounds[1:], count)
        new_columns = np.broadcast_to(columns, values.shape).ravel()
        merged = np.insert(self.columns.values, row_ends, new_columns)
        offsets = lengths_to_offsets(self.columns.lengths + count)
        return SparseRows(
            RaggedArray(merged, offsets),
            np.insert(self.values, row_ends, values.ravel()),
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.columns.lengths[row_indices]
        entries = spans(self.columns.bounds[row_indices], lengths)
        columns = RaggedArray(
            self.columns.values[entries].astype(np.intp), lengths_to_offsets(lengths)
        )
        return SparseRows(columns, self.values[entries])

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Scale each column by its factor, dropping zero-factor columns and reindexing the rest."""
        is_nonzero = factors != 0
        entries = np.flatnonzero(is_nonzero[self.columns.values])
        old_columns = self.columns.values[entries]
        columns = RaggedArray(
            np.cumsum(is_nonzero)[old_columns] - 1,
            np.searchsorted(entries, self.columns.bounds),
        )
        return SparseRows(columns, self.values[entries] * factors[old_columns])

    def squared(self) -> SparseRows:
        return SparseRows(self.columns, self.values**2)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return self.columns.holding(
            vector.take(self.columns.values) * self.values
        ).reduce()

    def transposed_dot(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        weights = np.repeat(vector, self.columns.lengths) * self.values
        return np.bincount(self.columns.values, weights, num_columns).astype(np.float32)


def mini_batches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``steps`` batches of row indices, reshuffling the rows every epoch."""
    remaining = np.empty(0, np.intp)
    for _ in range(steps):
        if len(remaining) < min(batch_size, num_rows):
            remaining = rng.permutation(num_rows)
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


class Adam:
    """In-place Adam (Kingma and Ba, 2015); the learning rate decays to zero over ``steps``."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        steps: int,
        floor=1e-8,
    ):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._floor = floor
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (param, first_moment, second_moment), grad in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._done)) + self._floor
            param -= learning_rate / (1 - 0.9**self._done) * first_moment / denominator
