"""A character-level CNN in NumPy that classifies strings as secrets or benign.

Each window holds a candidate and its surrounding context. Characters are embedded together with
their segment (before, inside or after), then passed through a convolution and ReLU. Activations are
max-pooled over the window and mean-pooled over the candidate, and a linear layer outputs the logit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docklane.llm.texts import RaggedArray, lengths_to_offsets
from docklane.llm.training import Adam, mini_batches, sigmoid

CONTEXT_CHARS = 24

_CANDIDATE_CHARS = 64
_WINDOW_CHARS = _CANDIDATE_CHARS + 2 * CONTEXT_CHARS
_VOCAB_SIZE = 128
_DIMENSIONS, _KERNEL, _FILTERS = 12, 5, 24
_WINDOW_BATCH_SIZE = 256


class Candidate(NamedTuple):
    """A potential secret with its left and right context."""

    before: str
    value: str
    after: str

    def windows(self) -> Iterator[np.ndarray]:
        """Yield encoded, zero-padded windows that together cover the whole value."""
        last_start = max(len(self.value) - _CANDIDATE_CHARS, 0)
        for start in [*range(0, last_start, _CANDIDATE_CHARS), last_start]:
            chunk = self.value[start : start + _CANDIDATE_CHARS]
            parts = self.before[-CONTEXT_CHARS:], chunk, self.after[:CONTEXT_CHARS]
            codes = np.frombuffer("".join(parts).encode("ascii", "replace"), np.uint8)
            segment_ids = np.repeat(
                np.arange(3, dtype=np.int16), [len(part) for part in parts]
            )
            window = np.zeros(_WINDOW_CHARS, np.int16)
            window[: len(codes)] = 1 + _VOCAB_SIZE * segment_ids + codes
            yield window


class _ForwardPass(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


class CharNet(NamedTuple):
    """The network's trainable parameters, about 6,000 in total."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNet:
        shapes_and_scales = [
            ((1 + 3 * _VOCAB_SIZE, _DIMENSIONS), 0.1),
            ((_DIMENSIONS * _KERNEL, _FILTERS), 0.2),
            (_FILTERS, 0),
            (2 * _FILTERS, 0.1),
            (1, 0),
        ]
        parameters = (rng.normal(0, scale, shape) for shape, scale in shapes_and_scales)
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    @classmethod
    def fit(
        cls,
        positives: Sequence[Candidate],
        negatives: Sequence[Candidate],
        steps: int = 300,
    ) -> CharNet:
        """Minimise log loss on class-balanced batches, with secrets as the positive class."""
        rng = np.random.default_rng(0)
        model = cls.untrained(rng)
        optimizer = Adam(model, 0.01, steps)
        class_windows = [
            np.array([next(candidate.windows()) for candidate in examples])
            for examples in (negatives, positives)
        ]
        samplers = [
            mini_batches(len(examples), 32, steps, rng) for examples in class_windows
        ]
        for batches in zip(*samplers):
            windows = [
                examples[np.resize(batch, 32)]
                for examples, batch in zip(class_windows, batches)
            ]
            optimizer.step(
                model.gradients(np.concatenate(windows), np.arange(64) >= 32)
            )
        return model

    def _forward(self, windows: np.ndarray) -> _ForwardPass:
        padding = _KERNEL // 2
        embedded = self.embeddings[np.pad(windows, ((0, 0), (padding, padding)))]
        patches = sliding_window_view(embedded, (_KERNEL, _DIMENSIONS), axis=(1, 2))
        patches = patches.reshape(windows.size, -1)
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        activations = activations.reshape(*windows.shape, -1)
        candidate_mask = ((windows - 1) // _VOCAB_SIZE == 1).astype(np.float32)
        pool_weights = (
            candidate_mask / np.maximum(candidate_mask.sum(axis=1, keepdims=True), 1)
        )[:, :, None]
        pooled = np.hstack(
            [activations.max(axis=1), (activations * pool_weights).sum(axis=1)]
        )
        return _ForwardPass(
            patches, activations, pool_weights, pooled, pooled @ self.output + self.bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in parameter order."""
        forward = self._forward(windows)
        grad_logits = (sigmoid(forward.logits) - labels) / len(labels)
        grad_max_pool, grad_mean_pool = np.split(
            np.outer(grad_logits, self.output), 2, axis=1
        )
        grad_activations = forward.shares * grad_mean_pool[:, None]
        row_idx, filter_idx = np.indices(grad_max_pool.shape)
        grad_activations[
            row_idx, forward.responses.argmax(axis=1), filter_idx
        ] += grad_max_pool
        grad_conv = (grad_activations * (forward.responses > 0)).reshape(
            windows.size, -1
        )

        padding = _KERNEL // 2
        token_ids = sliding_window_view(
            np.pad(windows, ((0, 0), (padding, padding))), _KERNEL, axis=1
        )
        token_ids = token_ids.ravel().astype(np.intp)
        grad_patches = (grad_conv @ self.filters.T).reshape(-1, _DIMENSIONS)
        grad_embeddings = [
            np.bincount(token_ids, grad, len(self.embeddings))
            for grad in grad_patches.T
        ]
        return [
            np.transpose(grad_embeddings),
            forward.patches.T @ grad_conv,
            grad_conv.sum(axis=0),
            grad_logits @ forward.pooled,
            grad_logits.sum(keepdims=True),
        ]

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the maximum logit across each candidate's windows."""
        windows = [list(candidate.windows()) for candidate in candidates]
        stacked = np.array([window for group in windows for window in group])
        logits = np.zeros(len(stacked))
        for start in range(0, len(stacked), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = self._forward(stacked[batch]).logits
        return RaggedArray(
            logits, lengths_to_offsets([len(group) for group in windows])
        ).reduce(np.maximum)
