"""Helpers for checking analytic gradients against finite differences of the loss."""

from collections.abc import Callable, Sequence

import numpy as np
import pytest


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def assert_gradients(
    loss_fn: Callable[[], float],
    parameters: Sequence[np.ndarray],
    gradients: Sequence[np.ndarray],
) -> None:
    """Assert that the four largest-magnitude entries of each gradient match finite differences."""
    for parameter, gradient in zip(parameters, gradients, strict=True):
        assert gradient.shape == parameter.shape
        for flat_index in np.argsort(-np.abs(gradient), axis=None)[:4]:
            index = np.unravel_index(flat_index, gradient.shape)
            base_loss = loss_fn()
            parameter[index] += 1e-7
            assert (loss_fn() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], rel=1e-3
            )
            parameter[index] -= 1e-7
