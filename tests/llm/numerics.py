"""Finite-difference checks for analytic gradients."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradient(
    loss_fn: Callable[[], float], params: np.ndarray, gradient: np.ndarray
) -> None:
    """Assert that ``gradient`` matches a central difference, perturbing ``params`` in place in a random direction."""
    perturbation = np.random.default_rng(0).standard_normal(params.shape) * 1e-6
    params += perturbation
    loss_plus = loss_fn()
    params -= 2 * perturbation
    loss_minus = loss_fn()
    params += perturbation
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-4, abs=1e-14
    )
