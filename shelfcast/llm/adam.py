"""Weight initialization and Adam optimizer for minibatch training of small NumPy networks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def init_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    """Sample normal weights with std ``1 / sqrt(fan_in)``, using each shape's last axis as fan-in."""
    return {
        name: rng.normal(scale=shape[-1] ** -0.5, size=shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def optimize_adam(
    weights: Weights, grad_fn: Callable[[], Weights], n_steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam.

    The learning rate decays linearly from ``rate`` to 0 over the second half of training.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, n_steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * min(1, 2 * (1 - step / n_steps)) * bias_correction
        for name, gradient in grad_fn().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
