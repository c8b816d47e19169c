"""Utilities for fitting small models on bounded-size samples."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Minimise a loss with Adam (Kingma and Ba, 2015), updating `parameters` in place. `rate` decays linearly to zero."""
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_softmax(
    features: np.ndarray, targets: np.ndarray, steps: int, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised softmax regression to target probabilities. Return the weights; the last row is the bias."""
    weights = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)

    def compute_gradients() -> list[np.ndarray]:
        errors = predict_softmax(features, weights) - targets
        return [
            np.vstack(
                [features.T @ errors + penalty * weights[:-1], errors.sum(axis=0)]
            )
        ]

    minimize_adam([weights], compute_gradients, steps, rate=0.3)
    return weights


def predict_softmax(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row of features."""
    return softmax(features @ weights[:-1] + weights[-1])
