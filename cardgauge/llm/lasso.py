"""Logistic regression with an L1 penalty, for a bounded sample with few features."""

import numpy as np

_MAX_NEWTON_STEPS = 25
_MAX_SWEEPS = 20
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_lasso_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Each row represents ``counts`` examples, and ``targets`` is the fraction that are positive. A pseudo-example
    with target 0.5 and all-zero features keeps the intercept finite when a class is missing. Each Newton
    step is solved by coordinate descent (Friedman, Hastie and Tibshirani 2010).
    """
    design = np.pad(features.astype(float), ((0, 1), (1, 0)))
    design[:, 0] = 1
    targets, sample_weights = np.append(targets, 0.5), np.append(counts, 1) / (
        counts.sum() + 1
    )
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return sample_weights @ (
            np.logaddexp(0, margins) - targets * margins
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = (sample_weights * (predicted - targets)) @ design
        active = (weights != 0) | (np.abs(gradient) >= penalties)
        scaled = (
            design[:, active]
            * np.sqrt(sample_weights * np.maximum(predicted * (1 - predicted), 1e-6))[
                :, None
            ]
        )
        step = np.zeros_like(weights)
        step[active] = _run_coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent and return the step from ``initial_weights``."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(hessian.diagonal()):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            if new_weight != weights[j]:
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
    return weights - initial_weights
