"""Linear support vector machine and Platt scaling for a bounded, in-memory sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100

# Maps model outputs to the per-example loss and its first and second derivatives.
_Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize squared hinge loss; `cost` penalizes margin violations."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge_loss(outputs: np.ndarray):
        slack = np.maximum(1 - signs * outputs, 0)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _minimize(
        features, squared_hinge_loss, _balanced_sample_weights(is_positive), 1 / cost
    )


def fit_platt(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, assuming equal class priors."""
    smoothing = 1 / (min(is_positive.sum(), (~is_positive).sum()) + 2)
    targets = np.where(is_positive, 1 - smoothing, smoothing)

    def log_loss(outputs: np.ndarray):
        probs = sigmoid(outputs)
        return (
            np.logaddexp(0, outputs) - targets * outputs,
            probs - targets,
            probs * (1 - probs),
        )

    (slope,), intercept = _minimize(
        margins[:, None], log_loss, _balanced_sample_weights(is_positive), 1e-6
    )
    return slope, intercept


def _balanced_sample_weights(is_positive: np.ndarray) -> np.ndarray:
    return 0.5 / np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())


def _minimize(
    features: np.ndarray, loss: _Loss, sample_weights: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Run Newton's method with step halving. The bias is effectively unregularized."""
    design_matrix = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.append(np.full(features.shape[1], l2_penalty), 1e-6)

    def objective(weights: np.ndarray) -> float:
        return (
            sample_weights @ loss(design_matrix @ weights)[0] + penalty @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_STEPS):
        _, slopes, curvatures = loss(design_matrix @ weights)
        gradient = design_matrix.T @ (sample_weights * slopes) + penalty * weights
        hessian_factor = design_matrix[curvatures > 0]
        hessian_factor *= np.sqrt(sample_weights * curvatures)[curvatures > 0, None]
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(penalty), gradient
        )
        if step @ gradient < 1e-9:
            break
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
