"""Newton's method for L2-regularised logistic regression, batched over several small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-7
MAX_STEPS = 200


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-logits)) without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def loss_terms(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian as one row per model. Rows can be summed across tasks.

    ``sample_weights[m, i]`` is the weight of example ``i`` in model ``m``.
    """
    logits = weights @ features.T
    probs = sigmoid(logits)
    loss = (sample_weights * np.logaddexp(0, np.where(labels, -logits, logits))).sum(
        axis=1, keepdims=True
    )
    hessians = [
        ((features.T * curvature) @ features).ravel()
        for curvature in sample_weights * probs * (1 - probs)
    ]
    return np.hstack([loss, (sample_weights * (probs - labels)) @ features, hessians])


def minimise(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the weights, one row per model, that minimise the loss plus ``penalty`` times their squared L2 norm.

    Backtracks by halving any step that increases the objective. Each model converges independently.
    """
    weights = initial.copy()
    n_features = initial.shape[1]
    steps = np.zeros_like(initial)
    best_objective = np.full(len(initial), np.inf)
    active = set(range(len(initial)))
    for _ in range(MAX_STEPS):
        terms = loss_terms_fn(weights)
        for model in sorted(active):
            objective = terms[model, 0] + penalty * weights[model] @ weights[model]
            if objective > best_objective[model] * (1 + 1e-12):
                steps[model] /= 2
                weights[model] += steps[model]
                continue
            gradient = terms[model, 1 : n_features + 1] + 2 * penalty * weights[model]
            hessian = terms[model, n_features + 1 :].reshape(
                n_features, n_features
            ) + 2 * penalty * np.eye(n_features)
            best_objective[model], steps[model] = objective, np.linalg.solve(
                hessian, gradient
            )
            weights[model] -= steps[model]
            if np.abs(steps[model]).max() < TOLERANCE * max(
                np.abs(weights[model]).max(), 1
            ):
                active.remove(model)
        if not active:
            return weights
    raise ArithmeticError(f"logistic regression did not settle in {MAX_STEPS} steps")
