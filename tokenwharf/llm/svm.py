"""A linear support vector machine for a bounded sample of sparse rows, with Platt scaling for probabilities."""

from collections.abc import Sequence

import numpy as np


def fit_hinge(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize half the squared norm plus `cost` times hinge loss (Hsieh et al. 2008).

    Each row lists its distinct feature indices; their values are the L2-normalized `feature_scales`. Dual coordinate
    descent solves exactly for one row's multiplier at a time. Rows whose multiplier is at a bound are skipped until
    the active set converges (shrinking), and training stops when a full pass finds no gradient above `tolerance`.
    """
    weights = np.zeros(len(feature_scales))
    bias = 0.0
    alphas = np.zeros(len(rows))
    norms = [np.linalg.norm(feature_scales[row]) for row in rows]
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    while True:
        next_active_set, max_gradient = [], 0.0
        for index in rng.permutation(active_set):
            features = rows[index].astype(np.intp)
            label = labels[index]
            old_alpha = alphas[index]
            values = feature_scales[features] / (norms[index] or 1.0)
            gradient = label * (weights[features] @ values + bias) - 1
            if (old_alpha == 0 and gradient >= 0) or (
                old_alpha == cost and gradient <= 0
            ):
                continue
            alphas[index] = min(
                max(old_alpha - gradient / (values @ values + 1), 0.0), cost
            )
            step = (alphas[index] - old_alpha) * label
            weights[features] += step * values
            bias += step
            next_active_set.append(index)
            max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance and len(active_set) == len(rows):
            return weights, float(bias)
        active_set = next_active_set if max_gradient > tolerance else range(len(rows))


def fit_platt_scale(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the margin scale factor for which `logistic` best fits Platt's (1999) smoothed labels.

    The log-likelihood is concave in the scale, so bisection finds the optimum. There is no intercept, so a zero
    margin maps to probability 0.5.
    """
    num_positive = (labels > 0).sum()
    num_negative = (labels < 0).sum()
    targets = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    low, high = 0.0, 64.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if (targets - logistic(middle * margins)) @ margins > 0
            else (low, middle)
        )
    return high


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
