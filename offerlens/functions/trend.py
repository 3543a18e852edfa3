"""Fit a piecewise linear trend and weekly seasonality to daily prices, in batches of products.

The model follows Taylor and Letham, "Forecasting at Scale", 2018. For a fixed noise level, the MAP
estimate is a lasso problem in the slope changes, solved exactly by an active-set method. For fixed
weights, the optimal noise level has a closed form. The two steps alternate until convergence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MIN_DAYS = 2
MIN_DAYS_FOR_WEEKLY = 14
MAX_SLOPE_CHANGES = 25
WEEKLY_CYCLES = (1, 2, 3)

# Weekly Fourier features: sine and cosine of each harmonic, indexed by day number modulo 7.
_ANGLES = 2 * np.pi / 7 * np.outer(np.arange(7), WEEKLY_CYCLES)
WEEKDAY_WAVES = np.stack([np.sin(_ANGLES), np.cos(_ANGLES)], axis=2).reshape(7, -1)

# Scales of the zero-centred priors, in units of a product's maximum price.
LINE_DEVIATION = 5.0
WEEKLY_DEVIATION = 10.0
SLOPE_CHANGE_SCALE = 0.05
NOISE_DEVIATION = 0.5
MIN_NOISE = 1e-4

# Weight vector layout: intercept and slope, then weekly seasonality, then slope changes.
_WEEKLY = slice(2, 2 + 2 * len(WEEKLY_CYCLES))
_CHANGES = slice(_WEEKLY.stop, _WEEKLY.stop + MAX_SLOPE_CHANGES)
_PRECISION = np.repeat(
    [LINE_DEVIATION**-2, WEEKLY_DEVIATION**-2, 0.0],
    [2, 2 * len(WEEKLY_CYCLES), MAX_SLOPE_CHANGES],
)
# A fit that has not converged after _MAX_STEPS is accepted if no single-weight update can improve
# the log posterior by more than _NEGLIGIBLE_GAIN.
_MAX_STEPS = 2000
_NEGLIGIBLE_GAIN = 0.01
_TOLERANCE = 1e-6
_ROUNDING_ERROR = 1e-11


class PriceSeries(NamedTuple):
    """One product's prices in ascending date order. ``days`` holds days since 1970-01-01."""

    days: np.ndarray
    prices: np.ndarray


def fit_curves(batch: Sequence[PriceSeries]) -> list[dict[str, object]]:
    """Return a fitted curve or an ``error`` per series. No series affects another's result."""
    try:
        with np.errstate(over="raise", divide="raise", invalid="raise"):
            return _fit_batch(batch)
    except (ArithmeticError, ValueError) as error:
        if len(batch) == 1:
            return [{"error": f"{type(error).__name__}: {error}"}]
        mid = len(batch) // 2
        return fit_curves(batch[:mid]) + fit_curves(batch[mid:])


def _fit_batch(batch: Sequence[PriceSeries]) -> list[dict[str, object]]:
    changepoints, gram_matrices = zip(*map(_compute_cross_products, batch))
    solver = _ActiveSetSolver(
        np.stack(gram_matrices), np.array([len(series.days) for series in batch], float)
    )
    solver.run()
    return [
        {
            "y_scale": float(series.prices.max()),
            "intercept": weights[0],
            "slope": weights[1],
            "slope_changes": list(zip(changepoint_times.tolist(), weights[_CHANGES])),
            "weekly": (
                weights[_WEEKLY] if len(series.days) >= MIN_DAYS_FOR_WEEKLY else []
            ),
            "noise": max(MIN_NOISE, variance**0.5),
        }
        for series, changepoint_times, weights, variance in zip(
            batch, changepoints, solver.weights.tolist(), solver.variances.tolist()
        )
    ]


def _compute_cross_products(series: PriceSeries) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate changepoints and the Gram matrix of the regressors and the price.

    Changepoints are placed at evenly spaced observations in the first 80% of the series. The price
    is the last column, and regressors that do not apply to a short series are all zero.
    """
    days, prices = series
    if not np.isfinite(prices).all():
        raise ValueError("a price is not a finite number")
    time = (days - days[0]) / (days[-1] - days[0])
    last_idx = 4 * len(days) // 5 - 1
    count = min(MAX_SLOPE_CHANGES, last_idx)
    changepoints = time[
        np.rint(np.arange(1, count + 1) * last_idx / max(count, 1)).astype(int)
    ]

    columns = np.zeros((len(days), _CHANGES.stop + 1))
    columns[:, 0], columns[:, 1], columns[:, -1] = 1.0, time, prices / prices.max()
    if len(days) >= MIN_DAYS_FOR_WEEKLY:
        columns[:, _WEEKLY] = WEEKDAY_WAVES[days % 7]
    columns[:, _CHANGES][:, :count] = np.maximum(0.0, time[:, None] - changepoints)
    return changepoints, columns.T @ columns


class _ActiveSetSolver:
    """Batched MAP solver that starts from a linear trend, with one series per array row.

    A slope change is *active* while its sign is nonzero. Inactive changes are fixed at zero.
    """

    def __init__(self, gram_matrices: np.ndarray, day_counts: np.ndarray) -> None:
        self._sums = gram_matrices
        self._day_counts = day_counts
        self._signs = np.zeros((len(gram_matrices), _CHANGES.stop))
        self.weights = np.zeros_like(self._signs)
        self.variances = np.ones(len(gram_matrices))

    def run(self) -> None:
        """Iterate until every series has converged."""
        pending = np.arange(len(self.weights))
        for _ in range(_MAX_STEPS):
            blocked = self._move_weights(pending)
            unblocked = pending[~blocked]
            pending = np.concatenate(
                [pending[blocked], unblocked[self._revise(unblocked)]]
            )
            if not len(pending):
                return
        self._revise(pending)
        if self._greatest_gain(pending) > _NEGLIGIBLE_GAIN:
            raise ArithmeticError("the fit does not settle")

    def _greatest_gain(self, rows: np.ndarray) -> float:
        """Return the largest log posterior gain from updating one weight of one series."""
        gram = self._sums[rows]
        weights = self.weights[rows]
        variances = self.variances[rows, None]
        correlation = gram[:, -1, :-1] - np.einsum(
            "sij,sj->si", gram[:, :-1, :-1], weights
        )
        gradient = correlation / variances - _PRECISION * weights
        curvature = (
            np.einsum("sii->si", gram)[:, :-1] / variances
            + _PRECISION
            + _ROUNDING_ERROR
        )
        l1_penalty = (_PRECISION == 0) / SLOPE_CHANGE_SCALE
        unshrunk = weights + gradient / curvature
        optimum = np.sign(unshrunk) * np.maximum(
            0.0, np.abs(unshrunk) - l1_penalty / curvature
        )
        step = optimum - weights
        return (
            step * (gradient - curvature * step / 2)
            - l1_penalty * (abs(optimum) - abs(weights))
        ).max()

    def _best_weights(self, rows: np.ndarray) -> np.ndarray:
        """Solve for the optimal weights with signs fixed, batching linear systems of equal size."""
        signs = self._signs[rows]
        variances = self.variances[rows, None]
        rhs = self._sums[rows, -1, :-1] - variances * signs / SLOPE_CHANGE_SCALE
        is_free = (signs != 0) | (_PRECISION > 0)
        sizes = is_free.sum(axis=1)
        optimum = np.zeros_like(signs)
        for size in np.unique(sizes):
            series_idx, free = np.nonzero(is_free & (sizes == size)[:, None])
            series_idx = series_idx.reshape(-1, size)
            free = free.reshape(-1, size)
            systems = self._sums[
                rows[series_idx][:, :, None], free[:, :, None], free[:, None, :]
            ]
            diagonal = np.arange(size)
            systems[:, diagonal, diagonal] += (
                variances[series_idx, 0] * _PRECISION[free]
            )
            optimum[series_idx, free] = np.linalg.solve(
                systems, rhs[series_idx, free, None]
            )[:, :, 0]
        return optimum

    def _move_weights(self, rows: np.ndarray) -> np.ndarray:
        """Step toward the optimum and return a mask of series blocked by a zero crossing."""
        weights = self.weights[rows]
        signs = self._signs[rows]
        optimum = self._best_weights(rows)
        crosses_zero = optimum * signs < 0
        step_limits = np.divide(
            weights, weights - optimum, out=np.ones_like(optimum), where=crosses_zero
        )
        step_size = step_limits.min(axis=1, keepdims=True)
        deactivated = crosses_zero & (step_limits == step_size)
        self.weights[rows] = np.where(
            deactivated, 0.0, weights + step_size * (optimum - weights)
        )
        self._signs[rows] = np.where(deactivated, 0.0, signs)
        return crosses_zero.any(axis=1)

    def _revise(self, rows: np.ndarray) -> np.ndarray:
        """Refit the noise, activate the best slope change, and return a mask of updated series."""
        gram = self._sums[rows]
        weights = self.weights[rows]
        signs = self._signs[rows]
        residual_products = gram[:, -1] - np.einsum(
            "sij,sj->si", gram[:, :, :-1], weights
        )
        correlation = residual_products[:, :-1]
        rss = np.maximum(
            0.0, residual_products[:, -1] - (correlation * weights).sum(axis=1)
        )
        day_counts = self._day_counts[rows]
        root = np.sqrt(day_counts**2 + 4 * rss / NOISE_DEVIATION**2)
        variances = np.maximum(MIN_NOISE**2, 2 * rss / (day_counts + root))

        inactive_correlation = np.abs(correlation) * ((signs == 0) & (_PRECISION == 0))
        is_max = (
            np.arange(correlation.shape[1])
            == inactive_correlation.argmax(axis=1)[:, None]
        )
        l1_threshold = (1 + _TOLERANCE) * variances[
            :, None
        ] / SLOPE_CHANGE_SCALE + _ROUNDING_ERROR
        activated = is_max & (inactive_correlation > l1_threshold)

        variance_changed = np.abs(variances / self.variances[rows] - 1) > _TOLERANCE
        self.variances[rows] = variances
        self._signs[rows] = np.where(activated, np.sign(correlation), signs)
        return variance_changed | activated.any(axis=1)
