"""Compute the width of a forecast's 80% prediction interval without simulation.

The forecast error is Gaussian noise plus drift from slope changes, which follow a Poisson process
with Laplace-distributed sizes. Normalized by the sum of the two standard deviations, its 90th
percentile depends only on the expected number of changes and the noise fraction of that sum. It
is precomputed into a lookup table by inverting the characteristic function, and Spark interpolates
in that table. The bounds are therefore deterministic and need no Python on the executors.
"""

from __future__ import annotations

from functools import cache
from math import log

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.literals import matrix_literal

COVERAGE = 0.8

# Below this expected number of changes, the probability of no change alone exceeds COVERAGE.
_CRITICAL_CHANGES = -log(COVERAGE)
_CRITICAL_ROW = 16
_ROWS_PER_DOUBLING = 4
_ROWS = 53
_COLUMNS = 17

# Grid for evaluating the error distribution, spanning 8 standard deviations on each side.
_GRID_POINTS = 2048
_GRID_STEP = 1 / 128


@cache
def half_widths() -> np.ndarray:
    """Tabulate half-widths by expected slope change count (rows) and noise fraction (columns)."""
    frequency = 2 * np.pi * np.fft.rfftfreq(_GRID_POINTS, _GRID_STEP)
    edges = (np.arange(_GRID_POINTS // 2) + 0.5) * _GRID_STEP
    noise = np.linspace(0, 1, _COLUMNS)[:, None]
    table = np.empty((_ROWS, _COLUMNS))
    for row in range(_ROWS):
        changes = _CRITICAL_CHANGES * 2 ** ((row - _CRITICAL_ROW) / _ROWS_PER_DOUBLING)
        # One change (Laplace size times uniform time) has characteristic function arctan(x) / x.
        x = np.maximum(1e-12, (1 - noise) * frequency / np.sqrt(2 * changes / 3))
        spectrum = np.exp(
            changes * (np.arctan(x) / x - 1) - (noise * frequency) ** 2 / 2
        )
        mass = np.fft.irfft(spectrum)[:, : len(edges)]
        coverages = 2 * mass.cumsum(axis=1) - mass[:, :1]
        table[row] = [np.interp(COVERAGE, coverage, edges) for coverage in coverages]
    table[: _CRITICAL_ROW + 1, 0] = 0.0
    return table


def table_row(expected_changes: Column) -> Column:
    """Map an expected number of slope changes to a fractional row index in the lookup table."""
    row = (
        F.log2(expected_changes / _CRITICAL_CHANGES) * _ROWS_PER_DOUBLING
        + _CRITICAL_ROW
    )
    return F.least(F.greatest(row, F.lit(0)), F.lit(_ROWS - 1))


def table_column(noise_fraction: Column) -> Column:
    """Map a noise fraction between 0 and 1 to a fractional column index in the lookup table."""
    return noise_fraction * (_COLUMNS - 1)


def interpolate_half_width(row: Column, column: Column) -> Column:
    """Look up the half-width at a fractional row and column using bilinear interpolation."""
    table = matrix_literal(np.pad(half_widths(), (0, 1), mode="edge").round(4))
    top, left = row.cast("int"), column.cast("int")
    right, column_weight = left + 1, column - left
    adjacent_rows = (table[top], table[top + 1])
    upper, lower = (
        _lerp(values[left], values[right], column_weight) for values in adjacent_rows
    )
    return _lerp(upper, lower, row - top)


def _lerp(start: Column, end: Column, weight: Column) -> Column:
    return start * (1 - weight) + end * weight
