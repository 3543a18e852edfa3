"""Tests that the trend solver keeps weights as good as the mode when it hits its iteration limit."""

import numpy as np
import pytest

from offerlens.functions import trend

DAYS = np.arange(60)
SERIES = trend.PriceSeries(
    DAYS, 100 + abs(DAYS - 30) + np.random.default_rng(0).normal(size=60)
)


def test_solver_keeps_near_optimal_weights_at_iteration_limit(monkeypatch):
    (converged_fit,) = trend.fit_curves([SERIES])
    original_revise = trend._ActiveSetSolver._revise
    monkeypatch.setattr(
        trend._ActiveSetSolver,
        "_revise",
        lambda solver, rows: original_revise(solver, rows) | True,
    )
    (unconverged_fit,) = trend.fit_curves([SERIES])
    assert unconverged_fit["slope"] == pytest.approx(converged_fit["slope"], rel=1e-4)


def test_solver_reports_non_convergence_when_far_from_optimum(monkeypatch):
    monkeypatch.setattr(trend, "_MAX_STEPS", 1)
    assert "does not settle" in trend.fit_curves([SERIES])[0]["error"]
