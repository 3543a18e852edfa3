"""Tests for price curve MAP fitting, prediction intervals and forecast accuracy."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from offerlens.functions.trend import PriceSeries, fit_curves
from offerlens.operators import curves, evaluation
from offerlens.queries import forecasts, forecasts_sql
from offerlens.sources.schemas import SAVED_MODELS
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    query_duckdb,
    make_dataframe,
    select_columns,
)

EPOCH = date(1970, 1, 1)


def regressors(days, curve):
    scaled_time = (days - days[0]) / (days[-1] - days[0])
    columns = [np.ones(len(days)), scaled_time]
    columns += [
        np.maximum(0, scaled_time - start) for start, _ in curve["slope_changes"]
    ]
    if curve["weekly"]:
        columns += [
            trig_fn(2 * np.pi * j * days / 7)
            for j in (1, 2, 3)
            for trig_fn in (np.sin, np.cos)
        ]
    return np.column_stack(columns)


def max_coordinate_gain(days, prices, curve):
    """Return the largest log-posterior gain from perturbing a single fitted parameter."""
    design_matrix = regressors(days, curve)
    num_changepoints = len(curve["slope_changes"])
    deltas = [delta for _, delta in curve["slope_changes"]]
    linear_params = [curve["intercept"], curve["slope"]]
    fitted_params = np.array(
        [*linear_params, *deltas, *curve["weekly"], curve["noise"]]
    )

    def log_posterior(params):
        weights = params[:, :-1]
        noise = np.maximum(params[:, -1], 1e-4)
        residuals = prices / prices.max() - weights @ design_matrix.T
        return (
            -len(days) * np.log(noise)
            - (residuals**2).sum(axis=1) / (2 * noise**2)
            - (weights[:, :2] ** 2).sum(axis=1) / 50
            - np.abs(weights[:, 2 : 2 + num_changepoints]).sum(axis=1) / 0.05
            - (weights[:, 2 + num_changepoints :] ** 2).sum(axis=1) / 200
            - noise**2 / 0.5
        )

    steps = np.outer([-1, 1], np.geomspace(1e-7, 1, 40)).reshape(-1, 1, 1) * np.eye(
        len(fitted_params)
    )
    perturbed_params = (fitted_params + steps).reshape(-1, len(fitted_params))
    return log_posterior(perturbed_params).max() - log_posterior(fitted_params[None])[0]


def make_synthetic_series(rng, num_days):
    days = (
        np.sort(rng.choice(3 * num_days, num_days, replace=False))
        * rng.choice([1, 1, 7])
        + 20_000
    )
    signal = (
        rng.choice([0, 1]) * rng.normal(size=num_days).cumsum()
        + rng.choice([0, 0.1]) * days % 50
    )
    noise = rng.choice([0, 1e-3, 3]) * rng.normal(size=num_days)
    return PriceSeries(
        days, np.abs(500 + signal + noise) * rng.choice([1] * 30 + [10], num_days)
    )


def test_fit_converges_to_posterior_mode_on_difficult_series():
    rng = np.random.default_rng(3)
    batch = [
        make_synthetic_series(rng, num_days)
        for num_days in [*range(2, 45), 120, 400] * 6
    ]
    for series, curve in zip(batch, fit_curves(batch)):
        assert "error" not in curve
        assert max_coordinate_gain(*series, curve) < 1e-3


def test_batch_fits_are_independent_and_isolate_failures():
    rng = np.random.default_rng(4)
    batch = [make_synthetic_series(rng, num_days) for num_days in (3, 20, 60)]
    invalid_series = PriceSeries(np.arange(3), np.array([1.0, np.nan, 2.0]))
    *batch_fits, failed_fit = fit_curves([*batch, invalid_series])
    assert batch_fits == [fit_curves([series])[0] for series in batch]
    assert "finite" in failed_fit["error"]


def test_trend_fit_finds_posterior_mode_for_stored_series(spark, data_dir):
    series = defaultdict(list)
    for row in query_duckdb(
        data_dir, forecasts_sql.DAILY_PRICE_SERIES + " ORDER BY ds"
    ):
        series[row["slug"]].append(((row["ds"] - EPOCH).days, row["y"]))
    fits = collect_dicts(forecasts.trend_fit(spark, data_dir))
    assert sorted(fit["slug"] for fit in fits) == sorted(
        s for s in series if len(series[s]) > 1
    )
    for fit in fits:
        days, prices = map(np.array, zip(*series[fit["slug"]]))
        last_index = int(0.8 * len(days)) - 1
        count = min(25, last_index)
        changepoints = [
            days[round(j * last_index / count)] - days[0] for j in range(1, count + 1)
        ]
        fit["slope_changes"] = [
            (change["start_t"], change["delta"]) for change in fit["slope_changes"]
        ]
        assert [t * np.ptp(days) for t, _ in fit["slope_changes"]] == pytest.approx(
            changepoints
        )
        assert (fit["day_count"], fit["change_count"]) == (len(days), count)
        assert [(fit[column] - EPOCH).days for column in ("first_day", "last_day")] == [
            days[0],
            days[-1],
        ]
        assert fit["y_scale"] == pytest.approx(prices.max())
        assert (
            len(fit["weekly"]) == (6 if len(days) >= 14 else 0) and fit["noise"] >= 1e-4
        )
        assert max_coordinate_gain(days, prices, fit) < 1e-3


def test_forecast_extrapolates_linear_trend_and_weekly_seasonality(spark):
    price_fns = {
        "flat": lambda day: 80.0,
        "line": lambda day: 300.0 - 2 * day,
        "weekly": lambda day: 200.0 + day + 10 * (day % 7 == 2),
    }
    rows = [
        (f"{name} {num_days}", date(2025, 1, 1) + timedelta(day), price_fn(day))
        for name, price_fn in price_fns.items()
        for num_days in ((28, 90) if name == "weekly" else (2, 3, 13, 14, 15, 90))
        for day in range(num_days)
    ]
    models_df = curves.fit_price_models(
        spark.createDataFrame(rows, "slug string, ds date, y double")
    )
    forecast_rows = (
        curves.forecast_daily(models_df, 90).select("slug", "ds", "yhat").collect()
    )
    assert len(forecast_rows) == 14 * 90
    for slug, ds, yhat in forecast_rows:
        assert yhat == pytest.approx(
            price_fns[slug.split()[0]]((ds - date(2025, 1, 1)).days), abs=0.1
        )


def simulate_deviations(
    rng, changepoint_rate, delta_scale, noise, horizon, num_paths=40_000
):
    counts = rng.poisson(changepoint_rate * horizon, num_paths)
    drifts = rng.laplace(0, delta_scale, counts.sum()) * rng.uniform(
        0, horizon, counts.sum()
    )
    path_ids = np.repeat(np.arange(num_paths), counts)
    return np.bincount(path_ids, drifts, num_paths) + rng.normal(
        0, abs(noise), num_paths
    )


def test_intervals_match_monte_carlo_simulation(spark):
    params_by_slug = {
        str(params): params
        for span in (3, 120, 900)
        for num_changepoints in (0, 1, 25)
        for delta_scale in (0.0, 0.002, 0.3)
        for noise in (0.0, 0.0001, -0.02)
        for params in [(span, num_changepoints, delta_scale, noise)]
    }
    models = [
        dict(
            slug=slug, first_day=EPOCH, last_day=EPOCH + timedelta(span), y_scale=-50.0
        )
        | dict(intercept=1.0, slope=0.0, weekly=[], noise=noise)
        | dict(
            slope_changes=[
                dict(start_t=0.5, delta=delta_scale * (-1) ** n)
                for n in range(num_changepoints)
            ]
        )
        for slug, (span, num_changepoints, delta_scale, noise) in params_by_slug.items()
    ]
    intervals_df = curves.with_interval(
        curves.forecast_daily(make_dataframe(spark, SAVED_MODELS, models), 90)
    )
    rng = np.random.default_rng(5)
    for row in intervals_df.where("step IN (1, 9, 27, 90)").collect():
        span, *params = params_by_slug[row.slug]
        half_width = (row.yhat_upper - row.yhat) / 50
        assert (row.yhat - row.yhat_lower) / 50 == pytest.approx(
            half_width, abs=1e-12
        ) and half_width >= 0
        deviations = simulate_deviations(rng, *params, row.step / span)
        assert (deviations < half_width).mean() < 0.915 and (
            deviations <= half_width
        ).mean() > 0.885, row


def test_intervals_contain_saved_model_forecasts(spark, data_dir):
    rows = collect_dicts(forecasts.forecast_intervals(spark, data_dir))
    expected = query_duckdb(
        data_dir, f"FROM ({forecasts_sql.SAVED_MODEL_FORECASTS}) WHERE step <= 90"
    )
    assert_same_rows(select_columns(rows, "slug", "step", "ds", "yhat"), expected)
    assert all(row["yhat_lower"] <= row["yhat"] <= row["yhat_upper"] for row in rows)


def test_milestones_and_prediction_report_match_reference(spark, data_dir):
    bounds = {
        (row.slug, row.ds): (
            row.step,
            round(row.yhat_lower, 2),
            round(row.yhat_upper, 2),
        )
        for row in forecasts.forecast_intervals(spark, data_dir).collect()
    }
    expected = query_duckdb(
        data_dir, forecasts_sql.MILESTONE_PRICES + " ORDER BY day_no"
    )
    first_month_milestones = defaultdict(list)
    for row in expected:
        step, row["low"], row["high"] = bounds[row["slug"], row["ds"]]
        if step <= 30:
            first_month_milestones[row["slug"]].append(row)
    assert_same_rows(forecasts.forecast_milestones(spark, data_dir), expected)

    reports = query_duckdb(data_dir, forecasts_sql.PREDICTION_HEADERS)
    for report in reports:
        milestones = first_month_milestones[report["slug"]]
        assert report.pop("milestone_count") == len(milestones)
        report["milestones"] = select_columns(
            milestones, "day_no", "ds", "price", "low", "high", "change_pct"
        )
    assert_same_rows(forecasts.price_prediction_report(spark, data_dir), reports)


def test_price_forecasts_match_fitted_curves(spark, data_dir, tmp_path):
    forecasts.trend_fit(spark, data_dir).write.parquet(str(tmp_path / "fits"))
    sql = f"""WITH saved_models AS (FROM '{tmp_path}/fits/*.parquet')
              FROM ({forecasts_sql.SAVED_MODEL_FORECASTS}) WHERE step <= 90"""
    rows = collect_dicts(forecasts.price_forecasts(spark, data_dir))
    assert_same_rows(
        select_columns(rows, "slug", "step", "ds", "yhat"), query_duckdb(data_dir, sql)
    )
    assert all(
        -np.inf < row["yhat_lower"] <= row["yhat_upper"] < np.inf for row in rows
    )


def test_backtest_error_is_comparable_to_naive_baseline(spark, sample_dir):
    holdout_sql = f"""
        WITH days AS (SELECT *, ds > max(ds) OVER () - 14 AS late
                      FROM ({forecasts_sql.DAILY_PRICE_SERIES}))
        SELECT slug, ds, train_days, y AS actual, naive
        FROM days JOIN (SELECT slug, count(*) AS train_days, arg_max(y, ds) AS naive
                        FROM days WHERE NOT late GROUP BY slug) USING (slug)
        WHERE late AND train_days >= 2"""
    backtest_df = forecasts.forecast_backtest(spark, sample_dir)
    assert_same_rows(
        backtest_df.select(backtest_df.columns[:5]),
        query_duckdb(sample_dir, holdout_sql),
    )
    rows = backtest_df.where("train_days >= 30").toPandas()
    errors = {
        name: (rows[name] / rows.actual - 1).abs().median()
        for name in ("yhat", "naive")
    }
    assert errors["yhat"] <= 1.2 * errors["naive"]
    assert 0.55 <= rows.actual.between(rows.yhat_lower, rows.yhat_upper).mean() <= 0.95


def test_holdout_prices_do_not_leak_into_forecasts(spark, tiny_dir):
    series_df = forecasts.daily_price_series(spark, tiny_dir)
    cutoff = series_df.selectExpr("max(ds) - 14").first()[0]
    altered_df = series_df.selectExpr(
        "slug", "ds", f"if(ds > '{cutoff}', 9 * y, y) AS y"
    )
    assert_same_rows(
        *(evaluation.backtest(df).drop("actual") for df in (altered_df, series_df))
    )
