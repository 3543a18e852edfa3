"""Fit a price curve per product and compute forecasts and intervals with column expressions.

Time ``t`` is scaled from 0 on a curve's first day to 1 on its last. The curve's value is a
piecewise linear trend plus optional weekly seasonality, scaled by ``y_scale``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import batched
from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import uncertainty
from offerlens.functions.literals import matrix_literal
from offerlens.functions.trend import MIN_DAYS, WEEKDAY_WAVES, PriceSeries, fit_curves
from offerlens.operators.batches import expand_column
from offerlens.operators.relational import repartition_if_small, target_partition_count

MAX_HORIZON_DAYS = 365
FORECAST_DAYS = 90

_WEEKLY_WEIGHTS = WEEKDAY_WAVES.shape[1]
_SERIES_PER_SOLVE = 1024
_CURVE_SCHEMA = pa.schema(
    [
        ("y_scale", pa.float64()),
        ("intercept", pa.float64()),
        ("slope", pa.float64()),
        (
            "slope_changes",
            pa.list_(pa.struct({"start_t": pa.float64(), "delta": pa.float64()})),
        ),
        ("weekly", pa.list_(pa.float64())),
        ("noise", pa.float64()),
        ("error", pa.string()),
    ]
)


def fit_price_models(series: DataFrame) -> DataFrame:
    """Fit a curve for each slug with enough days of data, recording fit failures in ``error``.

    The input has one value per product per calendar day, regardless of the number of offers.
    """
    point = F.struct(F.unix_date("ds").alias("day"), "y")
    series_by_slug = (
        series.repartition(target_partition_count(series), "slug")
        .groupBy("slug")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            F.sort_array(F.collect_list(point)).alias("points"),
        )
        .filter(F.col("day_count") >= MIN_DAYS)
    )
    return expand_column(series_by_slug, "points", _fit_in_batches, _CURVE_SCHEMA)


def _fit_in_batches(points: pa.ListArray) -> list[dict[str, object]]:
    end_offsets = points.value_lengths().to_numpy().cumsum()
    days, prices = (
        np.split(field.to_numpy(), end_offsets)[:-1]
        for field in points.flatten().flatten()
    )
    batches = batched(map(PriceSeries, days, prices), _SERIES_PER_SOLVE)
    return [curve for batch in batches for curve in fit_curves(batch)]


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Return models that have complete, finite parameters and span at least one day."""
    params = F.concat(
        F.array("y_scale", "intercept", "slope", "noise"),
        "weekly",
        "slope_changes.start_t",
        "slope_changes.delta",
    )
    # A null parameter makes arrays_overlap return null, which also filters out the model.
    all_finite = ~F.arrays_overlap(params, F.lit([inf, -inf, nan]))
    has_valid_seasonality = F.array_size("weekly").isin(0, _WEEKLY_WEIGHTS)
    return models.filter((_span_days() > 0) & has_valid_seasonality & all_finite)


def prepare_models(models: DataFrame) -> DataFrame:
    """Precompute terms for valid models so each daily forecast needs a few lookups and no loop.

    Changepoints up to the last training day are merged into the intercept and slope. Later ones,
    which fitting never produces, are summed for each day of the maximum horizon. The changepoint
    count and mean magnitude are kept for prediction intervals.
    """

    def sum_past_changes(term: Callable[[Column], Column]) -> Column:
        return _sum_over_changes(
            lambda change: F.when(change.start_t <= 1, term(change)).otherwise(0.0)
        )

    def sum_future_changes(step: Column) -> Column:
        def compute_adjustment(change: Column) -> Column:
            elapsed = F.greatest(_scaled_time(step) - change.start_t, F.lit(0.0))
            return F.when(change.start_t > 1, change.delta * elapsed).otherwise(0.0)

        return _sum_over_changes(compute_adjustment)

    has_future_changes = F.array_max("slope_changes.start_t") > 1
    all_steps = F.sequence(F.lit(1), F.lit(MAX_HORIZON_DAYS))
    change_count = F.array_size("slope_changes")
    abs_delta_sum = _sum_over_changes(lambda change: F.abs(change.delta))
    precomputed = {
        "intercept": F.col("intercept")
        - sum_past_changes(lambda change: change.delta * change.start_t),
        "slope": F.col("slope") + sum_past_changes(lambda change: change.delta),
        "later_bends": F.when(
            has_future_changes, F.transform(all_steps, sum_future_changes)
        ),
        "change_rate": change_count,
        "change_size": F.zeroifnull(F.try_divide(abs_delta_sum, change_count)),
    }
    return filter_valid_models(models).withColumns(precomputed).drop("slope_changes")


def _span_days() -> Column:
    return F.datediff("last_day", "first_day")


def _scaled_time(step: Column) -> Column:
    span = _span_days()
    return (span + step) / span


def _sum_over_changes(term: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        "slope_changes", F.lit(0.0), lambda acc, change: acc + term(change)
    )


def with_forecast(days: DataFrame) -> DataFrame:
    """Add ``ds`` and ``yhat`` to prepared models with a ``step`` column (days after ``last_day``)."""
    step, weekly = F.col("step"), F.col("weekly")
    day = F.date_add("last_day", step)
    trend = F.col("intercept") + F.col("slope") * _scaled_time(step)
    adjustment = F.zeroifnull(F.get("later_bends", step - 1))
    fourier_terms = matrix_literal(WEEKDAY_WAVES)[F.pmod(F.unix_date(day), 7)]
    seasonality = F.zeroifnull(
        sum(F.get(weekly, i) * fourier_terms[i] for i in range(_WEEKLY_WEIGHTS))
    )
    return days.withColumns(
        {"ds": day, "yhat": F.col("y_scale") * (trend + adjustment + seasonality)}
    )


def with_interval(forecasts: DataFrame) -> DataFrame:
    """Add ``yhat_lower`` and ``yhat_upper``, the 10th and 90th percentiles of the forecast price."""
    scaled_horizon = F.col("step") / _span_days()
    noise = F.abs("noise")
    expected_changes = F.col("change_rate") * scaled_horizon
    deviation = noise + F.col("change_size") * scaled_horizon * F.sqrt(
        expected_changes * 2 / 3
    )
    noise_fraction = F.coalesce(F.try_divide(noise, deviation), F.lit(1.0))
    half_width = uncertainty.interpolate_half_width(
        F.col("table_row"), F.col("table_column")
    )
    yhat, width = F.col("yhat"), F.col("width")
    return (
        forecasts.withColumn("table_row", uncertainty.table_row(expected_changes))
        .withColumn("table_column", uncertainty.table_column(noise_fraction))
        .withColumn("width", F.abs("y_scale") * deviation * half_width)
        .withColumns({"yhat_lower": yhat - width, "yhat_upper": yhat + width})
        .drop("table_row", "table_column", "width")
    )


def forecast_daily(models: DataFrame, days: int) -> DataFrame:
    """Forecast daily prices for ``days`` days after each valid model's last training day."""
    if not 1 <= days <= MAX_HORIZON_DAYS:
        raise ValueError(f"a forecast covers between 1 and {MAX_HORIZON_DAYS} days")
    steps = F.explode(F.sequence(F.lit(1), F.lit(days)))
    return with_forecast(
        prepare_models(repartition_if_small(models, "slug")).withColumn("step", steps)
    )


def join_forecasts(observed: DataFrame, models: DataFrame) -> DataFrame:
    """Join models on ``slug`` and add forecasts, keeping rows whose ``ds`` is after ``last_day``."""
    days = observed.join(prepare_models(models), "slug").withColumn(
        "step", F.datediff("ds", "last_day")
    )
    return with_forecast(days.filter("step >= 1"))
