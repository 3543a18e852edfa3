"""Queries for daily price series, forecast models and buy-or-wait recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import curves, evaluation, market, outlook, requests, series
from offerlens.plans import collector, models
from offerlens.sources.folder import TableFolder, read_tables
from offerlens.sources.schemas import (
    API_REQUESTS,
    FORECASTS,
    PRICE_HISTORY,
    PRODUCTS,
    SAVED_MODELS,
)
from offerlens.sources.warehouse import create_scratch_warehouse


def _load_market_and_curves(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history, products, saved_models = read_tables(
        spark, data_dir, PRICE_HISTORY, PRODUCTS, SAVED_MODELS
    )
    current_prices = market.get_current_market_prices(history, products)
    return current_prices, outlook.curves_as_of(
        saved_models, market.last_collection(history)
    )


def daily_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily mean market price, the training series for its forecast model."""
    return series.daily_series(*read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS))


def trainable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products with enough days of prices to fit a model, and to fit weekly seasonality."""
    return series.trainable_products(
        *read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trainable products with no model and products with an outdated one, per category."""
    tables = read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS, SAVED_MODELS)
    return evaluation.model_coverage(*tables)


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forecast model for each trainable product, and return its parameters."""
    warehouse = create_scratch_warehouse(
        TableFolder(spark, data_dir), PRICE_HISTORY, PRODUCTS
    )
    with warehouse.change() as txn:
        fitted_models = models.train_curves(txn).curves
    change_count = F.array_size("slope_changes").alias("change_count")
    param_columns = [name for name in SAVED_MODELS.columns if name != "slug"]
    return fitted_models.select("slug", "day_count", change_count, *param_columns)


def price_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, then write 90-day forecasts with an 80% prediction interval."""
    warehouse = create_scratch_warehouse(
        TableFolder(spark, data_dir), PRICE_HISTORY, PRODUCTS
    )
    with warehouse.change() as txn:
        models.write_forecasts(txn, models.train_curves(txn).curves)
    return txn.result.read(FORECASTS)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with actual prices, holding out the last 14 days from training."""
    return evaluation.backtest(daily_price_series(spark, data_dir))


def saved_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of daily forecasts from each valid saved model."""
    (saved_models,) = read_tables(spark, data_dir, SAVED_MODELS)
    forecasts = curves.forecast_daily(saved_models, curves.MAX_HORIZON_DAYS)
    return forecasts.select("slug", "step", "ds", "yhat")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90-day forecasts from saved models, with intervals for trend uncertainty and noise."""
    (saved_models,) = read_tables(spark, data_dir, SAVED_MODELS)
    forecasts = curves.forecast_daily(saved_models, curves.FORECAST_DAYS)
    return curves.with_interval(forecasts).select(*FORECASTS.columns)


def forecast_error_on_new_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved models' forecast error against prices from newly captured pages."""
    folder = TableFolder(spark, data_dir)
    return evaluation.evaluate_forecasts_on_pages(
        collector.validate_pages(folder), folder.read(SAVED_MODELS)
    )


def forecast_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast price, interval and change 7, 14, 30, 60 and 90 days ahead."""
    return outlook.milestones(*_load_market_and_curves(spark, data_dir))


def price_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 30-day forecast with milestones and a buy-or-wait recommendation."""
    return outlook.build_prediction_report(*_load_market_and_curves(spark, data_dir))


def prediction_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for each prediction request at its requested horizon."""
    api_requests, history, products, saved_models = read_tables(
        spark, data_dir, API_REQUESTS, PRICE_HISTORY, PRODUCTS, SAVED_MODELS
    )
    current_models = outlook.curves_as_of(saved_models, market.last_collection(history))
    return requests.predictions(api_requests, history, products, current_models)


def price_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-sentence trend summary used in alerts, for each product that has one."""
    insights = outlook.with_insight(*_load_market_and_curves(spark, data_dir))
    return insights.filter("ds IS NOT NULL").select(
        "slug", "ds", "change_pct", "insight"
    )


def category_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count falling and rising price forecasts and buy-now deals per category."""
    history, products = read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    return outlook.build_category_outlook(
        products,
        *_load_market_and_curves(spark, data_dir),
        market.get_best_offers(history),
    )
