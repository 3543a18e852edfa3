"""Compare forecasts with current market prices to derive milestones, trends and buying advice.

The horizon starts at a model's last day, but only days after today are usable. A stale model
therefore has fewer *future days*, and future day ``d`` is step ``stale_days + d`` of its curve.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import (
    format_fixed_point,
    percent_change,
    round_fixed_point,
)
from offerlens.operators.catalog import select_with_product_id
from offerlens.operators.curves import prepare_models, with_forecast, with_interval
from offerlens.operators.quantiles import exact_quantile
from offerlens.sources.schemas import MARKET_STATS
from offerlens.sources.scratch import materialize

MILESTONES = (7, 14, 30, 60, 90)
DEFAULT_HORIZON = 30
MIN_INSIGHT_DAYS = 7
STABLE_THRESHOLD_PCT = 5

# Trend labels used in reports.
FALLING = "queda"
STABLE = "estavel"
RISING = "alta"

# Report advice per trend, formatted with the absolute change and the horizon.
ADVICE_TEMPLATES = {
    FALLING: "Esperar — preco deve cair %1$s%% em %2$s dias",
    RISING: "Comprar agora — preco deve subir %1$s%% em %2$s dias",
    STABLE: "Preco deve se manter estavel nos proximos %2$s dias",
}
# Alert text per trend, formatted with the signed change and the horizon.
INSIGHT_TEMPLATES = {
    FALLING: "📉 Tendencia de queda: %1$s%% em %2$s dias. Espere pra comprar.",
    RISING: "📈 Tendencia de alta: +%1$s%% em %2$s dias. Compre agora!",
    STABLE: "➡️ Preco estavel nos proximos %2$s dias (%1$s%%)",
}


def curves_as_of(models: DataFrame, as_of: Column) -> DataFrame:
    """Prepare models and add ``stale_days``, which is null (no future days) if ``as_of`` is null."""
    stale_days = F.col("stale_days")
    return (
        prepare_models(models)
        .withColumn("stale_days", F.datediff(as_of.cast("date"), "last_day"))
        .withColumn("stale_days", F.when(stale_days < 0, 0).otherwise(stale_days))
    )


def milestones(
    market: DataFrame, curves: DataFrame, horizon: int = MILESTONES[-1]
) -> DataFrame:
    """Forecast the price, interval and change from market at each milestone within the horizon."""
    return (
        _explode_milestones(_join_prices_with_curves(market, curves, horizon))
        .filter("day_no IS NOT NULL")
        .withColumnRenamed("avg_price", "current_price")
        .select(
            "slug",
            "day_no",
            "ds",
            "current_price",
            "price",
            "low",
            "high",
            "change_pct",
        )
    )


def with_final_price(priced_curves: DataFrame) -> DataFrame:
    """Add the final price, change and trend to rows with a curve, ``avg_price`` and ``horizon``.

    ``basis`` records the price source: the horizon's last day if the model is up to date,
    otherwise the last milestone within the horizon, falling back to the current price.
    """
    stale_days = F.col("stale_days")
    is_current = stale_days == 0
    last_milestone = stale_days + F.array_max("milestone_days")
    basis = (
        F.when(is_current, "horizon")
        .when(F.isnull("step"), "current")
        .otherwise("milestone")
    )
    return (
        priced_curves.withColumn("milestone_days", _milestone_days())
        .withColumn(
            "step", F.when(is_current, F.col("horizon")).otherwise(last_milestone)
        )
        .transform(with_forecast)
        .withColumn(
            "final_price", F.coalesce(round_fixed_point("yhat", 2), "avg_price")
        )
        .withColumn("change_pct", _pct_change_from_market("final_price", 2))
        .withColumns({"basis": basis, "trend": _classify_trend()})
        .drop("step", "ds", "yhat")
    )


def build_prediction_report(
    market: DataFrame, curves: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Report final price, trend, advice and milestones per product with a market price and curve."""
    abs_change_text = F.call_function(
        "format_number", F.abs("change_pct"), F.lit("0.0#")
    )
    advice = _format_trend_message(ADVICE_TEMPLATES, abs_change_text, horizon).alias(
        "advice"
    )
    header = F.struct(
        "slug", "title", *MARKET_STATS, "final_price", "change_pct", "trend", advice
    )
    milestone = F.struct("day_no", "ds", "price", "low", "high", "change_pct")
    valid_milestones = F.collect_list(F.when(F.isnotnull("day_no"), milestone))
    return (
        with_final_price(_join_prices_with_curves(market, curves, horizon))
        .withColumn("header", header)
        .transform(_explode_milestones)
        .groupBy("slug", "header")
        .agg(F.sort_array(valid_milestones).alias("milestones"))
        .select("header.*", "milestones")
    )


def with_insight(df: DataFrame, curves: DataFrame) -> DataFrame:
    """Join forecasts on ``slug`` and add a one-sentence ``insight`` relative to ``avg_price``.

    ``insight`` and ``change_pct`` are null if ``avg_price`` is 0 or the curve is missing or too stale.
    """
    horizon_forecasts = (
        curves.filter(F.col("stale_days") <= DEFAULT_HORIZON - MIN_INSIGHT_DAYS)
        .withColumn("step", F.lit(DEFAULT_HORIZON))
        .transform(with_forecast)
        .select("slug", "ds", "yhat")
    )
    insight = _format_trend_message(
        INSIGHT_TEMPLATES, format_fixed_point("change_pct", 1), DEFAULT_HORIZON
    )
    return (
        df.join(horizon_forecasts, "slug", "left")
        .withColumn("change_pct", _pct_change_from_market("yhat", 1))
        .withColumn("insight", F.when(F.isnotnull("change_pct"), insight))
        .drop("yhat")
    )


def build_category_outlook(
    products: DataFrame, market: DataFrame, curves: DataFrame, best_offers: DataFrame
) -> DataFrame:
    """Compute product counts by trend, median change, and deal and buy-now counts per category."""
    final_prices = with_final_price(
        _join_prices_with_curves(market, curves, DEFAULT_HORIZON)
    )
    forecasts = final_prices.filter("basis != 'current'").select(
        "product_id", "trend", "change_pct"
    )
    product_outlooks = materialize(
        select_with_product_id(products, "category")
        .join(forecasts, "product_id", "left")
        .join(best_offers.select("product_id", "is_deal"), "product_id", "left")
    )
    trend, is_deal = F.col("trend"), F.col("is_deal")
    counts = product_outlooks.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.count_if(trend == FALLING).alias("falling"),
        F.count_if(trend == STABLE).alias("stable"),
        F.count_if(trend == RISING).alias("rising"),
        F.count_if(trend.isNull()).alias("no_forecast"),
        F.count_if(is_deal).alias("deal_count"),
        F.count_if(is_deal & (trend == RISING)).alias("buy_now"),
    )
    medians = exact_quantile(
        product_outlooks, "category", "change_pct", 0.5, "median_change_pct"
    )
    trend_cols = ["falling", "stable", "rising", "no_forecast"]
    return counts.join(medians, "category", "left").select(
        "category",
        "product_count",
        *trend_cols,
        "median_change_pct",
        "deal_count",
        "buy_now",
    )


def _join_prices_with_curves(
    market: DataFrame, curves: DataFrame, horizon: int
) -> DataFrame:
    return market.withColumn("horizon", F.lit(horizon)).join(curves, "slug")


def _milestone_days() -> Column:
    future_days = F.col("horizon") - F.col("stale_days")
    return F.filter(F.lit(list(MILESTONES)), lambda day_no: day_no <= future_days)


def _explode_milestones(priced_curves: DataFrame) -> DataFrame:
    """Explode to one row per product and milestone, with a null ``day_no`` if none is in range."""
    price_cols = {"price": "yhat", "low": "yhat_lower", "high": "yhat_upper"}
    return (
        priced_curves.withColumn("day_no", F.explode_outer(_milestone_days()))
        .withColumn("step", F.col("stale_days") + F.col("day_no"))
        .transform(with_forecast)
        .transform(with_interval)
        .withColumns(
            {name: round_fixed_point(source, 2) for name, source in price_cols.items()}
        )
        .withColumn("change_pct", _pct_change_from_market("price", 2))
    )


def _pct_change_from_market(price_col: str, digits: int) -> Column:
    return round_fixed_point(percent_change(price_col, "avg_price"), digits)


def _classify_trend() -> Column:
    change = F.col("change_pct")
    return (
        F.when(change < -STABLE_THRESHOLD_PCT, FALLING)
        .when(change > STABLE_THRESHOLD_PCT, RISING)
        .otherwise(STABLE)
    )


def _format_trend_message(
    templates: Mapping[str, str], change_text: Column, horizon: int
) -> Column:
    template_map = F.map_from_arrays(F.lit([*templates]), F.lit([*templates.values()]))
    return F.printf(template_map[_classify_trend()], change_text, F.lit(horizon))
