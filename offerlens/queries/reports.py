"""Reports on stored market data and responses to queued API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import market, overview, requests
from offerlens.operators.catalog import select_with_product_id
from offerlens.sources.folder import read_tables
from offerlens.sources.schemas import (
    ANOMALIES,
    API_REQUESTS,
    CORE_TABLES,
    PRICE_HISTORY,
    PRODUCTS,
    SAVED_MODELS,
)


def store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer per product and store, with its difference from the market mean."""
    return market.compare_stores(*read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS))


def current_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest valid market statistics, the baseline for forecast changes."""
    return market.get_current_market_prices(
        *read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    )


def best_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offer in each product's latest crawl; flag those >3% below the mean."""
    history, products = read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    product_lookup = select_with_product_id(products, "slug", "category")
    return product_lookup.join(market.get_best_offers(history), "product_id")


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each store is cheapest and its gap to the market mean, per category."""
    return market.build_store_scorecard(
        *read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS, ANOMALIES)
    )


def anomalies_still_on_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored anomaly is still available at its recorded price."""
    return market.check_anomaly_availability(
        *read_tables(spark, data_dir, ANOMALIES, PRICE_HISTORY)
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 stored anomalies furthest below the market mean, with product links."""
    limit = requests.ROUTES["anomalies"]["limit"].default
    return overview.top_anomalies(
        *read_tables(spark, data_dir, ANOMALIES, PRODUCTS), limit
    )


def system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, offer and anomaly counts and the latest collection timestamp."""
    return overview.system_stats(*read_tables(spark, data_dir, *CORE_TABLES))


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 09:00 summary metrics for each day of the price history."""
    return overview.summary_backfill(*read_tables(spark, data_dir, *CORE_TABLES))


def discount_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's weekly share of offers by discount tier (deep, strong, mild, none)."""
    return overview.discount_tier_mix(
        *read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and store counts per category, daily and over the trailing week."""
    return overview.daily_coverage(
        *read_tables(spark, data_dir, PRICE_HISTORY, PRODUCTS)
    )


def request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each API request and return its HTTP status code."""
    return requests.statuses(
        *read_tables(
            spark, data_dir, API_REQUESTS, PRODUCTS, PRICE_HISTORY, SAVED_MODELS
        )
    )


def product_list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of the product list, most recently updated first."""
    return requests.product_lists(*read_tables(spark, data_dir, API_REQUESTS, PRODUCTS))


def product_detail_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product for each requested slug and flag whether it was found."""
    return requests.product_details(
        *read_tables(spark, data_dir, API_REQUESTS, PRODUCTS)
    )


def product_price_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested product's all-time cheapest offers, up to the request's limit."""
    return requests.cheapest_offers(
        *read_tables(spark, data_dir, API_REQUESTS, PRICE_HISTORY, PRODUCTS)
    )


def comparison_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store comparison for each requested product."""
    return requests.comparisons(
        *read_tables(spark, data_dir, API_REQUESTS, PRICE_HISTORY, PRODUCTS)
    )


def anomaly_list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies with the largest discounts for each request, up to its limit."""
    return requests.anomaly_lists(
        *read_tables(spark, data_dir, API_REQUESTS, ANOMALIES, PRODUCTS)
    )


def stats_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system statistics for each stats request."""
    (api_requests,) = read_tables(spark, data_dir, API_REQUESTS)
    return requests.stats_answers(api_requests, system_stats(spark, data_dir))
