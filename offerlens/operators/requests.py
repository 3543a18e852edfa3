"""Build responses for a batch of report requests with joins instead of per-request lookups."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import parse_unsigned_int
from offerlens.operators.catalog import select_with_product_id, with_product
from offerlens.operators.curves import MAX_HORIZON_DAYS, filter_valid_models
from offerlens.operators.market import (
    OFFER_COLUMNS,
    get_current_market_prices,
    compare_stores,
)
from offerlens.operators.outlook import DEFAULT_HORIZON, with_final_price
from offerlens.operators.overview import top_anomalies
from offerlens.operators.relational import (
    lookup,
    with_row_number,
    bloom_prefilter,
    top_per_group,
)


class Bounds(NamedTuple):
    """Inclusive range and default value of a numeric argument."""

    lowest: int
    highest: int
    default: int


# Maps each route to the numeric arguments it accepts.
ROUTES: dict[str, dict[str, Bounds]] = {
    "products": {"limit": Bounds(1, 200, 50), "offset": Bounds(0, 999_999_999, 0)},
    "product": {},
    "prices": {"limit": Bounds(1, 500, 50)},
    "compare": {},
    "predict": {"days": Bounds(1, MAX_HORIZON_DAYS, DEFAULT_HORIZON)},
    "anomalies": {"limit": Bounds(1, 200, 50)},
    "stats": {},
}
ROUTES_WITH_SLUG = ("product", "prices", "compare", "predict")

# HTTP status codes.
OK = 200
NOT_FOUND = 404
BAD_ARGUMENT = 422
NO_MODEL = 503

_PRODUCT_DETAILS = [
    "title",
    "category",
    "permalink",
    "thumbnail",
    "created_at",
    "updated_at",
]


def _parse_argument(name: str, bounds: Bounds) -> Column:
    raw_value = F.col(f"{name}_arg")
    return F.when(raw_value.isNull(), bounds.default).otherwise(
        parse_unsigned_int(raw_value)
    )


def _is_valid(route: str) -> Column:
    in_bounds = (
        _parse_argument(name, bounds).between(bounds.lowest, bounds.highest)
        for name, bounds in ROUTES[route].items()
    )
    return reduce(and_, in_bounds, F.col("route") == route)


def valid_requests(
    requests: DataFrame, route: str, *columns: str | Column
) -> DataFrame:
    """Return a route's requests with in-bounds numeric arguments, parsed into named columns."""
    arguments = (
        _parse_argument(name, bounds).alias(name)
        for name, bounds in ROUTES[route].items()
    )
    return requests.filter(_is_valid(route)).select("request_id", *columns, *arguments)


def statuses(
    requests: DataFrame, products: DataFrame, history: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the HTTP status code for each request."""
    offer_flags = history.groupBy("product_id").agg(
        F.lit(True).alias("has_offer"),
        F.bool_or(F.col("avg_price") > 0).alias("has_mean"),
    )
    slug_flags = (
        select_with_product_id(products, "slug", F.lit(True).alias("has_product"))
        .join(offer_flags, "product_id", "left")
        .join(
            filter_valid_models(models).select("slug", F.lit(True).alias("has_model")),
            "slug",
            "full",
        )
    )
    route = F.col("route")

    def is_missing(route_name: str, flag_col: str) -> Column:
        return (route == route_name) & ~F.col(flag_col).eqNullSafe(True)

    status = (
        F.when(~route.isin(*ROUTES), NOT_FOUND)
        .when(~reduce(or_, map(_is_valid, ROUTES)).eqNullSafe(True), BAD_ARGUMENT)
        .when(route.isin(*ROUTES_WITH_SLUG) & F.isnull("slug"), NOT_FOUND)
        .when(is_missing("predict", "has_model"), NO_MODEL)
        .when(is_missing("predict", "has_mean"), NOT_FOUND)
        .when(
            is_missing("product", "has_product") | is_missing("compare", "has_offer"),
            NOT_FOUND,
        )
        .otherwise(OK)
    )
    return requests.join(slug_flags, "slug", "left").select(
        "request_id", route, status.alias("status")
    )


def catalog_order() -> list[Column]:
    """Return the catalog sort order: ``updated_at`` descending with nulls first, then ``slug``."""
    return [F.desc_nulls_first("updated_at"), F.asc("slug")]


def product_lists(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Paginate the catalog, most recently updated first. An empty category matches all products."""
    all_categories = F.lit("")
    route_requests = valid_requests(
        requests, "products", F.coalesce("category", all_categories).alias("scope")
    )
    scopes = F.explode(F.array_distinct(F.array(all_categories, "category")))
    scoped = select_with_product_id(
        products, "slug", "updated_at", scopes.alias("scope")
    )
    positions = with_row_number(scoped, ["scope"], catalog_order(), "position").drop(
        "slug", "updated_at"
    )
    return (
        _places(route_requests)
        .withColumn("position", F.col("offset").cast("bigint") + F.col("place"))
        .join(positions, ["scope", "position"])
        .transform(with_product, products, "slug", *_PRODUCT_DETAILS)
        .select("request_id", "place", "product_id", "slug", *_PRODUCT_DETAILS)
    )


def product_details(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product for each requested slug. Its columns are null if ``found`` is false."""
    found = F.isnotnull("product_id").alias("found")
    return (
        valid_requests(requests, "product", "slug")
        .join(
            select_with_product_id(products, "slug", *_PRODUCT_DETAILS), "slug", "left"
        )
        .select("request_id", "slug", found, "product_id", *_PRODUCT_DETAILS)
    )


def cheapest_offers(
    requests: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the cheapest offers for each request, ranking each product's offers only once."""
    route_requests = valid_requests(requests, "prices", "slug")
    offers = _prefilter_offers(route_requests, history, products)
    max_limit = ROUTES["prices"]["limit"].highest
    ranked = top_per_group(
        offers, "product_id", ["price", "id"], max_limit, row_id="id"
    )
    return (
        _places(_with_product_id(route_requests, products))
        .join(ranked, ["product_id", "place"])
        .select("request_id", "place", F.col("id").alias("history_id"), *OFFER_COLUMNS)
    )


def comparisons(
    requests: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the store comparison for each request whose product has offers."""
    route_requests = valid_requests(requests, "compare", "slug")
    comparison = compare_stores(
        _prefilter_offers(route_requests, history, products), products
    )
    return route_requests.join(comparison, "slug").select(
        "request_id", *comparison.columns
    )


def predictions(
    requests: DataFrame, history: DataFrame, products: DataFrame, curves: DataFrame
) -> DataFrame:
    """Return a forecast at each request's horizon, if its product has a market price and curve."""
    route_requests = valid_requests(requests, "predict", "slug").withColumnRenamed(
        "days", "horizon"
    )
    prices = get_current_market_prices(
        _prefilter_offers(route_requests, history, products), products
    )
    return with_final_price(
        lookup(route_requests, prices.join(curves, "slug"), "slug")
    ).select(
        "request_id",
        "slug",
        "horizon",
        F.col("avg_price").alias("current_price"),
        "milestone_days",
        "final_price",
        "change_pct",
        "basis",
        "trend",
    )


def anomaly_lists(
    requests: DataFrame, anomalies: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the most discounted anomalies, up to each request's limit (at most 200 rows)."""
    ranked = top_anomalies(anomalies, products, ROUTES["anomalies"]["limit"].highest)
    requested_ranks = _places(valid_requests(requests, "anomalies"))
    return requested_ranks.join(F.broadcast(ranked), "place").select(
        "request_id", *ranked.columns
    )


def stats_answers(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the single row of overall statistics for each stats request."""
    return (
        valid_requests(requests, "stats")
        .withColumn("stats", stats.select(F.struct("*")).scalar())
        .select("request_id", "stats.*")
    )


def _places(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per result rank, so results can be found by an equi-join.

    Spark estimates the exploded rows to be no larger than the requests and would collect them on
    the driver to broadcast, although there are up to 500 times as many. The hint forces a
    sort-merge join instead.
    """
    return requests.withColumn("place", F.explode(F.sequence(F.lit(1), "limit"))).hint(
        "merge"
    )


def _with_product_id(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` to requests, dropping those with an unknown slug.

    Uses a sort-merge join because slugs take far more space in memory than on disk.
    """
    return requests.join(select_with_product_id(products, "slug").hint("merge"), "slug")


def _prefilter_offers(
    requests: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all offers of the requested products, plus any Bloom filter false positives."""
    requested_products = _with_product_id(requests.select("slug").distinct(), products)
    return bloom_prefilter(history, requested_products.select("product_id"))
