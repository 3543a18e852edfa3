"""Point lookups for a single product that avoid scanning the history or all models.

Each offer load updates the market prices of its products and the last collection time. A lookup
filters products and models by slug and prices by product id. All three tables have Bloom filters
on those columns.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.operators import outlook
from offerlens.operators.catalog import select_with_product_id
from offerlens.operators.market import OFFER_COLUMNS, get_latest_offers
from offerlens.operators.relational import bloom_prefilter
from offerlens.plans.counters import note_latest, noted_time
from offerlens.sources.schemas import MARKET_PRICES, PRODUCTS, SAVED_MODELS
from offerlens.sources.scratch import materialize
from offerlens.sources.warehouse import Snapshot, Warehouse

_LAST_COLLECTION_KEY = "lookup: last collection"


def refresh(warehouse: Warehouse, offers: DataFrame, load_id: str) -> None:
    """Upsert market prices once per ``load_id``. Late offers never overwrite newer prices."""

    def get_latest_per_product(df: DataFrame) -> DataFrame:
        return get_latest_offers(df, ["product_id"], "id", *OFFER_COLUMNS)

    with warehouse.change() as txn:
        if not txn.begin(f"lookup load {load_id}"):
            return
        prices = materialize(get_latest_per_product(offers.filter("avg_price > 0")))
        if txn.base.has(MARKET_PRICES):
            candidates = bloom_prefilter(
                txn.base.read(MARKET_PRICES), prices.select("product_id")
            )
            existing_prices = candidates.join(prices, "product_id", "semi")
            prices = get_latest_per_product(
                materialize(existing_prices.unionByName(prices))
            )
        txn.upsert(MARKET_PRICES, prices)
        latest_ts = offers.agg(F.max("collected_at")).first()[0]
        note_latest(
            txn,
            _LAST_COLLECTION_KEY,
            latest_ts,
            noted_time(txn.base, _LAST_COLLECTION_KEY),
        )


def lookup(stored: Snapshot, slug: str) -> DataFrame:
    """Return the current price and 30-day forecast for products that match ``slug`` exactly."""
    matches_slug = F.col("slug") == slug
    products = stored.read(PRODUCTS).filter(matches_slug)
    id_bounds = products.agg(F.min("id"), F.max("id")).first()
    prices = stored.read(MARKET_PRICES).filter(F.col("product_id").between(*id_bounds))
    if id_bounds[0] == id_bounds[1]:
        # Bloom filters only apply to equality predicates.
        prices = prices.filter(F.col("product_id") == id_bounds[0])
    return _build_lookup_results(
        stored, products, prices, stored.read(SAVED_MODELS).filter(matches_slug)
    )


def lookup_all(stored: Snapshot) -> DataFrame:
    """Return the :func:`lookup` result for every product."""
    return _build_lookup_results(
        stored, *map(stored.read, (PRODUCTS, MARKET_PRICES, SAVED_MODELS))
    )


def _build_lookup_results(
    stored: Snapshot, products: DataFrame, prices: DataFrame, models: DataFrame
) -> DataFrame:
    as_of = timestamp_ntz_literal(noted_time(stored, _LAST_COLLECTION_KEY))
    status = (
        F.when(F.isnull("last_day"), HTTPStatus.SERVICE_UNAVAILABLE.value)
        .when(F.isnull("avg_price"), HTTPStatus.NOT_FOUND.value)
        .otherwise(HTTPStatus.OK.value)
    )
    is_ok = status == HTTPStatus.OK.value
    return (
        select_with_product_id(products, "slug", "title")
        .join(prices, "product_id", "left")
        .join(outlook.curves_as_of(models, as_of), "slug", "left")
        .withColumn("horizon", F.lit(outlook.DEFAULT_HORIZON))
        .transform(outlook.with_final_price)
        .select(
            "product_id",
            "slug",
            "title",
            F.col("avg_price").alias("current_price"),
            F.col("collected_at").alias("priced_at"),
            as_of.alias("last_collection"),
            status.alias("status"),
            F.when(is_ok, F.col("final_price")).alias("final_price"),
            F.when(is_ok, F.col("change_pct")).alias("change_pct"),
        )
    )
