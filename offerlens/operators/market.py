"""Current market state: the latest offers per product and store, and their price changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.literals import timestamp_ntz_literal
from offerlens.functions.money import (
    discount_pct,
    exact_diff_pct,
    is_deal,
    percent_change,
    round_fixed_point,
)
from offerlens.operators.catalog import select_with_product_id, with_product
from offerlens.operators.relational import lookup, bloom_prefilter
from offerlens.sources.schemas import MARKET_STATS
from offerlens.sources.scratch import materialize

# A store's price is stale once it is this much older than the last collection.
STALE_AFTER = timedelta(hours=24)

OFFER_COLUMNS = ["store_name", "price", *MARKET_STATS, "collected_at"]
PRODUCT_STORE_KEY = ["product_id", "store_name"]


def store_key() -> Column:
    """Return the null-safe join key ``store``, which treats a null name as a distinct store."""
    return F.struct("store_name").alias("store")


def offer_key() -> Column:
    """Return the null-safe join key ``offer``, composed of product, store and price."""
    return F.struct(*PRODUCT_STORE_KEY, "price").alias("offer")


def last_collection(history: DataFrame) -> Column:
    """Return the latest offer timestamp as a scalar subquery. Reports use it as the current time."""
    return history.agg(F.max("collected_at")).scalar()


def resolve_as_of_time(as_of: datetime | None, history: DataFrame) -> Column:
    """Return ``as_of`` as a column, defaulting to the latest offer timestamp."""
    return last_collection(history) if as_of is None else timestamp_ntz_literal(as_of)


def get_latest_offers(
    history: DataFrame, group_cols: Sequence[str], *columns: str | Column
) -> DataFrame:
    """Select ``columns`` from each group's latest offer, aggregating map-side before the shuffle.

    A null timestamp sorts as latest. Ties are broken by lowest price, then lowest id.

    Comparing full rows requires a sort, so batch input is first Bloom-filtered during the scan to
    approximately the offers at each group's latest timestamp, found with a hash aggregate.
    """
    if not history.isStreaming:
        latest_ts = F.when(
            F.count("collected_at") == F.count("*"), F.max("collected_at")
        )
        history = bloom_prefilter(
            history, history.groupBy(*group_cols).agg(latest_ts.alias("collected_at"))
        )
    recency = F.struct(
        F.isnull("collected_at"),
        "collected_at",
        F.negative("price"),
        F.bitwise_not("id"),
    )
    latest = history.groupBy(*group_cols).agg(
        F.max_by(F.struct(*columns), recency).alias("newest")
    )
    return latest.select(*group_cols, "newest.*")


def latest_store_offers(history: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest ``price``, its ``diff_pct`` and extra ``columns`` per product and store."""
    latest = get_latest_offers(
        history, PRODUCT_STORE_KEY, "price", "avg_price", *columns
    )
    return latest.withColumn("diff_pct", exact_diff_pct())


def compare_stores(history: DataFrame, products: DataFrame) -> DataFrame:
    """List each product's latest offers by store name, taking market statistics from the first."""
    store_offers = latest_store_offers(
        history, "min_price", "max_price", "num_stores", "collected_at"
    )
    entry = F.struct(*OFFER_COLUMNS, "diff_pct").alias("entry")
    sorted_offers = F.sort_array(
        F.collect_list(F.struct(F.isnull("store_name"), entry))
    )
    per_product = store_offers.groupBy("product_id").agg(
        sorted_offers["entry"].alias("offers")
    )
    first_offer = F.col("offers")[0]
    return with_product(per_product, products, "slug", "title").select(
        "slug",
        "title",
        F.array_size("offers").alias("store_count"),
        *(
            first_offer[name].alias(name)
            for name in ("avg_price", "min_price", "max_price")
        ),
        "offers",
    )


def get_current_market_prices(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's latest market statistics with a positive average price."""
    columns = [*MARKET_STATS, "collected_at"]
    latest = get_latest_offers(
        history.filter("avg_price > 0"), ["product_id"], *columns
    )
    enriched = with_product(latest, products, "slug", "title")
    return enriched.select("product_id", "slug", "title", *columns)


def get_best_offers(history: DataFrame) -> DataFrame:
    """Return the cheapest offer from each product's latest collection, with an ``is_deal`` flag."""
    columns = ["store_name", "price", "avg_price", "num_stores", "collected_at"]
    latest = get_latest_offers(
        history, ["product_id"], F.col("id").alias("history_id"), *columns
    )
    return latest.withColumns(
        {"diff_pct": round_fixed_point(discount_pct(), 1), "is_deal": is_deal()}
    )


def build_store_scorecard(
    history: DataFrame, products: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Compute product, lowest-price and anomaly counts and mean ``diff_pct`` per category and store."""
    store_offers = materialize(latest_store_offers(history))
    min_prices = store_offers.groupBy("product_id").agg(F.min("price").alias("lowest"))
    scores = (
        lookup(
            store_offers, with_product(min_prices, products, "category"), "product_id"
        )
        .groupBy("category", store_key())
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("price") == F.col("lowest")).alias("cheapest_count"),
            F.avg(F.col("diff_pct").cast("double")).alias("mean_diff_pct"),
        )
    )
    anomaly_counts = (
        with_product(anomalies, products, "category")
        .groupBy("category", store_key())
        .count()
    )
    return scores.join(anomaly_counts, ["category", "store"], "left").select(
        "category",
        "store.store_name",
        "product_count",
        "cheapest_count",
        "mean_diff_pct",
        F.zeroifnull("count").alias("anomaly_count"),
    )


def check_anomaly_availability(anomalies: DataFrame, history: DataFrame) -> DataFrame:
    """Label anomalies unknown, stale, raised or available by the store's latest timestamped price."""
    valid_anomalies = anomalies.filter("product_id IS NOT NULL AND price IS NOT NULL")
    latest = get_latest_offers(
        bloom_prefilter(
            history.filter("collected_at IS NOT NULL"),
            valid_anomalies.select(PRODUCT_STORE_KEY),
        ),
        PRODUCT_STORE_KEY,
        F.col("price").alias("latest_price"),
        F.col("collected_at").alias("latest_at"),
    ).select("product_id", store_key(), "latest_price", "latest_at")
    state = (
        F.when(F.isnull("latest_at"), "unknown")
        .when(F.col("latest_at") <= last_collection(history) - STALE_AFTER, "stale")
        .when(F.col("latest_price") > F.col("price"), "raised")
        .otherwise("available")
    )
    return lookup(
        valid_anomalies.select("*", store_key()),
        latest,
        ["product_id", "store"],
        "left",
    ).select(
        F.col("id").alias("anomaly_id"),
        *PRODUCT_STORE_KEY,
        "price",
        "latest_price",
        "latest_at",
        state.alias("state"),
    )


def detect_price_changes(
    offers: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return newly collected offers whose previous price at that store is different or missing."""
    round_window = Window.partitionBy("slug", "store_name").orderBy("round_ts")
    round_prices = materialize(
        offers.groupBy("slug", "store_name", F.col("collected_at").alias("round_ts"))
        .agg(F.min("price").alias("price"))
        .withColumn("last_price", F.lag("price").over(round_window))
    )
    stored_prices = _get_previous_prices(
        round_prices.filter("last_price IS NULL"), history, products
    )
    price = F.col("price")
    previous = F.col("previous_price")
    direction = (
        F.when(previous.isNull(), "first")
        .when(price < previous, "down")
        .otherwise("up")
    )
    return (
        round_prices.join(stored_prices, ["slug", "store_name"], "left")
        .withColumn("previous_price", F.coalesce("last_price", "stored_price"))
        .filter(~price.eqNullSafe(previous))
        .withColumn("direction", direction)
        .withColumn(
            "change_pct",
            F.when(previous > 0, percent_change("price", "previous_price")),
        )
        .drop("last_price", "stored_price")
    )


def _get_previous_prices(
    first_rounds: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the latest stored price before ``round_ts`` for each slug and store.

    History older than the earliest round is reduced to one row per product and store before
    the join; only history that overlaps the rounds keeps one row per timestamp.
    """
    product_ids = select_with_product_id(
        products.join(first_rounds.select("slug").distinct(), "slug")
    )
    collected_at = F.col("collected_at")
    min_round_ts = first_rounds.agg(F.min("round_ts")).scalar()
    filtered_history = bloom_prefilter(
        history.filter(collected_at.isNotNull()), product_ids
    )
    candidates = get_latest_offers(
        filtered_history.withColumn(
            "overlap", F.when(collected_at >= min_round_ts, collected_at)
        ),
        [*PRODUCT_STORE_KEY, "overlap"],
        F.col("price").alias("stored_price"),
        "collected_at",
    )
    return (
        with_product(candidates, products, "slug")
        .join(first_rounds, ["slug", "store_name"])
        .filter("collected_at < round_ts")
        .groupBy("slug", "store_name")
        .agg(F.max_by("stored_price", collected_at).alias("stored_price"))
    )
