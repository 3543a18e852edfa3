"""Extract offers and market statistics from captured product pages, and validate each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.money import extract_first_price, format_fixed_point
from offerlens.functions.text import null_if_empty, trimmed
from offerlens.operators.listings import LINK_KEY, is_organic
from offerlens.operators.parsing import parse_listings, parse_products
from offerlens.operators.relational import bloom_prefilter, repartition_if_small
from offerlens.settings import DEFAULT_SITE, Site
from offerlens.sources.schemas import MARKET_STATS, MONEY, MONEY_SUM, TEXT_LIMITS

UNKNOWN_STORE = "Desconhecida"
ACCEPTED = "accepted"
UNLISTED = "unlisted"


def is_accepted() -> Column:
    """Return whether a capture passed all validation checks."""
    return F.col("verdict") == ACCEPTED


def parse_captures(product_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per capture with its fields, ``cards``, distinct ``offers`` and price stats.

    ``overflows`` flags captures with a card price too large to store. Duplicate deliveries of a
    capture are identical, so deduplication keeps an arbitrary one. Columns not selected downstream
    are pruned, so they are neither computed nor shuffled.
    """
    slug = F.regexp_extract("url", site.slug_pattern, 1)
    valid_cards = F.filter("cards", _is_ok)
    deliveries = (
        parse_products(repartition_if_small(product_pages), site)
        .select(
            "capture_id",
            *LINK_KEY,
            "fetched",
            null_if_empty(F.substring(slug, 1, TEXT_LIMITS["slug"])).alias("slug"),
            trimmed("heading").alias("title"),
            F.coalesce("picture", F.lit("")).alias("thumbnail"),
            F.transform(F.transform("cards", _parse_card), _validate_card_price).alias(
                "cards"
            ),
        )
        .select(
            "*",
            F.array_distinct(F.transform(valid_cards, _without_state)).alias("offers"),
            F.array_contains("cards.state", "too_large").alias("overflows"),
        )
    )
    agg_exprs = (
        F.first(name).alias(name) for name in deliveries.columns if name != "capture_id"
    )
    captures = deliveries.groupBy("capture_id").agg(
        *agg_exprs, F.count("*").alias("deliveries")
    )
    return captures.withColumns(_price_stats(F.col("offers.price")))


def _parse_card(raw: Column) -> Column:
    store = F.coalesce(null_if_empty(raw["logo"]), F.lit(UNKNOWN_STORE))
    return F.struct(
        F.substring(store, 1, TEXT_LIMITS["store_name"]).alias("store_name"),
        extract_first_price(raw["text"]).alias("amount"),
    )


def _validate_card_price(card: Column) -> Column:
    has_amount = card["amount"] != ""
    price = F.when(has_amount, card["amount"].try_cast(MONEY))
    state = (
        F.when(~has_amount, "no_price")
        .when(price > 0, "ok")
        .when(price.isNull(), "too_large")
        .otherwise("zero")
    )
    return F.struct(
        card["store_name"].alias("store_name"),
        price.alias("price"),
        state.alias("state"),
    )


def _is_ok(card: Column) -> Column:
    return card["state"] == "ok"


def _without_state(card: Column) -> Column:
    return card.dropFields("state")


def _price_stats(prices: Column) -> dict[str, Column]:
    total = F.aggregate(
        prices,
        F.lit(0).cast(MONEY_SUM),
        lambda acc, price: (acc + price).cast(MONEY_SUM),
    )
    count = F.array_size(prices)
    return {
        "avg_price": format_fixed_point(
            F.try_divide(total.cast("double"), count), 2
        ).cast(MONEY),
        "min_price": F.array_min(prices),
        "max_price": F.array_max(prices),
        "num_stores": count,
    }


def page_fields(captures: DataFrame) -> DataFrame:
    """Return the slug, title and thumbnail of each fetched page."""
    return captures.filter("fetched").select("capture_id", "slug", "title", "thumbnail")


def offer_cards(captures: DataFrame) -> DataFrame:
    """Return one row per card, numbered in page order, including duplicate and invalid cards."""
    cards = captures.select(
        "capture_id", F.posexplode("cards").alias("position", "card")
    )
    return cards.select(
        "capture_id", (F.col("position") + 1).alias("card_no"), "card.*"
    )


def market_stats(captures: DataFrame) -> DataFrame:
    """Return the nested product record of each page that has one, including unlisted pages."""
    return captures.filter(
        "slug IS NOT NULL AND title IS NOT NULL AND num_stores > 0 AND NOT overflows"
    ).select("capture_id", "slug", "title", "offers", *MARKET_STATS)


def judge(captures: DataFrame, links: DataFrame) -> DataFrame:
    """Add each capture's search ``category`` and ``verdict`` (accepted or first failed check)."""
    overflows = F.col("overflows")
    title_too_long = F.length("title") > TEXT_LIMITS["title"]
    category_too_long = F.length("category") > TEXT_LIMITS["category"]
    verdict = (
        F.when(F.isnull("category"), UNLISTED)
        .when(~F.col("fetched"), "fetch_failed")
        .when(F.isnull("title"), "no_title")
        .when(F.isnull("slug"), "no_slug")
        .when((F.col("num_stores") == 0) & ~overflows, "no_offers")
        .when(overflows | title_too_long | category_too_long, "unstorable")
        .otherwise(ACCEPTED)
    )
    joined = captures.drop("cards").join(
        links.select(*LINK_KEY, "category"), LINK_KEY, "left"
    )
    return joined.withColumn("verdict", verdict)


def accepted_offers(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per offer of each accepted capture, with the page's market statistics."""
    return validated.filter(is_accepted()).select(
        "capture_id",
        "slug",
        *extra_cols,
        F.inline("offers"),
        *MARKET_STATS,
        F.col("round_ts").alias("collected_at"),
    )


def rejected_pages(validated: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Return the deduplicated raw rows of rejected captures, with their verdict.

    The HTML is re-read here to avoid carrying it through the validation shuffles.
    """
    rejected = validated.filter(~is_accepted()).select("capture_id", "verdict")
    candidates = bloom_prefilter(product_pages, rejected.select("capture_id"))
    return candidates.dropDuplicates(["capture_id"]).join(rejected, "capture_id")


def round_totals(links: DataFrame, validated: DataFrame) -> DataFrame:
    """Count the links found and the products and offers saved per round and category."""
    group_cols = ["round_ts", "category"]
    link_counts = links.groupBy(group_cols).agg(
        F.count_distinct("search_id").alias("search_count"),
        F.count("*").alias("link_count"),
    )
    saved_counts = (
        validated.filter(is_accepted())
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("products_saved"),
            F.count_distinct("slug").alias("distinct_products"),
            F.sum("num_stores").alias("offers_saved"),
        )
    )
    return link_counts.join(saved_counts, group_cols, "left").fillna(0)


def layout_health(
    listing_pages: DataFrame, captures: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count fetched pages without cards per round and page kind, to detect markup changes."""

    def count_cards(
        pages: DataFrame, kind: str, cards_col: str, valid_cards: Column
    ) -> DataFrame:
        return pages.select(
            "capture_id",
            "round_ts",
            F.lit(kind).alias("page_kind"),
            F.array_size(cards_col).alias("found"),
            F.array_size(valid_cards).alias("useful"),
        )

    parsed = parse_listings(repartition_if_small(listing_pages), site)
    listings = count_cards(parsed, "listing", "hrefs", F.filter("hrefs", is_organic))
    products = count_cards(captures, "product", "cards", F.filter("cards", _is_ok))
    fetched_count = F.count("found")
    cardless_count = F.count_if(F.col("found") == 0)
    return (
        listings.distinct()
        .unionByName(products)
        .groupBy("round_ts", "page_kind")
        .agg(
            F.count("*").alias("page_count"),
            fetched_count.alias("fetched"),
            F.zeroifnull(F.sum("found")).alias("cards"),
            F.zeroifnull(F.sum("useful")).alias("useful_cards"),
            cardless_count.alias("cardless_pages"),
            F.try_divide(cardless_count, fetched_count).alias("cardless_share"),
        )
    )
