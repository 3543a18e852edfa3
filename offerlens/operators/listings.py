"""Build listing URLs for configured searches and extract product links from the pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import null_if_empty, trimmed
from offerlens.operators.parsing import is_fetched, parse_listings
from offerlens.operators.relational import lookup, with_row_number, repartition_if_small
from offerlens.settings import DEFAULT_SITE, Site

SEARCH_KEY = ["round_ts", "search_id"]
LINK_KEY = [*SEARCH_KEY, "url"]
SPONSORED_MARK = "/lead"


def is_organic(href: Column) -> Column:
    """Return whether a card has a non-sponsored link."""
    return ~href.contains(SPONSORED_MARK)


def _has_search_text() -> Column:
    return null_if_empty("search_text").isNotNull()


def build_collection_plan(searches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Build the listing URLs to fetch in a round. A search without text yields one row, page 0."""
    is_mapped = _has_search_text()
    all_pages = F.sequence(F.lit(1), F.lit(site.pages_per_search))
    page_numbers = F.when(is_mapped, all_pages).otherwise(F.lit([0]))
    query = F.replace("search_text", F.lit(" "), F.lit("+"))
    url = F.format_string(
        "%s/search?q=%s&page=%d", F.lit(site.address), query, "page_no"
    )
    return searches.withColumn("page_no", F.explode(page_numbers)).select(
        "search_id",
        "page_no",
        trimmed("category").alias("category"),
        is_mapped.alias("mapped"),
        F.when(is_mapped, url).alias("url"),
    )


def unmapped_searches(searches: DataFrame) -> DataFrame:
    """Return the searches that the collector skips because they have no search text."""
    return searches.filter(~_has_search_text())


def filter_valid_listings(
    listing_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Keep successfully fetched listing pages within the configured page range."""
    return listing_pages.filter(
        F.col("page_no").between(1, site.pages_per_search) & is_fetched()
    )


def extract_product_links(
    searches: DataFrame, listing_pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse raw listing pages into one row per round, search and product URL."""
    valid_pages = filter_valid_listings(listing_pages, site)
    return links_from_cards(
        searches,
        parse_listings(repartition_if_small(valid_pages), site),
        valid_pages,
        site,
    )


def links_from_cards(
    searches: DataFrame,
    cards: DataFrame,
    valid_pages: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Normalize and deduplicate organic ``hrefs``, keeping each link's ``first_seen`` position.

    A search ends at its first failed page: pages after a gap in ``valid_pages`` are ignored.
    """
    href = F.col("href")
    numbered_hrefs = F.posexplode("hrefs").alias("card_no", "href")
    absolute_url = F.when(href.startswith("http"), href).otherwise(
        F.concat(F.lit(site.address), href)
    )
    links = (
        cards.select(*SEARCH_KEY, "page_no", "capture_id", numbered_hrefs)
        .filter(is_organic(href))
        .groupBy(*SEARCH_KEY, F.substring_index(absolute_url, "?", 1).alias("url"))
        .agg(F.min(F.struct("page_no", "capture_id", "card_no")).alias("first_seen"))
    )
    return (
        lookup(
            links, _find_first_missing_pages(searches, valid_pages, site), SEARCH_KEY
        )
        .filter("first_seen.page_no < first_gap")
        .drop("first_gap")
    )


def _find_first_missing_pages(
    searches: DataFrame, valid_pages: DataFrame, site: Site
) -> DataFrame:
    """Return the category and first missing page number for each round and mapped search."""
    page_numbers = F.sequence(F.lit(1), F.lit(site.pages_per_search + 1))
    first_gap = F.array_min(F.array_except(page_numbers, F.collect_set("page_no")))
    gaps = valid_pages.groupBy(SEARCH_KEY).agg(first_gap.alias("first_gap"))
    mapped_searches = searches.filter(_has_search_text()).select(
        "search_id", trimmed("category").alias("category")
    )
    return gaps.join(mapped_searches, "search_id")


def rank_links(links: DataFrame) -> DataFrame:
    """Return links with their page number and a ``link_no`` in search result order."""
    return with_row_number(links, SEARCH_KEY, ["first_seen"], "link_no").select(
        *LINK_KEY, "category", "first_seen.page_no", F.col("link_no").cast("int")
    )


def find_unfetched_links(links: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Return links without a successful fetch, with their attempt count and last HTTP status."""
    attempts = product_pages.groupBy(LINK_KEY).agg(
        F.count_distinct("capture_id").alias("attempts"),
        F.max_by("http_status", "capture_id").alias("last_status"),
        F.bool_or(is_fetched()).alias("fetched"),
    )
    return (
        links.join(attempts, LINK_KEY, "left")
        .filter("fetched IS NOT TRUE")
        .select(
            *LINK_KEY,
            "category",
            F.zeroifnull("attempts").alias("attempts"),
            "last_status",
        )
    )
