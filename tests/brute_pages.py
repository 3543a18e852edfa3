"""Pure-Python reference implementation of the collector, parsing each page into a full DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache
from html.parser import HTMLParser

from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    LISTING_PAGES,
    PRODUCT_PAGES,
    PRODUCTS,
)
from tests.tables import SITE, read_rows

STATS_COLUMNS = ("avg_price", "min_price", "max_price", "num_stores")


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict
    parent: Element | None = None
    children: list = field(default_factory=list)

    def descendants(self, tag=None):
        for child in self.children:
            if isinstance(child, Element):
                if tag in (None, child.name):
                    yield child
                yield from child.descendants(tag)

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def text(self):
        if self.name in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.open = Element("", {})
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs}, self.open)
        self.open.children.append(element)
        if tag not in ("img", "br", "meta"):
            self.open = element

    def handle_endtag(self, tag):
        for element in [self.open, *self.open.ancestors()]:
            if element.name == tag:
                self.open = element.parent
                break

    def handle_data(self, data):
        self.open.children.append(data)

    def parse_comment(self, start, report=True):
        """Return the comment's end offset per the HTML spec; some Python versions deviate."""
        html = self.rawdata
        terminators = [
            (html.find("-->", start + 2), 3),
            (html.find("--!>", start + 4), 4),
        ]
        return min(
            (pos + length for pos, length in terminators if pos >= 0), default=len(html)
        )


def extract_card_hrefs(html):
    hrefs = []
    for element in TreeBuilder(html).root.descendants():
        if element.attributes.get("data-testid") == "product-card":
            anchors = [a for a in element.descendants("a") if "href" in a.attributes]
            hrefs.append(anchors[0].attributes["href"] if anchors else None)
    return hrefs


def extract_product_fields(html):
    def is_image_container(element):
        classes = element.attributes.get("class", "")
        return "Hero" in classes or "gallery" in classes or "swiper" in classes.split()

    root = TreeBuilder(html).root
    headings = list(root.descendants("h1"))
    images = [
        img
        for img in root.descendants("img")
        if any(map(is_image_container, img.ancestors()))
    ]
    cards = []
    for element in root.descendants():
        if "OfferCardMin_OfferCardWrapper" in element.attributes.get("class", ""):
            logos = list(element.descendants("img"))
            cards.append(
                (element.text(), logos[0].attributes.get("alt") if logos else None)
            )
    return {
        "heading": headings[0].text() if headings else None,
        "picture": images[0].attributes.get("src") if images else None,
        "cards": cards,
    }


def is_good(row):
    return (
        row["http_status"] is not None
        and row["http_status"] < 400
        and row["html"] is not None
    )


def link_key(row):
    return row["round_ts"], row["search_id"], row["url"]


def once(rows):
    delivery_counts = Counter(row["capture_id"] for row in rows)
    rows_by_id = {row["capture_id"]: row for row in rows}
    return [
        row | {"deliveries": delivery_counts[key]}
        for key, row in sorted(rows_by_id.items())
    ]


@cache
def links(data_dir):
    searches = {row["search_id"]: row for row in read_rows(data_dir, CATEGORY_SEARCHES)}
    valid_pages = list(filter(is_good, once(read_rows(data_dir, LISTING_PAGES))))
    first_page_keys = {
        (row["round_ts"], row["search_id"])
        for row in valid_pages
        if row["page_no"] == 1
    }
    links_by_key, link_counts = {}, Counter()
    for row in sorted(valid_pages, key=lambda row: row["page_no"]):
        crawl_key = (row["round_ts"], row["search_id"])
        search = searches.get(row["search_id"])
        if crawl_key not in first_page_keys or row["page_no"] not in (1, 2):
            continue
        for href in (
            extract_card_hrefs(row["html"]) if search and search["search_text"] else ()
        ):
            if href is None or "/lead" in href:
                continue
            url = (href if href.startswith("http") else SITE + href).partition("?")[0]
            if (*crawl_key, url) not in links_by_key:
                link_counts[crawl_key] += 1
                links_by_key[*crawl_key, url] = dict(
                    round_ts=crawl_key[0],
                    search_id=crawl_key[1],
                    url=url,
                    category=search["category"].strip(),
                    page_no=row["page_no"],
                    link_no=link_counts[crawl_key],
                )
    return links_by_key


def _parse_card(text, logo_alt):
    price, status = None, "no_price"
    if match := re.search(r"R\$\s*([0-9.]+),([0-9]{2})", text):
        price = Decimal(int(match[1].replace(".", "") + match[2])).scaleb(-2)
        status = "too_large" if price >= 10**10 else "ok" if price else "zero"
    store = (logo_alt or "Desconhecida")[:200]
    return dict(
        store_name=store, price=None if status == "too_large" else price, state=status
    )


def _parse_page(row):
    raw_fields = extract_product_fields(row["html"])
    cards = [_parse_card(*card) for card in raw_fields["cards"]]
    unique_offers = dict.fromkeys(
        (c["store_name"], c["price"]) for c in cards if c["state"] == "ok"
    )
    prices = [price for _, price in unique_offers]
    slug_match = re.search(r"vitrine\.example/[^/]+/([^?]+)", row["url"])
    return dict(
        slug=slug_match and slug_match[1][:200],
        title=raw_fields["heading"] and raw_fields["heading"].strip(),
        thumbnail=raw_fields["picture"] or "",
        cards=cards,
        overflows=any(card["state"] == "too_large" for card in cards),
        offers=[dict(store_name=store, price=price) for store, price in unique_offers],
        avg_price=Decimal(f"{float(sum(prices)) / max(1, len(prices)):.2f}"),
        min_price=min(prices, default=None),
        max_price=max(prices, default=None),
        num_stores=len(prices),
    )


def _verdict(page):
    if page["category"] is None:
        return "unlisted"
    if not is_good(page):
        return "fetch_failed"
    rejection_checks = {
        "no_title": page["title"] is None,
        "no_slug": page["slug"] is None,
        "no_offers": not (page["offers"] or page["overflows"]),
        "unstorable": page["overflows"]
        or (page["title"] or "")[500:]
        or page["category"][50:],
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), "accepted"
    )


@cache
def pages(data_dir):
    classified_pages = []
    for row in once(read_rows(data_dir, PRODUCT_PAGES)):
        page = row | (_parse_page(row) if is_good(row) else {})
        page["category"] = links(data_dir).get(link_key(row), {}).get("category")
        classified_pages.append(page | {"verdict": _verdict(page)})
    return sorted(
        classified_pages, key=lambda page: (page["round_ts"], page["search_id"])
    )


def accepted(data_dir):
    return [page for page in pages(data_dir) if page["verdict"] == "accepted"]


def offers(data_dir):
    return [
        {
            name: page[name]
            for name in ("capture_id", "slug", "category", *STATS_COLUMNS)
        }
        | offer
        | {"collected_at": page["round_ts"]}
        for page in accepted(data_dir)
        for offer in page["offers"]
    ]


def catalog(data_dir):
    """Return products by slug after upserting accepted pages. Inserted products have a null ID."""
    merged = {
        row["slug"]: row | {"outcome": "untouched"}
        for row in read_rows(data_dir, PRODUCTS)
    }
    for page in accepted(data_dir):
        new_row = dict(
            slug=page["slug"], id=None, category=page["category"], permalink=page["url"]
        )
        new_row.update(thumbnail=page["thumbnail"], created_at=page["round_ts"])
        row = merged.setdefault(page["slug"], new_row)
        row.update(title=page["title"], updated_at=page["round_ts"])
        row["outcome"] = "inserted" if row["id"] is None else "updated"
    return merged
