"""Tests comparing queries on captured pages with a plain Python reference implementation."""

from collections import defaultdict
from decimal import Decimal

from offerlens.operators import pages
from offerlens.queries import collection, forecasts, forecasts_sql
from offerlens.settings import Site
from offerlens.sources.schemas import (
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
)
from tests import brute_pages as brute
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    query_duckdb,
    make_dataframe,
    offer_card,
    make_product_page,
    select_columns,
    read_rows,
)


def group_by_key(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def fetched(data_dir):
    return list(filter(brute.is_good, brute.pages(data_dir)))


def test_edge_case_pages_cover_all_verdicts(awkward_dir):
    assert len({page["verdict"] for page in brute.pages(awkward_dir)}) == 7


def test_listing_links(spark, data_dir):
    expected = list(brute.links(data_dir).values())
    assert_same_rows(collection.listing_links(spark, data_dir), expected)


def test_product_page_fields(spark, data_dir):
    expected = select_columns(
        fetched(data_dir), "capture_id", "slug", "title", "thumbnail"
    )
    assert_same_rows(collection.product_page_fields(spark, data_dir), expected)


def test_offer_cards(spark, data_dir):
    expected = [
        dict(capture_id=page["capture_id"], card_no=card_no, **card)
        for page in fetched(data_dir)
        for card_no, card in enumerate(page["cards"], 1)
    ]
    assert_same_rows(collection.offer_cards(spark, data_dir), expected)


def test_page_market_stats(spark, data_dir):
    valid_pages = [
        page
        for page in fetched(data_dir)
        if None not in (page["slug"], page["title"])
        and page["offers"]
        and not page["overflows"]
    ]
    expected = select_columns(
        valid_pages, "capture_id", "slug", "title", "offers", *brute.STATS_COLUMNS
    )
    assert_same_rows(collection.page_market_stats(spark, data_dir), expected)


def test_page_verdicts(spark, data_dir):
    result_df = collection.page_verdicts(spark, data_dir)
    assert_same_rows(
        result_df, select_columns(brute.pages(data_dir), *result_df.columns)
    )


def test_missed_links(spark, data_dir):
    attempts_by_link = group_by_key(brute.pages(data_dir), brute.link_key)
    expected = [
        {name: link[name] for name in ("round_ts", "search_id", "url", "category")}
        | dict(
            attempts=len(attempts),
            last_status=attempts[-1]["http_status"] if attempts else None,
        )
        for key, link in brute.links(data_dir).items()
        if not any(map(brute.is_good, attempts := attempts_by_link[key]))
    ]
    assert_same_rows(collection.missed_links(spark, data_dir), expected)


def test_round_totals(spark, data_dir):
    def get_group_key(row):
        return row["round_ts"], row["category"]

    accepted_pages = group_by_key(brute.accepted(data_dir), get_group_key)
    expected = [
        dict(
            round_ts=key[0],
            category=key[1],
            search_count=len({link["search_id"] for link in links}),
            link_count=len(links),
            products_saved=len(accepted_pages[key]),
            distinct_products=len({page["slug"] for page in accepted_pages[key]}),
            offers_saved=sum(page["num_stores"] for page in accepted_pages[key]),
        )
        for key, links in group_by_key(
            brute.links(data_dir).values(), get_group_key
        ).items()
    ]
    assert_same_rows(collection.round_totals(spark, data_dir), expected)


def test_layout_health(spark, data_dir):
    def get_card_validity(page_kind, row):
        if page_kind == "product":
            return [card["state"] == "ok" for card in row["cards"]]
        return [
            href is not None and "/lead" not in href
            for href in brute.extract_card_hrefs(row["html"])
        ]

    expected = []
    listings = brute.once(read_rows(data_dir, LISTING_PAGES))
    for page_kind, captures in (
        ("listing", listings),
        ("product", brute.pages(data_dir)),
    ):
        for round_ts, rows in group_by_key(
            captures, lambda row: row["round_ts"]
        ).items():
            card_flags = [
                get_card_validity(page_kind, row) for row in rows if brute.is_good(row)
            ]
            expected.append(
                dict(
                    round_ts=round_ts,
                    page_kind=page_kind,
                    page_count=len(rows),
                    fetched=len(card_flags),
                    cards=sum(map(len, card_flags)),
                    useful_cards=sum(map(sum, card_flags)),
                    cardless_pages=card_flags.count([]),
                    cardless_share=(
                        card_flags.count([]) / len(card_flags) if card_flags else None
                    ),
                )
            )
    assert_same_rows(collection.layout_health(spark, data_dir), expected)


def test_new_round_price_moves(spark, data_dir):
    slugs_by_id = {row["id"]: row["slug"] for row in read_rows(data_dir, PRODUCTS)}
    history = group_by_key(
        [row for row in read_rows(data_dir, PRICE_HISTORY) if row["collected_at"]],
        lambda row: (slugs_by_id.get(row["product_id"]), row["store_name"]),
    )
    expected = []
    new_offers = group_by_key(
        brute.offers(data_dir), lambda row: (row["slug"], row["store_name"])
    )
    for (slug, store), offers in new_offers.items():
        rounds = sorted(group_by_key(offers, lambda row: row["collected_at"]).items())
        prior_rows = [
            row for row in history[slug, store] if row["collected_at"] < rounds[0][0]
        ]
        latest_row = max(
            prior_rows, key=lambda row: (row["collected_at"], -row["price"]), default={}
        )
        prev_price = latest_row.get("price")
        for round_ts, rows in rounds:
            price = min(row["price"] for row in rows)
            if price != prev_price:
                price_move = dict(
                    slug=slug, store_name=store, round_ts=round_ts, price=price
                )
                direction = (
                    "first"
                    if prev_price is None
                    else "down" if price < prev_price else "up"
                )
                change_pct = (
                    float((price - prev_price) / prev_price * 100)
                    if (prev_price or 0) > 0
                    else None
                )
                price_move.update(
                    previous_price=prev_price,
                    direction=direction,
                    change_pct=change_pct,
                )
                expected.append(price_move)
            prev_price = price
    assert_same_rows(collection.new_round_price_moves(spark, data_dir), expected)


def test_forecast_error_on_new_rounds(spark, data_dir):
    daily_offers = group_by_key(
        brute.offers(data_dir), lambda row: (row["slug"], row["collected_at"].date())
    )
    expected = []
    for row in query_duckdb(data_dir, forecasts_sql.SAVED_MODEL_FORECASTS):
        if offers := daily_offers.get((row["slug"], row["ds"])):
            actual = float(sum(offer["avg_price"] for offer in offers) / len(offers))
            expected.append(
                dict(row, actual=actual, error_pct=(row["yhat"] / actual - 1) * 100)
            )
    assert_same_rows(forecasts.forecast_error_on_new_rounds(spark, data_dir), expected)


def test_collect_product_catalog(spark, data_dir):
    expected = brute.catalog(data_dir)
    merged = collect_dicts(collection.collect_product_catalog(spark, data_dir))
    assert len({row["id"] for row in merged} - {None}) == len(merged)
    without_generated_ids = [
        row | {"id": None} if row["outcome"] == "inserted" else row for row in merged
    ]
    assert_same_rows(without_generated_ids, list(expected.values()))


def test_collect_price_history(spark, data_dir):
    appended = collect_dicts(collection.collect_price_history(spark, data_dir))
    columns = (
        "capture_id",
        "slug",
        "store_name",
        "price",
        *brute.STATS_COLUMNS,
        "collected_at",
    )
    assert_same_rows(
        select_columns(appended, *columns),
        select_columns(brute.offers(data_dir), *columns),
    )
    pairs = {(row["slug"], row["product_id"]) for row in appended}
    pairs |= {(row["slug"], row["id"]) for row in read_rows(data_dir, PRODUCTS)}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()) - {None})


def test_collect_resume(spark, data_dir):
    rounds = sorted({page["round_ts"] for page in brute.pages(data_dir)})
    history = read_rows(data_dir, PRICE_HISTORY)
    products = read_rows(data_dir, PRODUCTS)
    expected = []
    for round_no, round_ts in enumerate(rounds, 1):
        cumulative_offers = [
            row for row in brute.offers(data_dir) if row["collected_at"] <= round_ts
        ]
        expected.append(
            dict(
                round_ts=round_ts,
                history_rows=len(history + cumulative_offers),
                price_sum=sum(row["price"] for row in history + cumulative_offers),
                product_rows=len({row["slug"] for row in products + cumulative_offers}),
                after_restart=2 * round_no >= len(rounds),
            )
        )
    assert_same_rows(collection.collect_resume(spark, data_dir), expected)


def test_avg_price_deduplicates_offers_and_uses_float_rounding(spark):
    with_duplicates = [
        ("A", "R$ 10,00"),
        ("A", "R$ 10,00"),
        ("A", "R$ 20,00"),
        ("B", "R$ 30,00"),
    ]
    offers = [
        with_duplicates,
        [("A", "R$ 2,67"), ("B", "R$ 2,68")],
        [("A", "R$ 0,12"), ("B", "R$ 0,13")],
    ]
    rows = [
        make_product_page(
            capture_id, 1, "p", html="".join(offer_card(*card) for card in cards)
        )
        for capture_id, cards in enumerate(offers)
    ]
    captures_df = pages.parse_captures(
        make_dataframe(spark, PRODUCT_PAGES, rows)
    ).orderBy("capture_id")
    assert [(row.avg_price, row.num_stores) for row in captures_df.collect()] == [
        (Decimal("20.00"), 3),
        (Decimal("2.67"), 2),
        (Decimal("0.12"), 2),
    ]


def test_slug_extraction_uses_configured_site(spark):
    rows = [
        make_product_page(1, 1, "p", url="https://www.lojas.example/tv/a-b/c?x=1"),
        make_product_page(2, 1, "p"),
    ]
    captures_df = pages.parse_captures(
        make_dataframe(spark, PRODUCT_PAGES, rows), Site("https://www.lojas.example")
    )
    assert {row.capture_id: row.slug for row in captures_df.collect()} == {
        1: "a-b/c",
        2: None,
    }


def test_parses_page_with_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    malformed_df = make_dataframe(
        spark, PRODUCT_PAGES, [make_product_page(1, 1, "p")]
    ).selectExpr("* EXCEPT (html)", "string(concat(X'FFC3', binary(html))) AS html")
    assert pages.parse_captures(malformed_df).first().num_stores == 2
