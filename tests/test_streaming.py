"""Tests for streaming jobs with late, duplicate and split input, restarted between batches."""

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offerlens.plans import series
from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder, read_table_stream
from offerlens.sources.schemas import (
    ALERT_CHANNELS,
    ANOMALIES,
    CATEGORY_SEARCHES,
    DAILY_SERIES,
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
    QUARANTINE,
)
from offerlens.streaming import anomalies, offers, pages
from tests.tables import (
    NOON,
    anomaly,
    arrow_table,
    channel,
    make_dataframe,
    listing,
    offer,
    make_product_page,
    product,
    crash_on_commit,
    stored,
    write_input_tables,
)

SEARCHES = [
    dict(search_id=1, category="telas", search_text="tela"),
    dict(search_id=2, category=" fones", search_text="fone"),
]


class Inbox:
    def __init__(self, spark, folder, table):
        self.folder = folder / table.name
        self.table = table
        self.stream = read_table_stream(spark, str(self.folder), table)

    def put(self, *rows):
        pq.write_table(arrow_table(self.table, rows), self.folder / ".partial")
        (self.folder / ".partial").rename(self.folder / f"{uuid4().hex}.parquet")


@pytest.fixture
def inbox(spark, warehouse, tmp_path):
    history = [offer(n, 1, 80 + n) for n in range(40)]
    stored(
        warehouse,
        tmp_path / "in",
        {PRODUCTS: [product(1), product(2)], PRICE_HISTORY: history},
    )
    return lambda table: Inbox(spark, tmp_path, table)


@pytest.fixture
def crawl(spark, tmp_path):
    """Return a CrawlStreams factory that uses static listings unless given a listing inbox."""
    static_listings = [
        listing(n, n // 2, "p1", "novo", search_id=1 + n % 2) for n in range(2, 8)
    ]
    rows_by_table = {CATEGORY_SEARCHES: SEARCHES, LISTING_PAGES: static_listings}
    inputs = TableFolder(spark, write_input_tables(tmp_path / "crawl", rows_by_table))

    def make_crawl_streams(page_source, listing_source=None):
        listings_df = (
            listing_source.stream if listing_source else inputs.follow(LISTING_PAGES)
        )
        return pages.CrawlStreams(listings_df, page_source.stream, inputs)

    return make_crawl_streams


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_replayed_after_crash_is_counted_exactly_once(
    warehouse, inbox, after_commit
):
    source = inbox(PRICE_HISTORY)
    source.put(offer(1, 1, 9), offer(2, 1, 9, hours_ago=2400))
    offers.maintain_daily_series(source.stream, warehouse).awaitTermination()
    source.put(offer(3, 1, 9, hours_ago=2400, avg_price=50))
    failing_warehouse = crash_on_commit(warehouse, DAILY_SERIES, after_commit)
    with pytest.raises(StreamingQueryException):
        offers.maintain_daily_series(
            source.stream, failing_warehouse
        ).awaitTermination()
    offers.maintain_daily_series(source.stream, warehouse).awaitTermination()
    series_df = series.read_series(warehouse.snapshot())
    assert values(series_df, "y", "offer_rows") == [(100, 1), (75, 2)]


def test_empty_batch_commits_nothing(warehouse, inbox):
    source = inbox(PRICE_HISTORY)
    before = warehouse.snapshot()
    source.put()
    offers.maintain_latest_offers(source.stream, warehouse).awaitTermination()
    assert warehouse.snapshot() == before


def test_windows_are_end_inclusive_and_accept_late_offers(warehouse, inbox):
    source = inbox(PRICE_HISTORY)
    query = offers.maintain_offer_counts(
        source.stream, warehouse, every="100 milliseconds"
    )
    try:
        for row in (offer(1, 1, 9), offer(2, 2, 9, hours_ago=23.5)):
            source.put(row, offer(9, 99, 9), offer(8, 1, 9, collected_at=None))
            query.processAllAvailable()
    finally:
        query.stop()
    counts = dict(
        values(warehouse.read(schemas.OFFERS_24H), "window_end", "offer_rows")
    )
    assert counts == {NOON + timedelta(hours=n): 1 + (n == 0) for n in range(-23, 24)}


def test_keeps_latest_offer_per_store_regardless_of_arrival_order(warehouse, inbox):
    source = inbox(PRICE_HISTORY)
    for batch in (
        [offer(5, 1, 90), offer(6, 1, 90, store_name=None)],
        [
            offer(7, 1, 10, hours_ago=1),
            offer(8, 1, 95, store_name=None, collected_at=None),
        ],
        [offer(4, 1, 90), offer(9, 1, 10, store_name=None, hours_ago=-5)],
    ):
        source.put(*batch)
        offers.maintain_latest_offers(source.stream, warehouse).awaitTermination()
    latest_df = warehouse.read(schemas.LATEST_STORE_OFFERS)
    assert values(latest_df, "store_name", "history_id") == [("Loja", 4), (None, 8)]


def test_ended_deal_stays_deleted_after_crash_recovery(warehouse, inbox):
    source = inbox(PRICE_HISTORY)

    def run_and_read_board(*rows, target=warehouse):
        source.put(*rows)
        offers.maintain_deal_board(source.stream, target).awaitTermination()
        return values(warehouse.read(schemas.DEAL_BOARD), "history_id")

    assert run_and_read_board(offer(1, 1, 80, hours_ago=6), offer(2, 2, 99)) == [(1,)]
    with pytest.raises(StreamingQueryException):
        run_and_read_board(
            offer(3, 1, 99), target=crash_on_commit(warehouse, schemas.DEAL_BOARD, True)
        )
    assert run_and_read_board(offer(4, 1, 50, hours_ago=3), offer(5, 2, 90)) == [(5,)]


def test_alerts_for_replayed_anomalies_are_deduplicated(spark, warehouse, inbox):
    source = inbox(ANOMALIES)
    channels_df = make_dataframe(spark, ALERT_CHANNELS, [channel("a", 1, "telas")])
    first = anomaly(1, 1, -31.0)
    second = anomaly(2, 1, -31.0)
    ineligible = [anomaly(3, 1, -31.0, notified=None), anomaly(4, 99, -31.0)]
    for batch in ([first, first], ineligible, [second, first], [first, second]):
        source.put(*batch)
        anomalies.stream_anomaly_alerts(
            source.stream, channels_df, warehouse
        ).awaitTermination()
    assert values(warehouse.read(schemas.ANOMALY_OUTBOX), "anomaly_id") == [(1,), (2,)]


def test_product_page_is_buffered_until_its_listing_and_first_listing_page_arrive(
    warehouse, inbox, crawl
):
    listing_source = inbox(LISTING_PAGES)
    page_source = inbox(PRODUCT_PAGES)

    def run_and_read_capture_ids():
        pages.collect_offers(
            crawl(page_source, listing_source), warehouse
        ).awaitTermination()
        tables = (schemas.COLLECTED_OFFERS, QUARANTINE, schemas.UNLISTED_PAGES)
        return [
            [n for (n,) in values(warehouse.read(table), "capture_id")]
            for table in tables
        ]

    captures = [
        make_product_page(1, 1, "a"),
        make_product_page(2, 1, "a", http_status=503),
        make_product_page(3, 1, "b"),
        make_product_page(4, 9, "a"),
    ]
    page_source.put(*captures)
    listing_source.put(listing(1, 1, "a", page_no=2), listing(2, 1, http_status=500))
    assert run_and_read_capture_ids() == [[], [], [1, 2, 3, 4]]
    listing_source.put(listing(3, 1))
    assert run_and_read_capture_ids() == [[1, 1], [2], [3, 4]]
    page_source.put(*captures)
    assert run_and_read_capture_ids() == [[1, 1], [2], [3, 4]]


def test_pages_are_appended_to_history_exactly_once_after_crash(
    warehouse, inbox, crawl
):
    source = inbox(PRODUCT_PAGES)
    source.put(make_product_page(1, 1, "novo"), make_product_page(2, 1, "fora"))
    failing_warehouse = crash_on_commit(warehouse, PRICE_HISTORY, after_commit=True)
    with pytest.raises(StreamingQueryException):
        pages.collect_history(crawl(source), failing_warehouse).awaitTermination()
    source.put(make_product_page(1, 1, "novo"), make_product_page(3, 1, "p1"))
    pages.collect_history(crawl(source), warehouse).awaitTermination()

    appended_df = warehouse.read(PRICE_HISTORY).filter("id >= 40")
    assert values(appended_df, "id", "product_id") == [
        (40, 3),
        (41, 3),
        (42, 1),
        (43, 1),
    ]
    assert values(warehouse.read(PRODUCTS), "id", "slug") == [
        (1, "p1"),
        (2, "p2"),
        (3, "novo"),
    ]
    pending_df = warehouse.read(schemas.HISTORY_INTAKE.waiting_pages)
    assert values(pending_df, "capture_id", "verdict") == [(2, "unlisted")]


def test_late_pages_only_correct_category_of_new_products(warehouse, inbox, crawl):
    source = inbox(PRODUCT_PAGES)

    def run_and_read_catalog(*rows):
        source.put(*rows)
        pages.maintain_catalog(crawl(source), warehouse).awaitTermination()
        return values(warehouse.read(PRODUCTS), "id", "title", "category")

    latest_pages = [
        make_product_page(1, 3, "novo", "Último"),
        make_product_page(2, 3, "p1", "Último", search_id=2),
    ]
    unchanged_row = (2, "Item 2", "telas")
    assert run_and_read_catalog(*latest_pages) == [
        (1, "Último", "telas"),
        unchanged_row,
        (3, "Último", "telas"),
    ]
    earliest_pages = [
        make_product_page(3, 1, "novo", "Antigo", search_id=2),
        make_product_page(4, 1, "p1", "Antigo", search_id=2),
    ]
    expected = [(1, "Último", "telas"), unchanged_row, (3, "Último", "fones")]
    assert run_and_read_catalog(*earliest_pages) == expected
    assert (
        run_and_read_catalog(make_product_page(5, 2, "novo"), *latest_pages) == expected
    )


def count_file_rows(warehouse, table):
    files = Path(warehouse.root.removeprefix("file:"), table.name).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (offers.maintain_latest_offers, schemas.LATEST_STORE_OFFERS),
        (offers.maintain_deal_board, schemas.DEAL_BOARD),
    ],
)
def test_single_offer_writes_one_row_and_uses_rocksdb_state_store(
    warehouse, inbox, job, table
):
    source = inbox(PRICE_HISTORY)
    for batch in ([offer(1, 1, 80), offer(2, 2, 80)], [offer(3, 1, 70)]):
        source.put(*batch)
        (query := job(source.stream, warehouse)).awaitTermination()
    assert count_file_rows(warehouse, table) == 3
    assert values(warehouse.read(table), "history_id") == [(2,), (3,)]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


@pytest.mark.parametrize("job", [pages.collect_history, pages.maintain_catalog])
def test_single_page_writes_one_product_row(warehouse, inbox, crawl, job):
    source = inbox(PRODUCT_PAGES)
    for batch in (
        [make_product_page(1, 1, "novo"), make_product_page(2, 1, "p1")],
        [make_product_page(3, 2, "p1", "Outro")],
    ):
        source.put(*batch)
        job(crawl(source), warehouse).awaitTermination()
    assert [
        count_file_rows(warehouse, table) for table in (PRODUCTS, schemas.SIGHTINGS)
    ] == [3, 3]
    assert values(warehouse.read(PRODUCTS), "title") == [
        ("Item 2",),
        ("Item",),
        ("Outro",),
    ]
