"""Test that the collector stores each capture exactly once across late data, crashes and reruns."""

import pytest

from offerlens.plans import collector
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
    QUARANTINE,
)
from offerlens.sources.warehouse import create_scratch_warehouse
from tests import brute_pages
from tests.tables import (
    SimulatedCrash,
    assert_same_rows,
    listing,
    make_product_page,
    select_columns,
    read_rows,
    crash_on_commit,
    write_input_tables,
)

SEARCH = dict(search_id=1, category=" novas ", search_text="tela")


def test_collector_is_idempotent_and_quarantines_rejected_pages(spark, awkward_dir):
    inputs = TableFolder(spark, awkward_dir)
    warehouse = create_scratch_warehouse(inputs, PRODUCTS, PRICE_HISTORY)
    before = warehouse.snapshot()
    report = collector.collect(inputs, warehouse)
    after = warehouse.snapshot()
    rerun_report = collector.collect(inputs, warehouse)
    assert (rerun_report.rounds, rerun_report.offers_saved, warehouse.snapshot()) == (
        [],
        0,
        after,
    )

    rejected = [
        page for page in brute_pages.pages(awkward_dir) if page["verdict"] != "accepted"
    ]
    assert_same_rows(
        after.read(QUARANTINE), select_columns(rejected, *QUARANTINE.columns)
    )
    assert (report.pages_rejected, report.unmapped_searches) == (len(rejected), 2)
    assert report.products_saved == len(brute_pages.accepted(awkward_dir))

    slugs_df = after.read(PRODUCTS).selectExpr("id AS product_id", "slug")
    appended_df = after.read_added(PRICE_HISTORY, before).join(slugs_df, "product_id")
    appended_df = appended_df.drop("id", "product_id")
    assert_same_rows(
        appended_df,
        select_columns(brute_pages.offers(awkward_dir), *appended_df.columns),
    )
    initial_count = len(read_rows(awkward_dir, PRICE_HISTORY))
    distinct_ids_df = after.read(PRICE_HISTORY).select("id").distinct()
    assert distinct_ids_df.count() == initial_count + report.offers_saved


def test_standalone_validation_quarantines_rejected_pages(
    spark, warehouse, awkward_dir
):
    collector.quarantine_pages(TableFolder(spark, awkward_dir), warehouse)
    rejected = [
        page for page in brute_pages.pages(awkward_dir) if page["verdict"] != "accepted"
    ]
    assert_same_rows(
        warehouse.read(QUARANTINE), select_columns(rejected, *QUARANTINE.columns)
    )


def test_per_round_commits_match_single_commit(spark, awkward_dir):
    inputs = TableFolder(spark, awkward_dir)
    batch_warehouse, incremental_warehouse = (
        create_scratch_warehouse(inputs, PRODUCTS, PRICE_HISTORY) for _ in range(2)
    )
    collector.collect(inputs, batch_warehouse)
    with pytest.raises(SimulatedCrash):
        collector.collect(
            inputs,
            crash_on_commit(incremental_warehouse, PRODUCTS),
            round_by_round=True,
        )
    collector.collect(inputs, incremental_warehouse, round_by_round=True)
    for table in (PRODUCTS, PRICE_HISTORY, QUARANTINE):
        assert_same_rows(incremental_warehouse.read(table), batch_warehouse.read(table))


def test_collects_late_arriving_page_for_committed_round(spark, warehouse, tmp_path):
    rows = {CATEGORY_SEARCHES: [SEARCH], LISTING_PAGES: [listing(1, 1, "a", "b")]}
    for name, pages in (
        ("early", [make_product_page(1, 1, "a")]),
        ("late", [make_product_page(1, 1, "a"), make_product_page(2, 1, "b")]),
    ):
        folder = write_input_tables(tmp_path / name, rows | {PRODUCT_PAGES: pages})
        assert (
            collector.collect(TableFolder(spark, folder), warehouse).offers_saved == 2
        )
    history_df = warehouse.read(PRICE_HISTORY).orderBy("id")
    assert [row[:2] for row in history_df.collect()] == [(1, 1), (2, 1), (3, 2), (4, 2)]
    assert {row.category for row in warehouse.read(PRODUCTS).collect()} == {"novas"}


def test_page_with_late_arriving_listing_can_be_retried(spark, warehouse, tmp_path):
    pages = [
        make_product_page(capture_id, 1, slug) for capture_id, slug in enumerate("abc")
    ]
    rows = {CATEGORY_SEARCHES: [SEARCH], PRODUCT_PAGES: pages}

    def run_collector(name, *listings, **options):
        folder = write_input_tables(tmp_path / name, rows | {LISTING_PAGES: listings})
        report = collector.collect(TableFolder(spark, folder), warehouse, **options)
        return report.offers_saved, report.pages_rejected

    assert run_collector("early", listing(1, 1, "a")) == (2, 2)
    assert run_collector("late", listing(2, 1, "b"), retry_unlisted=True) == (2, 0)
    assert run_collector("late", listing(2, 1, "b"), retry_unlisted=True) == (0, 0)
    assert [
        row.id for row in warehouse.read(PRICE_HISTORY).orderBy("id").collect()
    ] == [1, 2, 3, 4]


def test_product_upsert_preserves_category_and_created_at_across_commits(
    spark, warehouse, tmp_path
):
    rows = {
        CATEGORY_SEARCHES: [SEARCH, dict(SEARCH, search_id=2, category="outras")],
        LISTING_PAGES: [listing(1, 1, "a"), listing(2, 2, "a", search_id=2)],
        PRODUCT_PAGES: [
            make_product_page(1, 1, "a", "Antigo"),
            make_product_page(2, 2, "a", "Novo", search_id=2),
        ],
    }
    inputs = TableFolder(spark, write_input_tables(tmp_path / "in", rows))
    first_round_ts, last_round_ts = collector.collect(
        inputs, warehouse, round_by_round=True
    ).rounds
    products_df = warehouse.read(PRODUCTS).select(
        "title", "category", "created_at", "updated_at"
    )
    assert products_df.collect() == [("Novo", "novas", first_round_ts, last_round_ts)]
