"""Tests that streaming jobs match the batch result when listings and pages arrive out of order."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offerlens import commands
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import (
    CATEGORY_SEARCHES,
    LISTING_PAGES,
    PRICE_HISTORY,
    PRODUCT_PAGES,
    PRODUCTS,
    SCORED_OFFERS,
)
from offerlens.sources.warehouse import create_scratch_warehouse
from tests import brute_pages
from tests.tables import (
    arrow_table,
    assert_same_rows,
    collect_dicts,
    select_columns,
    read_rows,
    write_input_tables,
)


def assert_catalog(warehouse, data_dir):
    expected, rows = brute_pages.catalog(data_dir), collect_dicts(
        warehouse.read(PRODUCTS)
    )
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    rows = [
        row | {"id": None} if expected[row["slug"]]["id"] is None else row
        for row in rows
    ]
    assert_same_rows(rows, select_columns(expected.values(), *PRODUCTS.columns))


def assert_scored(warehouse, data_dir):
    offers_df = warehouse.read(SCORED_OFFERS).select(
        "capture_id", "store_name", "price"
    )
    assert_same_rows(
        offers_df, select_columns(brute_pages.offers(data_dir), *offers_df.columns)
    )


@pytest.mark.parametrize(
    ("command", "check"),
    [
        (commands.stream_catalog, assert_catalog),
        (commands.stream_scores, assert_scored),
    ],
)
def test_streams_process_out_of_order_pages_without_data_loss(
    spark, sample_dir, tmp_path, command, check
):
    warehouse = create_scratch_warehouse(TableFolder(spark, sample_dir), PRODUCTS)
    input_dir = tmp_path / "inputs"
    inbox_dir = tmp_path / "inbox"

    def write_batch(directory, table, *hours):
        rows = read_rows(sample_dir, table)
        rows = [row for row in rows if row["round_ts"].hour in hours] if hours else rows
        directory.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table, rows), Path(directory, f"{sum(hours)}.parquet")
        )

    write_batch(input_dir / "category_searches.parquet", CATEGORY_SEARCHES)
    write_batch(inbox_dir / "listing_pages", LISTING_PAGES, 0, 18)
    write_batch(inbox_dir / "product_pages", PRODUCT_PAGES, 12, 18)
    command(warehouse, str(inbox_dir), str(input_dir))
    write_batch(inbox_dir / "product_pages", PRODUCT_PAGES, 0, 6, 12)
    command(warehouse, str(inbox_dir), str(input_dir))
    write_batch(input_dir / "listing_pages.parquet", LISTING_PAGES, 6, 12)
    command(warehouse, str(inbox_dir), str(input_dir))
    check(warehouse, sample_dir)
