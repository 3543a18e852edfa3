"""Tests that storage cleanup deletes only unreferenced files written by the current run."""

from pathlib import Path

from offerlens import commands
from offerlens.queries import storage
from offerlens.sources.schemas import ANOMALIES, PRICE_HISTORY, PRODUCTS
from offerlens.sources.warehouse import Warehouse
from tests import brute_pages
from tests.tables import anomaly, make_dataframe, offer, product, read_rows, stored


def exists(path):
    return Path(path.removeprefix("file:")).exists()


def test_reclaim_removes_only_unreferenced_folders_from_current_run(
    spark, warehouse, tmp_path
):
    def overwrite_table(txn, table, *rows):
        txn.replace(table, make_dataframe(spark, table, rows))
        return sorted(part.path for part in txn.written().parts[table.name])

    inputs = stored(warehouse, tmp_path / "in", {PRODUCTS: [product(1)]})
    with Warehouse(spark, warehouse.root).change() as earlier_run_txn:
        earlier_run_paths = overwrite_table(
            earlier_run_txn, ANOMALIES, anomaly(1, 1, -20.0)
        )
    with warehouse.draft() as txn:
        uncommitted_paths = overwrite_table(txn, PRODUCTS, product(7))
    with warehouse.change() as txn:
        overwrite_table(txn, PRODUCTS, product(2))
        superseded_paths = overwrite_table(txn, ANOMALIES, anomaly(2, 1, -20.0))
        retained_partition, replaced_partition = overwrite_table(
            txn, PRICE_HISTORY, offer(1, 1, 9, 48), offer(2, 1, 9)
        )
    with warehouse.change() as txn:
        overwrite_table(txn, ANOMALIES, anomaly(3, 1, -20.0))
        replacement_df = make_dataframe(spark, PRICE_HISTORY, [offer(3, 1, 9)])
        txn.replace_periods(PRICE_HISTORY, ["2025-06-30"], replacement_df)

    with warehouse.change() as open_txn:
        overwrite_table(open_txn, PRODUCTS, product(4))
        assert warehouse.reclaim().keys() == {"products", "anomalies", "price_history"}
        assert not warehouse.reclaim()
    assert not any(
        map(exists, [*uncommitted_paths, *superseded_paths, replaced_partition])
    )
    assert commands.expire(warehouse).isEmpty()
    assert [
        row.path for row in commands.expire(warehouse, hours=0).collect()
    ] == earlier_run_paths
    assert all(
        map(exists, [*earlier_run_paths, retained_partition, inputs.location(PRODUCTS)])
    )
    tables = (PRODUCTS, ANOMALIES, PRICE_HISTORY)
    ids = [
        sorted(row.id for row in warehouse.read(table).collect()) for table in tables
    ]
    assert ids == [[4], [3], [1, 3]]


def test_files_contain_only_live_rows_after_reclaim(spark, tiny_dir):
    report = {
        row.table_name: row
        for row in storage.storage_reclaim(spark, tiny_dir).collect()
    }
    for table_name, row in report.items():
        assert row.file_rows_after == row.live_rows
        space_reclaimed = row.file_rows_before > row.live_rows and row.bytes_removed > 0
        assert space_reclaimed == (table_name != "price_history")
    assert report["products"].live_rows == len(brute_pages.catalog(tiny_dir))
    offers = read_rows(tiny_dir, PRICE_HISTORY) + brute_pages.offers(tiny_dir)
    assert report["price_history"][1:3] == (
        len(offers),
        sum(row["price"] for row in offers),
    )
