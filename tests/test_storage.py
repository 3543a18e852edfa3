"""Tests for loading, exporting and refreshing stored tables, including idempotent reruns."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from offerlens.plans import alerts, export, series
from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import CORE_TABLES, PRICE_HISTORY, PRODUCTS
from tests.tables import (
    NOON,
    assert_same_rows,
    channel,
    collect_dicts,
    make_dataframe,
    offer,
    product,
    stored,
    write_input_tables,
)


def test_backfilled_summary_excludes_later_offers(spark, warehouse, tmp_path):
    history = [offer(hours, 1, 9, hours_ago=hours) for hours in (0, 47, 48, 71, 72)]
    stored(warehouse, tmp_path / "in", {PRODUCTS: [product(1)], PRICE_HISTORY: history})
    channels_df = make_dataframe(
        spark, schemas.ALERT_CHANNELS, [channel("a", 1, "telas")]
    )
    summary_df = alerts.send_daily_summary(
        warehouse, channels_df, NOON - timedelta(hours=48)
    )
    assert summary_df.first().offers_24h == 2


def test_export_is_sorted_partitioned_and_overwritten(spark, warehouse, awkward_dir):
    for _ in range(2):
        export.export_history(TableFolder(spark, awkward_dir), warehouse)
    exported_rows = collect_dicts(export.read_export(warehouse))
    assert len({row["history_id"] for row in exported_rows}) == len(exported_rows)
    for category in ("", "telas", "Telas", "sem/canal=1"):
        expected = [row for row in exported_rows if row["category"] == category]
        assert expected
        assert_same_rows(export.read_export(warehouse, category), expected)
    for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [
            (r["product_id"], not r["collected_at"], r["collected_at"] or NOON)
            for r in rows
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and len({row["category"] for row in rows}) == 1
        )


def test_late_load_updates_affected_day_idempotently(spark, warehouse, tmp_path):
    stored(warehouse, tmp_path / "in", {PRODUCTS: [product(1)]})
    first_load = [offer(1, 1, 9, hours_ago=480), offer(2, 1, 9, hours_ago=24)]
    series.merge_load(
        warehouse, make_dataframe(spark, PRICE_HISTORY, first_load), "first"
    )
    before = warehouse.snapshot()
    second_load = [
        offer(3, 1, 9, hours_ago=24, avg_price=50),
        offer(4, 1, 9),
        offer(5, 8, 9),
    ]
    for _ in range(2):
        series.merge_load(
            warehouse, make_dataframe(spark, PRICE_HISTORY, second_load), "second"
        )
    changes = (
        series.series_changes(warehouse.snapshot(), before).orderBy("ds").collect()
    )
    assert [row[2:] for row in changes] == [
        (100, 1, "untouched"),
        (75, 2, "updated"),
        (100, 1, "inserted"),
    ]
    assert warehouse.snapshot().read_added(schemas.DAILY_SERIES, before).count() == 2
