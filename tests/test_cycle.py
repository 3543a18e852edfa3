"""End-to-end tests for the pipeline cycle, including crash recovery at each stage."""

import pytest

from offerlens.plans import cycle
from offerlens.queries import alerts as alert_queries
from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import ANOMALIES, CORE_TABLES, OUTBOX, PRICE_HISTORY
from offerlens.sources.warehouse import create_scratch_warehouse
from tests import brute_pages
from tests.tables import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    read_rows,
    crash_on_commit,
)


def test_cycle_resumed_after_crash_at_each_stage_matches_clean_run(spark, tiny_dir):
    inputs = TableFolder(spark, tiny_dir)
    run = cycle.Cycle("monday noon")
    warehouse = create_scratch_warehouse(inputs, *CORE_TABLES)
    crash_points = [
        (PRICE_HISTORY, True),
        (schemas.SAVED_MODELS, False),
        (OUTBOX, False),
    ]
    for table, after_commit in crash_points:
        with pytest.raises(SimulatedCrash):
            cycle.run_cycle(
                inputs, crash_on_commit(warehouse, table, after_commit), run
            )
    report = collect_dicts(cycle.run_cycle(inputs, warehouse, run))
    assert_same_rows(report, alert_queries.full_cycle(spark, tiny_dir))

    def sum_column(column):
        return sum(row[column] for row in report)

    catalog = brute_pages.catalog(tiny_dir)
    offer_count = len(brute_pages.offers(tiny_dir))
    assert (sum_column("product_count"), sum_column("appended_offers")) == (
        len(catalog),
        offer_count,
    )
    assert sum_column("new_products") == sum(
        row["id"] is None for row in catalog.values()
    )
    assert (
        sum_column("history_rows")
        == len(read_rows(tiny_dir, PRICE_HISTORY)) + offer_count
    )
    assert sum_column("trainable_count") == warehouse.read(schemas.SAVED_MODELS).count()
    assert sum_column("anomaly_count") == warehouse.read(ANOMALIES).count()
    assert 0 < sum_column("anomaly_alerts") <= sum_column("anomaly_count")
    assert not any(row["anomaly_alerts"] and row["offer_alerts"] for row in report)


def test_cycle_returns_empty_report_for_empty_input(spark, empty_dir):
    assert alert_queries.full_cycle(spark, empty_dir).collect() == []
