"""Tests that full-history jobs use small partitions and restore the session configuration."""

import pytest

from offerlens.operators import audits
from offerlens.plans import alerts, collector, series
from offerlens.session import PARTITION_SIZE_CONF, configured, small_tasks
from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import ANOMALIES, CORE_TABLES, PRICE_HISTORY, PRODUCTS
from offerlens.sources.warehouse import create_scratch_warehouse
from offerlens.streaming import offers, sink
from tests import tables, tasks
from tests.tasks import (
    NUM_FILES,
    HIGH_OPEN_COST_CONF,
    SMALL_SPLITS,
    counting_tasks,
    write_files,
)

FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def heavy_files(spark):
    with configured(spark, HIGH_OPEN_COST_CONF):
        yield


class MixedFolder(TableFolder):
    """A TableFolder that reads price history and product pages from separate multi-file paths."""

    def location(self, table):
        subdir = "many" if table in (PRICE_HISTORY, schemas.PRODUCT_PAGES) else "single"
        return f"{self.path}/{subdir}/{table.name}.parquet"


@pytest.fixture
def inputs(spark, tmp_path):
    row_ids = range(1, NUM_FILES + 1)
    history = [tables.offer(row_id, 1, 80 + row_id % 20) for row_id in row_ids]
    write_files(tmp_path / "many", PRICE_HISTORY, history)
    pages = [tables.make_product_page(row_id, 1, f"p{row_id}") for row_id in row_ids]
    write_files(tmp_path / "many", schemas.PRODUCT_PAGES, pages)
    single_file_tables = {
        PRODUCTS: [tables.product(1)],
        ANOMALIES: [],
        schemas.ALERT_CHANNELS: [tables.channel("a", 1, "telas")],
        schemas.CATEGORY_SEARCHES: [
            dict(search_id=1, category="telas", search_text="tela")
        ],
        schemas.LISTING_PAGES: [
            tables.listing(1, 1, *(f"p{row_id}" for row_id in row_ids))
        ],
    }
    tables.write_input_tables(tmp_path / "single", single_file_tables)
    return MixedFolder(spark, str(tmp_path))


def test_small_tasks_keeps_lower_limits_and_restores_conf_on_error(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        original_conf = {name: spark.conf.get(name) for name in PARTITION_SIZE_CONF}
        with pytest.raises(tables.SimulatedCrash), small_tasks(spark), small_tasks(
            spark
        ):
            scoped_conf = {name: spark.conf.get(name) for name in PARTITION_SIZE_CONF}
            raise tables.SimulatedCrash
        assert {
            name: spark.conf.get(name) for name in PARTITION_SIZE_CONF
        } == original_conf
    limits = {name: str(size) for name, size in PARTITION_SIZE_CONF.items()}
    assert scoped_conf == limits | {"spark.sql.files.maxPartitionBytes": "1m"}


def test_collector_reads_small_splits(spark, inputs, warehouse):
    with counting_tasks(spark) as task_counts:
        result = collector.collect(inputs, warehouse)
    assert SMALL_SPLITS in task_counts
    assert result.offers_saved == warehouse.read(PRICE_HISTORY).count() == 2 * NUM_FILES


def test_alerting_reads_small_splits(spark, inputs):
    warehouse = create_scratch_warehouse(inputs, *CORE_TABLES)
    with counting_tasks(spark) as task_counts:
        alerts.run_alerts(warehouse, inputs.read(schemas.ALERT_CHANNELS), "noon")
    assert SMALL_SPLITS in task_counts
    assert [
        row.product_id for row in warehouse.read(schemas.SENT_ALERTS).collect()
    ] == [1]


def test_offer_counts_read_backlog_in_small_splits(spark, inputs):
    warehouse = create_scratch_warehouse(inputs, PRODUCTS)
    backlog_df = spark.readStream.schema(PRICE_HISTORY.ddl).parquet(
        inputs.location(PRICE_HISTORY)
    )
    query = sink.run_job(
        spark, lambda: offers.maintain_offer_counts(backlog_df, warehouse)
    )
    assert SMALL_SPLITS in tasks.task_counts(spark, str(query.runId))
    assert [row.offer_rows for row in warehouse.read(schemas.OFFERS_24H).collect()] == [
        NUM_FILES
    ] * 24


def test_daily_series_shuffle_partitions_scale_with_backlog_size(
    spark, inputs, spark_conf
):
    spark_conf(FEW_PARTITIONS_CONF)
    warehouse = create_scratch_warehouse(inputs, PRODUCTS)
    backlog_df = spark.readStream.schema(PRICE_HISTORY.ddl).parquet(
        inputs.location(PRICE_HISTORY)
    )
    query = sink.run_job(
        spark, lambda: offers.maintain_daily_series(backlog_df, warehouse)
    )
    num_agg_tasks = 4 * SMALL_SPLITS
    num_merge_tasks = 16 * SMALL_SPLITS
    assert {num_agg_tasks, num_merge_tasks} <= tasks.task_counts(
        spark, str(query.runId)
    )
    series_df = series.read_series(warehouse.snapshot())
    assert series_df.select("y", "offer_rows").collect() == [(100, NUM_FILES)]


def test_merge_load_aggregates_by_day_in_small_tasks(spark, inputs, spark_conf):
    spark_conf(FEW_PARTITIONS_CONF)
    warehouse = create_scratch_warehouse(inputs, PRODUCTS)
    with counting_tasks(spark) as task_counts:
        series.merge_load(warehouse, inputs.read(PRICE_HISTORY), "first")
    assert {SMALL_SPLITS, 4 * SMALL_SPLITS} <= task_counts
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    series_df = series.read_series(warehouse.snapshot())
    assert series_df.select("y", "offer_rows").collect() == [(100, NUM_FILES)]


def test_deal_board_sorts_backlog_in_small_splits(spark, inputs):
    warehouse = create_scratch_warehouse(inputs, PRODUCTS)
    backlog_df = spark.readStream.schema(PRICE_HISTORY.ddl).parquet(
        inputs.location(PRICE_HISTORY)
    )
    query = sink.run_job(
        spark, lambda: offers.maintain_deal_board(backlog_df, warehouse)
    )
    assert SMALL_SPLITS in tasks.task_counts(spark, str(query.runId))
    assert [row.history_id for row in warehouse.read(schemas.DEAL_BOARD).collect()] == [
        20
    ]


def test_audit_groups_duplicate_offers_in_small_splits(spark, inputs):
    with counting_tasks(spark) as task_counts:
        audit_df = audits.audit_integrity(*map(inputs.read, CORE_TABLES))
    assert SMALL_SPLITS in task_counts
    assert ("history_repeat", NUM_FILES, 10, 21) in audit_df.collect()
