"""Tests that per-task streaming state stays bounded as the catalog or backlog grows."""

import pyarrow.parquet as pq
import pytest

from offerlens import commands
from offerlens.sources.folder import read_table_stream
from offerlens.sources.schemas import (
    DEAL_BOARD,
    LATEST_STORE_OFFERS,
    PRICE_HISTORY,
    PRODUCTS,
)
from offerlens.streaming import offers, sink
from tests.tables import arrow_table, offer, product, stored

pytestmark = pytest.mark.parametrize(
    ("job", "table"),
    [
        (offers.maintain_deal_board, DEAL_BOARD),
        (offers.maintain_latest_offers, LATEST_STORE_OFFERS),
    ],
)


@pytest.fixture
def backlog(tmp_path, spark_conf):
    """Create a directory of three single-offer files; the second holds the latest offer."""
    spark_conf({"spark.sql.shuffle.partitions": "2"})
    folder = tmp_path / "inbox" / PRICE_HISTORY.name
    folder.mkdir(parents=True)
    for offer_id, hours_ago in enumerate([5, 1, 9], 1):
        offer_table = arrow_table(
            PRICE_HISTORY, [offer(offer_id, 1, 80, hours_ago=hours_ago)]
        )
        pq.write_table(offer_table, folder / f"{offer_id}.parquet")
    return folder


def test_state_partitions_scale_with_catalog_size(
    spark, warehouse, tmp_path, backlog, job, table
):
    stored(warehouse, tmp_path / "in", {PRODUCTS: [product(n) for n in range(25_000)]})
    stream_df = read_table_stream(spark, str(backlog), PRICE_HISTORY)
    query = sink.run_job(spark, lambda: job(stream_df, warehouse))
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert [row.history_id for row in warehouse.read(table).collect()] == [2]


def test_backlog_is_split_into_micro_batches(
    warehouse, tmp_path, backlog, monkeypatch, job, table
):
    stored(warehouse, tmp_path / "in", {PRODUCTS: [product(1)]})
    backlog_bytes = sum(file.stat().st_size for file in backlog.iterdir())
    monkeypatch.setitem(offers.BYTES_PER_BATCH, job, backlog_bytes // 2)
    job_name = next(
        name
        for name, registered_job in commands.LIVE_TABLES.items()
        if registered_job is job
    )
    commands.stream_offers(warehouse, job_name, str(backlog.parent))
    assert warehouse.snapshot().counters[f"{table.name}: last batch"] == 2
    assert [row.history_id for row in warehouse.read(table).collect()] == [2]
