"""Tests for warehouse commit atomicity, crash safety and conflict detection."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from offerlens.plans.upkeep import compact
from offerlens.sources.schemas import ANOMALIES, PRICE_HISTORY, PRODUCTS
from offerlens.sources.scratch import checkpoint_root, materialize, write_scratch
from offerlens.sources.warehouse import CommitConflictError, distinct_periods
from tests.tables import SimulatedCrash, anomaly, make_dataframe, offer, product


def ids(df):
    return sorted(row.id for row in df.collect())


def products(spark, *product_ids):
    return make_dataframe(spark, PRODUCTS, map(product, product_ids))


def test_unwritten_table_is_empty_with_expected_schema(spark, warehouse):
    assert warehouse.read(PRODUCTS).dtypes == products(spark).dtypes
    assert warehouse.read(PRODUCTS).isEmpty()


def test_old_versions_stay_readable(spark, warehouse):
    for write_method, product_id in (("append", 1), ("append", 2), ("replace", 3)):
        with warehouse.change() as txn:
            getattr(txn, write_method)(PRODUCTS, products(spark, product_id))
    snapshots = [warehouse.snapshot(version) for version in range(4)]
    assert [ids(snapshot.read(PRODUCTS)) for snapshot in snapshots] == [
        [],
        [1],
        [1, 2],
        [3],
    ]
    assert ids(snapshots[2].read_added(PRODUCTS, snapshots[1])) == [2]


def test_crash_between_write_and_commit_leaves_version_unchanged(spark, warehouse):
    with pytest.raises(SimulatedCrash), warehouse.change() as txn:
        txn.append(PRODUCTS, products(spark, 1))
        assert ids(txn.written().read(PRODUCTS)) == [1]
        raise SimulatedCrash
    assert warehouse.snapshot().version == 0


def test_failed_write_aborts_entire_transaction(spark, warehouse):
    failing_df = make_dataframe(spark, ANOMALIES, [anomaly(1, 1, -20.0)]).filter(
        "1 / (id - 1) > 0"
    )
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.append(PRODUCTS, products(spark, 1))
        txn.append(ANOMALIES, failing_df)
    assert warehouse.read(PRODUCTS).isEmpty()


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    base_snapshot = warehouse.snapshot()
    with warehouse.change(base_snapshot) as txn:
        txn.append(PRODUCTS, products(spark, 1))
    with warehouse.change(base_snapshot) as txn:
        txn.append(ANOMALIES, make_dataframe(spark, ANOMALIES, [anomaly(5, 1, -20.0)]))
    with pytest.raises(CommitConflictError, match="products"), warehouse.change(
        base_snapshot
    ) as txn:
        txn.append(PRODUCTS, products(spark, 2))
    assert (ids(warehouse.read(PRODUCTS)), ids(warehouse.read(ANOMALIES))) == ([1], [5])


def test_step_is_committed_by_only_one_transaction(warehouse):
    base_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        assert txn.begin("step")
    with warehouse.change() as txn:
        assert not txn.begin("step")
    with pytest.raises(CommitConflictError), warehouse.change(base_snapshot) as txn:
        assert txn.begin("step")


def test_partitions_are_read_and_overwritten_independently(spark, warehouse):
    rows = [
        offer(1, 1, 9),
        offer(2, 1, 9, hours_ago=48),
        offer(3, 1, 9, collected_at=None),
    ]
    with warehouse.change() as first_txn:
        first_txn.append(PRICE_HISTORY, make_dataframe(spark, PRICE_HISTORY, rows))
    replacement_df = make_dataframe(spark, PRICE_HISTORY, [offer(4, 1, 9)])
    partitions = distinct_periods(PRICE_HISTORY, replacement_df)
    assert ids(first_txn.result.read(PRICE_HISTORY, partitions)) == [1]
    assert 2 not in ids(first_txn.result.read_from(PRICE_HISTORY, "2025-06-29"))
    with warehouse.change() as second_txn:
        second_txn.replace_periods(PRICE_HISTORY, partitions, replacement_df)
    assert ids(warehouse.read(PRICE_HISTORY)) == [2, 3, 4]
    assert ids(second_txn.result.read_added(PRICE_HISTORY, first_txn.result)) == [4]


def test_upsert_merges_by_key_and_compacts_patches(spark, warehouse, monkeypatch):
    monkeypatch.setattr("offerlens.sources.warehouse.MAX_PATCHES", 2)
    with warehouse.change() as txn:
        txn.replace(PRODUCTS, products(spark, 1, 2))
    steps = [
        ({1: "gone", 3: "new"}, {2: "Item 2", 3: "new"}, 2),
        ({1: "back", 3: "gone"}, {1: "back", 2: "Item 2"}, 3),
        ({2: "other"}, {1: "back", 2: "other"}, 2),
    ]
    for titles, expected_titles, expected_part_count in steps:
        updates_df = make_dataframe(
            spark, PRODUCTS, [product(n, title=title) for n, title in titles.items()]
        )
        with warehouse.change() as txn:
            txn.upsert(PRODUCTS, updates_df, removed=updates_df.title == "gone")
        assert (
            dict(warehouse.read(PRODUCTS).select("id", "title").collect())
            == expected_titles
        )
        assert len(txn.result.parts[PRODUCTS.name]) == expected_part_count


def test_snapshot_resolves_latest_version_as_commit_log_grows(warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.begin(f"step {version}")
        assert warehouse.snapshot().version == version


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, warehouse
):
    null_timestamp = dict(collected_at=None)
    loads = [
        [
            offer(1, 1, 9, hours_ago=48),
            offer(2, 1, 9),
            offer(3, 1, 9, **null_timestamp),
        ],
        [offer(4, 1, 9), offer(5, 1, 9, **null_timestamp)],
    ]
    for product_id, rows in enumerate(loads):
        with warehouse.change() as txn:
            txn.append(PRICE_HISTORY, make_dataframe(spark, PRICE_HISTORY, rows))
            txn.append(PRODUCTS, products(spark, product_id))
    for table in (PRICE_HISTORY, PRODUCTS, ANOMALIES) * 2:
        compact(warehouse, table)
    after = warehouse.snapshot()
    assert after.version == 4
    assert (ids(after.read(PRICE_HISTORY)), ids(after.read(PRODUCTS))) == (
        [1, 2, 3, 4, 5],
        [0, 1],
    )
    assert ids(after.read_added(PRICE_HISTORY, txn.result)) == [2, 3, 4, 5]
    assert [len(after.parts[table.name]) for table in (PRICE_HISTORY, PRODUCTS)] == [
        3,
        1,
    ]


@pytest.mark.parametrize("keep", [materialize, write_scratch])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(checkpoint_dir.iterdir())
    materialized_df = keep(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - before
    assert ids(materialized_df) == [0, 1, 2, 3, 4]


def test_checkpoint_root_uses_configured_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert Path(configured_dir).name in checkpoint_root(spark)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
