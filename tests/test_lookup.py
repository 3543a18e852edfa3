"""Tests for incremental lookup refresh and predicate pushdown on single-slug queries."""

from offerlens.plans import lookup
from offerlens.sources.schemas import PRICE_HISTORY, PRODUCTS
from tests.tables import NOON, make_dataframe, offer, product, stored


def test_lookup_keeps_latest_offers_and_pushes_down_filters(
    spark, warehouse, tmp_path, capsys
):
    stored(warehouse, tmp_path / "in", {PRODUCTS: [product(1), product(2)]})
    batches = {
        "first": [offer(1, 1, 9), offer(2, 2, 9, hours_ago=9)],
        "late": [offer(3, 1, 9, 5, avg_price=50), offer(4, 2, 9, 5, avg_price=60)],
    }
    for batch_id, rows in batches.items():
        lookup.refresh(warehouse, make_dataframe(spark, PRICE_HISTORY, rows), batch_id)
    snapshot = warehouse.snapshot()
    lookup.refresh(
        warehouse, make_dataframe(spark, PRICE_HISTORY, batches["late"]), "late"
    )
    assert warehouse.snapshot() == snapshot

    for slug, expected in {
        "p1": [(100, NOON, 503)],
        "p2": [(60, NOON, 503)],
        "P1": [],
    }.items():
        result_df = lookup.lookup(snapshot, slug).select(
            "current_price", "last_collection", "status"
        )
        assert result_df.collect() == expected
    lookup.lookup(snapshot, "p1").explain("formatted")
    plan = capsys.readouterr().out
    filters = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(filters) == plan.count(") Scan parquet") and "price_history" not in plan
    assert all(
        "EqualTo(slug,p1)" in line or "EqualTo(product_id,1)" in line
        for line in filters
    )
