"""Build small tables for tests, run SQL on them in DuckDB, and compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offerlens.sources import schemas
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import Table
from offerlens.sources.warehouse import Warehouse

INPUT_TABLES = (
    schemas.CATEGORY_SEARCHES,
    schemas.LISTING_PAGES,
    schemas.PRODUCT_PAGES,
    *schemas.CORE_TABLES,
    schemas.SAVED_MODELS,
    schemas.ALERT_CHANNELS,
    schemas.API_REQUESTS,
)
SITE = "https://www.vitrine.example"
NOON = datetime(2025, 6, 30, 12)

_CHANGEPOINT_TYPE = pa.struct({"start_t": pa.float64(), "delta": pa.float64()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIME: pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(12, 2),
    "array<double>": pa.list_(pa.float64()),
    schemas.SAVED_MODELS.columns["slope_changes"]: pa.list_(_CHANGEPOINT_TYPE),
}


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build a typed Arrow table. Missing columns are null, and money columns accept any number."""
    rows = list(rows)
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in rows]
        if dtype == schemas.MONEY:
            values = [
                None if value is None else round(Decimal(str(value)), 2)
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def write_input_tables(folder: Path, rows: Mapping[Table, Iterable[dict]]) -> str:
    """Write every input table as Parquet; tables missing from ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, rows.get(table, ())), folder / f"{table.name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        def sort_key(row: dict) -> list[str]:
            return [
                str(row[k])
                for k in sorted(row)
                if not isinstance(row[k], float | list | dict)
            ]

        return sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def product(number: int, category: str = "telas", **changes: object) -> dict:
    return (
        dict(id=number, slug=f"p{number}", title=f"Item {number}", category=category)
        | changes
    )


def offer(
    number: int, product_id: int, price: float, hours_ago: float = 0, **changes
) -> dict:
    """Build an offer row with a default average market price of 100."""
    market_stats = dict(avg_price=100, min_price=50, max_price=150, num_stores=3)
    timestamp = NOON - timedelta(hours=hours_ago)
    row = dict(
        id=number,
        product_id=product_id,
        store_name="Loja",
        price=price,
        collected_at=timestamp,
    )
    return row | market_stats | changes


def anomaly(
    number: int, product_id: int | None, discount_pct: float | None, **changes
) -> dict:
    row = dict(
        id=number,
        product_id=product_id,
        title="Item",
        store_name="Loja",
        notified=False,
    )
    return row | dict(price=70, avg_price=100, discount_pct=discount_pct) | changes


def channel(
    name: str, list_order: int, categories: str | None, **changes: object
) -> dict:
    # The webhook URL is a test placeholder.
    row = dict(
        channel=name, list_order=list_order, webhook=f"https://hooks.example/{name}"
    )
    return row | dict(categories=categories) | changes


def _make_capture(capture_id: int, round_no: int, html: str) -> dict:
    round_ts = NOON + timedelta(hours=6 * round_no)
    return dict(
        capture_id=capture_id,
        round_ts=round_ts,
        search_id=1,
        http_status=200,
        html=html,
    )


def listing(capture_id: int, round_no: int, *slugs: str, **changes: object) -> dict:
    cards = (
        f'<li data-testid="product-card"><a href="/s/{slug}">x</a></li>'
        for slug in slugs
    )
    return (
        _make_capture(capture_id, round_no, "".join(cards)) | dict(page_no=1) | changes
    )


def offer_card(store: str, text: str) -> str:
    return f'<div class="a OfferCardMin_OfferCardWrapper__x"><img alt="{store}"><b>{text}</b></div>'


def make_product_page(
    capture_id: int, round_no: int, slug: str, title: str = "Item", **changes
) -> dict:
    html = (
        f"<h1>{title}</h1>" + offer_card("A", "R$ 10,00") + offer_card("B", "R$ 30,00")
    )
    return (
        _make_capture(capture_id, round_no, html)
        | dict(url=f"{SITE}/s/{slug}")
        | changes
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stored(
    warehouse: Warehouse, folder: Path, rows: Mapping[Table, list[dict]]
) -> TableFolder:
    """Write the input tables and seed the warehouse with the core tables and saved models."""
    inputs = TableFolder(warehouse.spark, write_input_tables(folder, rows))
    with warehouse.change() as txn:
        for table in (*schemas.CORE_TABLES, schemas.SAVED_MODELS):
            txn.attach(table, inputs.location(table))
    return inputs


def crash_on_commit(
    warehouse: Warehouse, table: Table, after_commit: bool = False
) -> Warehouse:
    """Return a warehouse at the same root that simulates a crash when committing ``table``."""

    class CrashingWarehouse(Warehouse):
        def commit(self, txn):
            if not txn.written().has(table):
                return super().commit(txn)
            if after_commit:
                super().commit(txn)
            raise SimulatedCrash(table.name)

    return CrashingWarehouse(warehouse.spark, warehouse.root)
