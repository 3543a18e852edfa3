"""Table maintenance: compact small files, reclaim storage, and export tables for other tools."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.sources.files import HadoopFileSystem
from offerlens.sources.folder import TableFolder, TableSource
from offerlens.sources.schemas import KEYED_TABLES, MONEY_SUM, Table
from offerlens.sources.warehouse import Warehouse

_DATA_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")


def compact(warehouse: Warehouse, table: Table) -> None:
    """Rewrite partitions that span multiple folders, or the whole table if it is unpartitioned.

    Avoid concurrent writes to the table; otherwise the later of the two commits is rejected.
    """
    with warehouse.change() as txn:
        folder_counts = Counter(
            part.period for part in txn.base.parts.get(table.name, ())
        )
        if None in folder_counts:
            if table.period or folder_counts[None] > 1:
                txn.replace(table, txn.base.read(table))
        elif fragmented := {
            period for period, count in folder_counts.items() if count > 1
        }:
            txn.replace_periods(table, fragmented, txn.base.read(table, fragmented))


def reclaim(warehouse: Warehouse) -> Counter[str]:
    """Compact keyed tables, delete this run's unused files, and return bytes freed per table."""
    for table in KEYED_TABLES:
        compact(warehouse, table)
    return warehouse.reclaim()


def reclaim_report(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Run :func:`reclaim` and report bytes freed and before/after row counts for ``tables``."""
    rows_before = {table: _count_file_rows(warehouse, table) for table in tables}
    bytes_freed, report = reclaim(warehouse), []
    for table in tables:
        price_sum = F.sum("price") if "price" in table.columns else F.lit(None)
        live_totals = warehouse.read(table).agg(F.count("*"), price_sum).first()
        rows_after = _count_file_rows(warehouse, table)
        report.append(
            (
                table.name,
                *live_totals,
                rows_before[table],
                rows_after,
                bytes_freed[table.name],
            )
        )
    return warehouse.spark.createDataFrame(
        report,
        f"table_name string, live_rows bigint, price_sum {MONEY_SUM}, "
        "file_rows_before bigint, file_rows_after bigint, bytes_removed bigint",
    )


def expired_folders(
    warehouse: Warehouse, older_than: timedelta
) -> Iterator[tuple[str, str, int]]:
    """Yield (table, path, bytes) for old folders, from any run, unreferenced by the latest commit.

    ``older_than`` must exceed the longest job's runtime, as in-progress writes also look orphaned.
    """
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    referenced = warehouse.snapshot().paths()
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    for table in fs.names(warehouse.root):
        entries = [] if table == "commits" else fs.names(f"{warehouse.root}/{table}")
        for name in filter(_DATA_FOLDER_PATTERN.fullmatch, entries):
            paths = [folder := f"{warehouse.root}/{table}/{name}"]
            if folder in referenced_parents:
                paths = [
                    f"{folder}/{entry}" for entry in fs.names(folder) if "=" in entry
                ]
            for path in paths:
                if path not in referenced and fs.age(path) >= older_than:
                    yield table, path, fs.size(path)


def _count_file_rows(warehouse: Warehouse, table: Table) -> int:
    folder = f"{warehouse.root}/{table.name}"
    if not HadoopFileSystem(warehouse.spark, folder).exists(folder):
        return 0
    reader = warehouse.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
    return reader.parquet(folder).count()


def export_table(source: TableSource, table: Table, target: TableFolder) -> None:
    """Export a table as plain Parquet that the built-in queries can read. Never overwrites data."""
    source.read(table).write.parquet(target.location(table))
