"""Parquet tables with atomic multi-table commits.

Jobs write plain Parquet to new directories and then publish a small JSON manifest that lists
every table's directories and the completed steps. Readers use the latest manifest, so a job that
fails before committing leaves no visible changes. Files are never overwritten.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.sources.files import HadoopFileSystem, ManagedFolder
from offerlens.sources.folder import TableFolder
from offerlens.sources.schemas import Table
from offerlens.sources.scratch import scratch_folder

# The partition name that Spark uses for rows with a null period.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARALLEL_WRITES = 4
# Once a table has this many patches, the next upsert compacts them into the base data.
MAX_PATCHES = 100

_BLOOM_FILTER_OPTION = "parquet.bloom.filter.enabled"


class CommitConflictError(RuntimeError):
    """Another job committed the same table or step while this transaction was open."""


class TablePart(NamedTuple):
    """One data directory of a table. If ``period`` is None, it may hold rows from any period.

    The rows of a patch replace or delete earlier rows with the same key.
    """

    path: str
    period: str | None = None
    is_patch: bool = False


def _patch_table(table: Table) -> Table:
    return replace(
        table, columns={**table.columns, "removed": "boolean", "version": "bigint"}
    )


def distinct_periods(table: Table, df: DataFrame) -> set[str]:
    """Collect the distinct partition values of ``table`` in ``df``, at most one per day."""
    periods_df = df.select(F.expr(table.period).alias("period")).distinct()
    return {
        value or DEFAULT_PARTITION
        for (value,) in periods_df.select(periods_df.period.cast("string")).collect()
    }


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables, completed ``steps`` and job counters as of one commit."""

    spark: SparkSession
    version: int = 0
    parts: dict[str, list[TablePart]] = field(default_factory=dict)
    steps: frozenset[str] = frozenset()
    counters: dict[str, int] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether a table has been written, even if it is empty."""
        return table.name in self.parts

    def paths(self) -> set[str]:
        """Return all data paths referenced by this snapshot."""
        return {part.path for parts in self.parts.values() for part in parts}

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table (empty if never written), pruning partitions outside ``periods``."""
        return self._scan(
            table, lambda part: periods is None or part.period in (None, *periods)
        )

    def read_from(self, table: Table, first_period: date | str) -> DataFrame:
        """Read a table, pruning partitions before ``first_period``."""
        return self._scan(
            table, lambda part: not part.period or part.period >= str(first_period)
        )

    def read_added(self, table: Table, since: Snapshot) -> DataFrame:
        """Read the rows written after the ``since`` snapshot."""
        previous_parts = set(since.parts.get(table.name, ()))
        return self._scan(table, lambda part: part not in previous_parts)

    def _scan(self, table: Table, predicate: Callable[[TablePart], bool]) -> DataFrame:
        parts = [part for part in self.parts.get(table.name, ()) if predicate(part)]
        base_df = self._load(table, [part.path for part in parts if not part.is_patch])
        if not any(part.is_patch for part in parts):
            return base_df
        patches_df = self._load(
            _patch_table(table), [part.path for part in parts if part.is_patch]
        )
        row_num = F.row_number().over(
            Window.partitionBy(*table.key).orderBy(F.desc("version"))
        )
        latest_df = patches_df.withColumn("age", row_num).filter(
            "age = 1 AND NOT removed"
        )
        join_cond = [base_df[name].eqNullSafe(patches_df[name]) for name in table.key]
        return base_df.join(patches_df, join_cond, "anti").union(
            latest_df.select(*table.columns)
        )

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction:
    """A set of writes that run concurrently in the background and are committed atomically.

    ``base`` is the snapshot that the transaction starts from. After the commit, ``result`` is
    the snapshot that it produced.
    """

    def __init__(self, root: str, base: Snapshot, pool: ThreadPoolExecutor) -> None:
        self.base = self.result = base
        self.steps: set[str] = set()
        self.counters: dict[str, int] = {}
        self.folders: list[tuple[str, ManagedFolder]] = []
        self._root = root
        self._pool = pool
        self._kept: dict[str, list[TablePart]] = {}
        self._writes: dict[str, list[Future[list[TablePart]]]] = {}

    def begin(self, step: str) -> bool:
        """Record that this transaction completes ``step``; return False if already committed."""
        if step in self.base.steps:
            return False
        self.steps.add(step)
        return True

    def append(self, table: Table, df: DataFrame, rebalance: bool = False) -> None:
        """Append rows to a table.

        Each task writes one file per period in its data. Set ``rebalance`` when ``df`` spans many
        periods, so that small partitions get one file and large ones are split across tasks.
        """
        self._submit(table, df, rebalance)

    def upsert(
        self, table: Table, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert rows (at most one per key per transaction), deleting those marked ``removed``."""
        if not table.key:
            raise ValueError(f"{table.name} has no key")
        if (
            sum(part.is_patch for part in self.base.parts.get(table.name, ()))
            >= MAX_PATCHES
        ):
            self.replace(table, self.base.read(table))
        metadata_cols = {
            "removed": F.lit(False) if removed is None else removed,
            "version": F.lit(self.base.version + 1),
        }
        self._submit(_patch_table(table), df.withColumns(metadata_cols), is_patch=True)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._restart(table, [])
        self.append(table, df, rebalance=True)

    def replace_periods(
        self, table: Table, periods: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the partitions in ``periods`` with ``df``, keeping all other partitions."""
        existing_parts = self.base.parts.get(table.name, [])
        if any(part.period is None for part in existing_parts):
            raise ValueError(f"{table.name} is not stored by period")
        self._restart(
            table, [part for part in existing_parts if part.period not in periods]
        )
        self.append(table, df, rebalance=True)

    def attach(self, table: Table, location: str) -> None:
        """Register existing Parquet files as the table's contents without copying them."""
        self._restart(
            table,
            [
                TablePart(
                    HadoopFileSystem(self.base.spark, location).qualified(location)
                )
            ],
        )

    def new_folder(self, table: Table) -> str:
        """Allocate a unique directory path for a table's data files."""
        folder = ManagedFolder(self.base.spark, f"{self._root}/{table.name}")
        self.folders.append((table.name, folder))
        return folder.path

    def written(self) -> Snapshot:
        """Wait for pending writes and return an uncommitted snapshot of the modified tables."""
        parts = {
            name: retained
            + [part for future in self._writes[name] for part in future.result()]
            for name, retained in self._kept.items()
        }
        return Snapshot(self.base.spark, self.base.version, parts)

    def _restart(self, table: Table, retained: list[TablePart]) -> None:
        self._kept[table.name] = retained
        self._writes[table.name] = []

    def _submit(
        self,
        table: Table,
        df: DataFrame,
        rebalance: bool = False,
        is_patch: bool = False,
    ) -> None:
        self._kept.setdefault(table.name, self.base.parts.get(table.name, []))
        write = inheritable_thread_target(self.base.spark)(self._write)
        future = self._pool.submit(write, table, df, rebalance, is_patch)
        self._writes.setdefault(table.name, []).append(future)

    def _write(
        self, table: Table, df: DataFrame, rebalance: bool, is_patch: bool
    ) -> list[TablePart]:
        output_dir = self.new_folder(table)
        df = table.conform(df)
        options = (
            {f"{_BLOOM_FILTER_OPTION}#{table.lookup_key}": True}
            if table.lookup_key
            else {}
        )
        if table.period is None:
            df.write.options(**options).parquet(output_dir)
            return [TablePart(output_dir, is_patch=is_patch)]
        df = df.withColumn("period", F.expr(table.period))
        if rebalance:
            df = df.hint("rebalance", "period")
        df.write.options(**options).parquet(output_dir, partitionBy="period")
        return [
            TablePart(f"{output_dir}/{name}", name.removeprefix("period="))
            for name in HadoopFileSystem(self.base.spark, output_dir).names(output_dir)
            if name.startswith("period=")
        ]


class Warehouse:
    """Versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._written: list[tuple[str, ManagedFolder]] = []

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version`` (default: latest). Version 0 is the empty warehouse."""
        if version is None:
            version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark)
        manifest = json.loads(self._files.read_text(self._commit_path(version)))
        parts = {
            name: [TablePart(*part) for part in entries]
            for name, entries in manifest["parts"].items()
        }
        return Snapshot(
            self.spark,
            version,
            parts,
            frozenset(manifest["steps"]),
            manifest["counters"],
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use :meth:`snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    @contextmanager
    def draft(self, base: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction on ``base`` (default: the latest snapshot) without committing it."""
        pool = ThreadPoolExecutor(PARALLEL_WRITES)
        txn = Transaction(self.root, base or self.snapshot(), pool)
        try:
            with pool:
                yield txn
        finally:
            self._written.extend(txn.folders)

    @contextmanager
    def change(self, base: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction with :meth:`draft` and commit it on exit, unless the block raises."""
        with self.draft(base) as txn:
            yield txn
            txn.result = self.commit(txn)

    def commit(self, txn: Transaction) -> Snapshot:
        """Commit a transaction. Fails if a concurrent commit touched the same tables or steps."""
        parts, base = txn.written().parts, txn.base
        if not (parts or txn.steps):
            return base
        latest = base
        while True:
            candidate = Snapshot(
                self.spark,
                latest.version + 1,
                latest.parts | parts,
                latest.steps | txn.steps,
                latest.counters | txn.counters,
            )
            manifest = {
                "parts": candidate.parts,
                "steps": sorted(candidate.steps),
                "counters": candidate.counters,
            }
            if self._files.publish_text(
                self._commit_path(candidate.version), json.dumps(manifest)
            ):
                return candidate
            latest = self.snapshot(candidate.version)
            conflicts = {
                name for name in parts if latest.parts.get(name) != base.parts.get(name)
            }
            conflicts |= txn.steps & (latest.steps - base.steps)
            if conflicts:
                raise CommitConflictError(
                    f"changed by another job: {', '.join(sorted(conflicts))}"
                )

    def reclaim(self) -> Counter[str]:
        """Delete this instance's writes unused by the latest commit; return bytes freed per table.

        Open transactions, attached inputs and directories from other runs are unaffected. Snapshots
        older than the latest commit may no longer be readable afterwards.
        """
        written_folders = list(self._written)
        referenced_paths = self.snapshot().paths()
        bytes_freed = Counter()
        for name, folder in written_folders:
            bytes_freed[name] += folder.remove(keep=referenced_paths)
        return +bytes_freed

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Binary-search the contiguous versions for the latest; streams create too many to list."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def create_scratch_warehouse(folder: TableFolder, *tables: Table) -> Warehouse:
    """Create a scratch warehouse and attach ``tables`` from ``folder`` without copying them."""
    warehouse = Warehouse(folder.spark, scratch_folder(folder.spark, "warehouse"))
    with warehouse.change() as txn:
        for table in tables:
            txn.attach(table, folder.location(table))
    return warehouse
