"""Read input tables from Parquet, in batch or as a stream, with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.files import HadoopFileSystem
from offerlens.sources.schemas import Table


class TableSource(Protocol):
    """Interface for reading tables from a directory, a warehouse or a warehouse snapshot."""

    def read(self, table: Table) -> DataFrame:
        """Read a full table with its declared schema."""


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, table: Table) -> str:
        """Return the path of a table's file or directory."""
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a full table with its declared schema, which avoids opening files to infer it."""
        return self.spark.read.schema(table.ddl).parquet(self.location(table))

    def follow(self, table: Table) -> DataFrame:
        """Stream a table's existing files, if any, followed by new files as they arrive."""
        # Unlike a plain path, a glob may match a single file or nothing yet.
        pattern = f"{self.path}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(pattern)


def read_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from one directory, in the given order."""
    return [TableFolder(spark, path).read(table) for table in tables]


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``table`` rows from Parquet files that arrive anywhere under ``input_dir``.

    A micro-batch can be limited by files or by bytes, not both. Excess files go to later batches.
    """
    HadoopFileSystem(spark, input_dir).make_folder(input_dir)
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(input_dir)
