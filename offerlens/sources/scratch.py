"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("temporary scratch")


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if root := sc.getCheckpointDir():
        return root
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="offerlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back.

    This is slower to write than :func:`materialize` but much faster to read, so it suits large
    results that are scanned repeatedly for a few columns.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, checkpoint_root(spark), "rows-")
    _TEMP_FOLDERS.get([]).append(folder)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the files that :func:`write_scratch` wrote within this context."""
    folders: list[ManagedFolder] = []
    token = _TEMP_FOLDERS.set(folders)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()
